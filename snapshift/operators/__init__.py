"""Generic migration operators over DataFrames.

Modules by kind of work:

* ``columns``     - renames, stashes, defaults, recoding (per-row projections)
* ``lookups``     - joins that never change the target's row count
* ``collapse``    - roll-ups, best child per parent, many-to-many collapses
* ``properties``  - per-tenant property conversion
* ``access``      - group grants to per-person rights, visibility
* ``rows``        - inserts, upserts, folds, extractions, deletes
* ``registry``    - external-id registry renames and merges
* ``graph``       - parent pointers, retention and load-order fixed points
* ``checks``      - reconciliation and data-quality checks
* ``ids``         - deterministic new ids and in-group positions
* ``worktime``    - working time on a weekly calendar
* ``credentials`` - payload decoding, key matching, certificate records
* ``issues``      - the report format for rows that could not be carried over
"""
