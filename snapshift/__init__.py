"""snapshift: DataFrame operators that turn one relational snapshot into the next.

A snapshot is a set of tables, one Parquet folder per table.  The operators
evolve schemas, recode values, backfill through joins, remap keys, fold and
split entities, convert per-tenant properties, expand access rights, retain
records that history still references and check the result.  Every operator
is a plain function over DataFrames; rows that cannot be carried over come
back as an ``issues`` DataFrame instead of log lines.

Packages:

* ``sources``   - declared table schemas, snapshot loading and writing, payloads
* ``functions`` - Column expressions shared by the operators
* ``operators`` - the generic migration operators
* ``plans``     - the migration jobs of the document, payroll, catalog,
  property, registry and certificate upgrades, built from the operators
* ``streaming`` - incremental maintenance of the chat reply window
"""

__version__ = "0.1.0"
