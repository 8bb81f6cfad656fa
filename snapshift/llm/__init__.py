"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and the job that
applies it to a folder of Parquet tables (``documents``, ``pages``,
``labels``, ``benchmark``, ``conversations``, ``embeddings``):

* ``token_counts``     - token counts through a cache keyed by content digests
* ``url_templates``    - URL verdicts from rules and learned path templates
* ``page_labels``      - labels of pages that carry the text of labelled documents
* ``decontamination``  - benchmark passages found in documents
* ``chat_format``      - conversations rendered as text that parses back
* ``language_id``      - language classification with string kernels
* ``near_duplicates``  - documents with similar sets of word shingles
* ``exact_duplicates`` - documents with equal text
* ``secret_scan``      - credentials, and who owns them
* ``pseudonyms``       - personal values replaced within their own format
* ``mixing``           - sampling towards target shares
* ``clustering``       - exact k-means over embeddings
* ``chunked_bpe``      - BPE tokens, with shared passages encoded once
* ``repetition``       - passages that repeat the same words several times in a row

Nothing else in the library imports this subpackage.
"""
