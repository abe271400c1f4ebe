"""Text-corpus jobs: clean, deduplicate, mix, score, encode and pack documents.

Each module holds one operation on a table of documents (``doc_id``, ``text``
and any other columns) or of vectors, and a ``*_job(spark, root)`` function
that applies it to the tables under ``root``.  The rest of the library does not
depend on this subpackage.
"""
