"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. All operators handle edge cases consistently:

* Null text is treated as empty, and text is never truncated.
* Every row is a document. Ids may be null or non-unique; identical rows count as duplicate documents.
* Other columns are ignored or passed through. An output column replaces an input column of the same name.
* Empty input produces empty output with the usual schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so a lost executor only costs a retry.
"""
