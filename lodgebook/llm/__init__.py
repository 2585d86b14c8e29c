"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

* Null text is treated as empty, and long text is never truncated.
* ``doc_id`` may be null or duplicated. Each input row produces one output row.
* Extra columns may have any name. Operators that compute metrics ignore them, and filters preserve them.
* Empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
Nothing else in the library imports this package.
"""
