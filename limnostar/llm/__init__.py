"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Texts are
never truncated. Extra columns may have any name: operators that return documents pass them
through, and operators that return metrics ignore them. Intermediate tables are written to the
cluster's shared storage, so losing an executor only requires rerunning its own tasks.

Nothing else in the library depends on this subpackage.
"""
