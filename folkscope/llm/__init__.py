"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame of documents and follows these rules unless documented otherwise:

* Every row is a document, even if its id is null or duplicated. Duplicate rows are treated like any other copy.
* Null texts are treated as empty. Texts are never truncated.
* Empty input produces an empty result with the usual schema.
* Other columns are passed through, but are overwritten if their name matches an output column.
"""
