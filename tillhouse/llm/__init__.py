"""Operators that turn a corpus of documents into training data for language models.

Inputs must have the columns `doc_id` (an integer) and `text`. Unless documented otherwise, an
operator passes all other columns through, overwriting any that share a name with an output column.
Each text is processed within a single task, regardless of length, and empty input produces an empty
result with the usual schema.

Nothing else in the library imports this subpackage, so it can be left out of an installation.
"""
