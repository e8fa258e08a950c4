"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, each operator treats null text as empty, accepts null and duplicate ids,
returns one row per input row, and passes other columns through regardless of their names. Added
columns overwrite existing columns of the same name. Empty input produces an empty result. Text is
never truncated, so a task needs memory proportional to the longest document.

``core`` holds shared utilities, and ``jobs`` applies the operators to the tables in a corpus
directory.
"""
