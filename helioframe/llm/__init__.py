"""Operators that turn a raw text corpus into training data for language models.

Each takes and returns DataFrames. Documents have `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, so duplicates are preserved and empty input yields empty output;
- other columns pass through, except that an output column replaces an input column of the same name.

Nothing else in the library imports this subpackage.
"""
