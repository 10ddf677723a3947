"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator:

- Takes documents with a bigint `doc_id` and a string `text`, and processes texts without truncation.
- Treats null text as an empty string, and returns an empty result for empty input.
- Processes rows independently, so duplicate input rows produce duplicate output rows.
- Passes through extra columns, regardless of name, when it returns the input rows. A column is only
  overwritten if it has the same name as an output column.
"""
