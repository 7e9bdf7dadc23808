"""Operators that prepare a text corpus for language model training: filtering, deduplication and tokenization.

They take a DataFrame of documents with a `text` column and, where documents are compared, an integer `doc_id`.
Unless documented otherwise:

- there is one output row per input row, so duplicate rows get identical results and empty input gives empty output;
- null text is treated as an empty string, and text is never truncated, regardless of length;
- other columns pass through, except those with the same name as an output column, which are overwritten;
- words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
"""
