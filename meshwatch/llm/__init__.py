"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Null text is treated as empty.
Other columns are never read, regardless of name, and operators that return documents pass them through.
Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
"""
