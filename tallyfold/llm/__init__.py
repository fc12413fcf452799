"""Operators that turn raw text into language-model training data.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise, null text is
treated as empty, text is not truncated, other columns are ignored regardless of name, and empty input gives empty output.
"""
