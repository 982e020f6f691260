"""Operators for preparing language-model training data.

Each module holds one operator on a `documents` table (doc_id, text, lang,
source, n_chars); `jobs` applies them to the tables of a warehouse folder.
Nothing outside this package imports it.
"""
