"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents (doc_id, text, lang,
source) or conversations.  ``jobs`` applies them to the tables of a folder.
"""
