"""Prepare language model training data from a document corpus.

Documents are rows with an integer `doc_id` and a `text`. Throughout this package, null text is
treated as empty, invalid UTF-8 is replaced with U+FFFD, and words are delimited by ASCII
whitespace. Nothing else in the library depends on this package.
"""
