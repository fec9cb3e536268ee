"""Corpus preparation for language-model training: filtering, deduplication, scoring, mixing and packing.

Operators take a DataFrame with the columns ``doc_id`` and ``text`` and, where documented, ``lang`` and
``source``. Words are delimited by ASCII whitespace. Nothing else in the library
depends on this package.
"""
