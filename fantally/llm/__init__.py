"""LLM training corpus preparation: filtering, deduplication, source mixing and archiving.

Documents have an integer ``doc_id`` and a ``text`` column. This package is optional; nothing else
in the library imports it.
"""
