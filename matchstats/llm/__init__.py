"""Preparing text for language-model training: deduplication, filtering, mixing and formatting.

Each module holds one operator with a general interface; ``queries`` applies them to
whole tables. Nothing else in the library imports this package.
"""
