"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame with ``doc_id`` and ``text`` (for pages: ``page_id``, ``url`` and ``html``). Null text is
treated as empty, text is never truncated, and empty input produces an empty result with the usual schema.
Nothing else in the library depends on this package.
"""
