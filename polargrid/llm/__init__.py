"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and search.

Operators take documents as a DataFrame with ``doc_id`` and ``text``. They read no other columns, so additional
columns may have any name, and they always process the full text. See this package's ``README.md`` for an overview.
"""
