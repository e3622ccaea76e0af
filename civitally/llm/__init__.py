"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Spark handles
cross-document operations; NumPy and Arrow process a few megabytes of text at a time within tasks.
Nothing else in the library depends on this subpackage.
"""
