"""LLM training data preparation: filtering, deduplication, data mixing and tokenization."""

from ledgerwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)
