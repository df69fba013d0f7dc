"""Text preprocessing for language model training: filter, deduplicate, redact, mix, tokenize, store and search."""
