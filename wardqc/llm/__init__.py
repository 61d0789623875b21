"""Preparation of text, pages and embeddings for training data: filters, de-duplication, tokens, scores."""
