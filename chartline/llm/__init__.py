"""Operators that prepare text and embeddings for training language models."""
