"""Operators that prepare text corpora, embeddings and conversations for model training."""
