"""Prepare text corpora, chat logs and embeddings for language model training."""
