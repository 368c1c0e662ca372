"""Sentiment analysis: labelled sentence files, WordPiece tokenisation, model inputs, scoring and training."""
