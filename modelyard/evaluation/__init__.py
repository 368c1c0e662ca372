"""Classifier evaluation from validation logits: classification reports, accuracy, loss and best-epoch selection."""
