"""Extractive question answering: question parsing, sliding windows, span selection and scoring."""
