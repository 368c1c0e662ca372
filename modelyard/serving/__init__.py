"""Logged prediction requests: payload parsing, model responses and input drift detection."""
