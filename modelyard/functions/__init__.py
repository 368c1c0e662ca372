"""Shared column expressions, plus a few array helpers that run on executors."""
