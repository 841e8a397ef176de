"""Schemas, file readers and writers, and stored tables."""
