"""Readers and writers for review corpora, predictions and metrics."""
