"""Batch and streaming word counts over text files."""
