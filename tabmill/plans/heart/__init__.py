"""Pipelines that prepare raw cardiac exam data and train heart disease classifiers."""
