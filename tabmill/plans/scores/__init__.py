"""Evaluation of the daily prediction log from external models."""
