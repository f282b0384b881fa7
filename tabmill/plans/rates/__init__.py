"""Smoking rates by age and sex, extracted from stored web pages."""
