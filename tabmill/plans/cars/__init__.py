"""Ingestion of used-car offers from CSV, JSON and XML files into a catalog with one offer per model."""
