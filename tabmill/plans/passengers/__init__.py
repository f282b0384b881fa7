"""Survival prediction for ship passengers using random forests."""
