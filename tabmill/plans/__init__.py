"""End-to-end jobs, one package per dataset.

In each package, ``jobs`` contains the entry points, which take input and output locations. ``queries`` exposes
each result as a function of a session and a folder of Parquet tables, and writes side outputs to a scratch
folder. ``sql`` reimplements the exact results in DuckDB SQL as an independent check.
"""
