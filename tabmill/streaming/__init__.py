"""Incremental table updates from incoming files, with exactly-once semantics across restarts."""
