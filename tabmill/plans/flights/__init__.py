"""Flight on-time reports: extracts, profiling and delay analysis."""
