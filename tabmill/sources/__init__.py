"""Data sources and sinks. A path can be a file, a folder, a glob or any Hadoop-compatible URI."""
