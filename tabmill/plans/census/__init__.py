"""Census records that arrive as headerless CSV lines."""
