"""I/O for reading input tables and writing results."""
