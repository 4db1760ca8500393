"""Generic table operators. They take column names as arguments, so they work on any DataFrame."""
