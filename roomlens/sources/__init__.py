"""Table names, readers for the raw feed files and writers."""
