"""Data I/O: source extracts, text dumps, literal rows and the shared scratch directory."""
