"""Writers: CSV, ZIP and JSON lines."""
