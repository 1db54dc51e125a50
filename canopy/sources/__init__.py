"""Table scans, declared schemas and writers."""
