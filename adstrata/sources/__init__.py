"""CSV export readers and file-based storage for tables and documents."""
