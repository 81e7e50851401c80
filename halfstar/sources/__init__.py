"""I/O for tables with explicit schemas, raw archive files and the shared working folder."""
