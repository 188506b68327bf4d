"""Readers and writers: typed table scans, CSV text, delivery files, the rate log."""
