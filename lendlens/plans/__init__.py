"""End-to-end jobs: each takes typed tables and returns one result DataFrame."""
