"""Column expressions shared by the jobs: dates, text keys, payload parsing."""
