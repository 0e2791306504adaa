"""Column expressions shared by the jobs: text, numbers, dates and report formats."""
