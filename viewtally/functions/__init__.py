"""Column expressions shared by the jobs: text rules, number parsing and rounding, dates, report formats."""
