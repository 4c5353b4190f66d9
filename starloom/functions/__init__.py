"""Column expressions shared by the jobs: CSV fields, dates, money and sketches."""
