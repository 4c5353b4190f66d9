"""Data quality gates, and audits for diagnosing gate failures."""
