"""Data quality: validation suites for bronze tables, profiling, and audits of dropped or unmatched records."""
