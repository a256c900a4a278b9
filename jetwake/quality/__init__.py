"""Data quality checks: profiling, cleaning audits, faulty record detection and airport estimate reliability."""
