"""Declared data quality checks, audits and profiling."""
