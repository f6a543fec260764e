"""Data quality checks, saved suites, checkpoints, reconciliation and profiling."""
