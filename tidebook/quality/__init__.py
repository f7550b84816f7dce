"""Data profiling, reconciliation and load monitoring."""
