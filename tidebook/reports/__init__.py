"""Analytical reports for managers and advisers."""
