"""Readers and writers for input tables, API pages, CSV files and job-managed tables."""
