"""Readers of raw exports and the stored-table format the jobs write."""
