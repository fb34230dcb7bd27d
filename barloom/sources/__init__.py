"""Readers and writers for input tables, JSON payloads, CSV files and versioned tables."""
