"""Readers and writers for Parquet folders, CSV folders, raw file drops and versioned tables."""
