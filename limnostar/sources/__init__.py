"""Readers and writers for Parquet tables, CSV deliveries, JSON Lines and scratch space."""
