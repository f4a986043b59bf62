"""Readers and writers for input tables, CSV files, raw exports and small files of fitted parameters."""
