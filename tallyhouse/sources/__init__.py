"""Readers and writers for CSV files, table folders, the warehouse and published snapshots."""
