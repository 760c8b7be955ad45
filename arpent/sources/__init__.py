"""Readers and writers for input tables, CSV files, the data lake, the warehouse and databases."""
