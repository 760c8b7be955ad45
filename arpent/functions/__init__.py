"""Reusable Spark column expressions that accept columns or column names."""
