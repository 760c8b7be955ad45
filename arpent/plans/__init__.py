"""Batch jobs that combine operators with reads and writes to keep the data lake and warehouse up to date."""
