"""Readers and writers: feed tables, delivered CSV files, warehouse tables."""
