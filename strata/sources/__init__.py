"""Readers and writers: feed tables, landing CSV, table sinks and exports."""
