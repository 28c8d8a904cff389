"""Readers and writers: the input tables, raw export files and the metric store."""
