"""Readers and writers for input tables, partitioned tables, the lake and its catalog."""
