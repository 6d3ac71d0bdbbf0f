"""Readers and writers: input tables, broker records and partitioned histories."""
