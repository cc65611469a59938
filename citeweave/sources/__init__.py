"""Readers and writers: graph tables with declared schemas, delivery formats and the knowledge-base dump."""
