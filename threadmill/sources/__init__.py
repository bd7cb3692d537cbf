"""Readers and writers: JSON-lines dumps, bronze folders and message topics."""
