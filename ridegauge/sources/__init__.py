"""Readers and writers: input tables, the landing folder, the topic and stored results."""
