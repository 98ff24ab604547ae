"""Readers and writers: stored tables, topics, landed responses, CSV archive, JDBC."""
