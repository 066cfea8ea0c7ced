"""Readers and writers: input tables, CSV feeds, the table store and JDBC."""
