"""Readers and writers: input tables, the warehouse, CSV, JSON documents and JDBC."""
