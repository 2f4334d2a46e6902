"""Readers: stored tables, delimited text, ZIP log archives and JDBC tables."""
