"""Readers: stored tables, landed feed files and raw lines, sheets, JDBC."""
