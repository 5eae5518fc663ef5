"""Readers and writers for tables, workbooks, databases, web services and published results."""
