"""Readers: project tables, text folders, SQL databases and growing log files."""
