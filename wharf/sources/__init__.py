"""Readers: snapshot directories, relational databases and delimited text."""
