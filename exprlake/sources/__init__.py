"""Readers for tables, landed files, TSV text and JSON documents."""
