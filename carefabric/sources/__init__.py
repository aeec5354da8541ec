"""Readers: staged tables, raw registry lines, workbooks, catalogues and file inventories."""
