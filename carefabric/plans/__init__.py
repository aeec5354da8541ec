"""Jobs: each takes a session and a folder of staged tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls; they read the
tables they need with explicit schemas and compose the operators.
"""
