"""Preparing text for training language models: corpus operators as Spark jobs.

Nothing else in the library imports this package.  `jobs` holds the ready-made jobs
over a folder of tables; every other module holds one operator over a DataFrame.
"""
