"""starloom: Spark jobs for an automotive-marketing warehouse.

The source table of web visits is snapshotted, split into eight normalised tables, turned into a
star schema (four dimensions and a fact) and reported on. See the README for the list of jobs.
"""

__version__ = "0.1.0"
