"""chartline: a PySpark engine for recurring JSON chart snapshots.

Captured playlist API responses and landed snapshot files are loaded into a
raw table of JSON documents, reshaped into typed weekly chart rows, rolled into
a history table, and analysed.  Everything is expressed with DataFrame, Spark
SQL and Structured Streaming operators so that it scales with the cluster.
"""

__version__ = "0.1.0"
