"""Device event ingestion on Spark.

TV boxes send JSON events to a message topic. This package reads those
events from a topic, from collector log files or from a raw text archive,
validates them against a declared schema, keeps the latest state of every
device in a keyed table, exports that table as key-value cells and reports
how much data has arrived. Batch jobs and Structured Streaming jobs share the
same DataFrame operators.
"""

__version__ = "0.1.0"
