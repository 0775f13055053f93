"""Spark jobs that turn scanned herbarium specimen labels into structured data.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``),
end-to-end jobs over a folder of tables (``plans``) and Structured Streaming
jobs (``streaming``).
"""

__version__ = "0.1.0"
