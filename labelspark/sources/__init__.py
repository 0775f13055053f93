"""Readers and writers: typed table scans, file scans, JDBC and stage sinks."""
