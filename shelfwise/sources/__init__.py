"""Readers and writers: landed extracts, zipped CSV archives, workbooks,
JDBC dimensions, delimited exports and partitioned fact publication."""
