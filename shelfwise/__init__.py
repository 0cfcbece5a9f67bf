"""Weekly retail sell-out and inventory processing on Spark.

The package turns retailer extracts (weekly sales lines and daily stock
snapshots) into a reconciled product x store x week fact, merges
re-delivered fact batches into history under per-measure precedence rules,
reports data-quality gaps and registers new stores in the master
catalogues.  Every operator is a plain ``DataFrame -> DataFrame`` function
built from Spark's own relational operators, so Catalyst plans and
distributes the work.

Sub-packages:

* ``functions``  column expressions (number, date, barcode and week parsing)
* ``sources``    readers and writers (landed extracts, zipped CSV, workbooks, JDBC)
* ``operators``  relational building blocks (stock look-back, restatement, audits)
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
