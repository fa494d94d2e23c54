"""tallyloom: batch and streaming analytics over follow graphs, access logs,
game results, text corpora, number lists and staff tables, built on Spark
DataFrames.

Subpackages:

* ``functions``  column expressions (parsing, tokenizing, rounding, layouts)
* ``sources``    readers and writers (parquet tables, text, key/value files,
                 record files, JDBC)
* ``operators``  DataFrame -> DataFrame building blocks, one module per subject
* ``plans``      whole queries over a folder of tables, and standalone jobs
                 that read input locations and write output locations
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
