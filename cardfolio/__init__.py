"""cardfolio: Spark-native operators and jobs for building a trading-item catalog.

The package turns a nested bulk item feed and its side feeds into built items
with stable ids, relationships, translations and variant ids; keeps a rolling
daily price history; and publishes nested documents and relational tables.

Sub-packages:

* ``functions``  - column expressions (UUIDv5, symbol scoring, folding, sort keys)
* ``sources``    - readers for landed feeds, partitioned tables and text files
* ``operators``  - ``DataFrame -> DataFrame`` operators, grouped by kind
* ``plans``      - jobs that compose the operators over a folder of tables
* ``streaming``  - incremental price ingest with Structured Streaming
"""

__version__ = "0.1.0"
