"""postlens: Spark-native analytics for keyword-filtered social-post captures.

The package is a set of plain functions from DataFrame to DataFrame (and from
Column to Column).  The caller owns the SparkSession; no data is collected to
the driver (a few jobs read single numbers, such as a latest version).

Layout:

* ``postlens.schema``     the fixed nested post schema and input validation
* ``postlens.functions``  column expressions (minute of day, client label, ...)
* ``postlens.operators``  reusable relational building blocks (counts, top-k, ...)
* ``postlens.sources``    readers, decoders and writers for captures and tables
* ``postlens.plans``      the analyses and reports built from the operators
* ``postlens.streaming``  the collector and live reports on Structured Streaming
"""

__version__ = "0.1.0"
