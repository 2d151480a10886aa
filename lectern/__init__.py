"""lectern: Spark-native analytics for an online course platform.

The package turns raw platform data (chapter views, view-record streams,
server logs, exam results, subtitles, subscriber snapshots, free trials and
small modelling sets) into reports and models.  Every job is written with the
DataFrame / SQL API, Structured Streaming and ``pyspark.ml`` so Catalyst and
Tungsten choose the physical plan and the work scales with the cluster.

Layout:

* ``lectern.sources``    readers for tables, delimited files and streams
* ``lectern.functions``  column expressions (text cleaning, strict number
  parsing, log-time parsing, business rules, hash buckets)
* ``lectern.operators``  reusable DataFrame -> DataFrame building blocks
  (joins with checked broadcasts, ordering, statistics, model helpers)
* ``lectern.plans``      end-to-end jobs, one module per subject area
* ``lectern.streaming``  streaming jobs over log lines and view records
"""

__version__ = "0.1.0"
