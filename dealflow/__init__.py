"""Venture-funding analytics on Spark.

The package turns crawled funding data (event files, agency files, an agency
count file, stored web pages, company workbooks and a ratings export) into
typed tables, scores every funding row, builds and ranks the agency -> company
funding graph, exports hub neighbourhoods as JSON and recommends agencies to
companies with ALS.  Everything runs on the DataFrame API, Structured
Streaming and ``pyspark.ml``.

Sub-packages:

* ``functions``  Column -> Column helpers (trimming, scoring bands, dates, styling)
* ``sources``    readers and parsers for the raw inputs, HTML extraction, sinks
* ``operators``  DataFrame -> DataFrame building blocks (graph, keys, scoring, ALS)
* ``plans``      end-to-end jobs and the named queries, each ``(spark, data_dir)``
* ``streaming``  incremental versions of the loaders and aggregates
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
