"""ridelens: load scooter-rental app events and turn them into sessions on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``sources``   read raw inputs (delimited and fixed-width lines, API bodies, Parquet)
* ``functions`` column expressions shared by all jobs (keys, hashes, time math)
* ``operators`` the analytic building blocks (sessions, timelines, summaries, fixes)
* ``sinks``     table writes (append, CSV export, clustered layout)
* ``plans``     complete jobs that read tables from a folder and return results
* ``streaming`` Structured Streaming versions of ingestion and sessions
"""

__version__ = "0.1.0"
