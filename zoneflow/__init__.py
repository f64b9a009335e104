"""zoneflow: move batch trade feeds from a staging zone into a queryable raw zone, on Spark.

Modules:

* ``sources``    staged CSV scans and raw document collections
* ``functions``  column expressions: code and date cleaning, JSON documents, feed-line parsing
* ``operators``  DataFrame operators: ids, loads, upserts, queries, checks and reports
* ``plans``      multi-step jobs: staging-to-raw loads, audits, restarts, replays
* ``streaming``  the same loads and monitors as Structured Streaming queries
* ``jobs``       each report and check bound to a folder of tables
"""

__version__ = "0.1.0"
