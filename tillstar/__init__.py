"""tillstar: a retail sales warehouse on Apache Spark.

The library turns raw retail feeds (a product master, a customer master and a
transaction feed, plus later CSV deliveries) into a cleaned, audited star schema
and answers analytical reports over it. Everything is expressed with the
DataFrame API so that Catalyst and adaptive query execution plan the work.

Layout:

* ``tillstar.sources``   -- reading feeds, CSV deliveries, JDBC, table sinks
* ``tillstar.functions`` -- column expressions (money, calendar, ratios, text)
* ``tillstar.operators`` -- cleaning, enrichment, star building, audits,
  master upserts and basket analytics
* ``tillstar.plans``     -- reports and the warehouse build jobs
* ``tillstar.streaming`` -- Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
