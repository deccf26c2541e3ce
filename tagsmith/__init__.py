"""tagsmith: e-commerce user profiling on Apache Spark.

Turns a database change log and an app page-log topic into demographic tags
and age-band affinity scores, with the same DataFrame code serving batch
backfills and Structured Streaming jobs.

Layout:
  sources/    reading topics, dimension tables and text feeds; sinks
  functions/  Column -> Column building blocks (JSON leaves, tags, scores)
  operators/  DataFrame -> DataFrame steps (parsing, joins, state, inference)
  plans/      end-to-end jobs over a folder of input tables
  streaming/  the same jobs as checkpointed streaming queries
"""

__version__ = "0.1.0"
