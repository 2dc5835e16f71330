"""clickwell: click-log enrichment and clickstream analytics on Spark.

The package turns raw web-shop click logs (178 tab-separated fields per line),
a visitor file and a product catalog into enriched click rows, in batch and as a
Structured Streaming job, and builds the reports a site team runs over them.

Layout:
  schema      the click record layout
  session     session settings and the shared work folder
  functions   column expressions (trimming, id clean-up, dates, bands)
  sources     scans: line tables, text files, the message stream
  operators   reusable DataFrame operators (cleaning, joins, sessions, sketches, graphs)
  sinks       JSON, bulk index files, compaction, upsert logs
  plans       batch jobs and reports
  streaming   streaming jobs
"""

__version__ = "0.1.0"
