"""paylens: card-payment analytics on Spark, in batch and on streams.

Exported CSV lines, topic messages or a typed landing table become one typed
transaction table; every payment is categorised, customer and account tables
are derived from it, and seven families of metrics are computed by plain
DataFrame functions that the batch job and the stream job share.

Layout:
  functions/  Column expressions (text clean-up, parsing, categories, encoding)
  sources/    Readers and writers (tables, export files, topics, Avro)
  operators/  DataFrame -> DataFrame steps (ingestion, numbering, dimensions, metrics)
  plans/      Runnable queries and the batch job, each taking (spark, tables_dir)
  streaming/  The Structured Streaming job and its per-window queries
"""

__version__ = "0.1.0"
