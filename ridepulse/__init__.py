"""ridepulse: ride-hailing trip metrics and training-data preparation on Spark.

Trip events arrive as JSON messages on a topic (or as a Parquet history file).
The library decodes them, computes 5-minute event-time metrics per driver,
passenger and origin-destination pair, processing-time segment aggregates,
writes the results exactly once as JSON-lines directories, and answers entity
and time-range lookups over the stored metrics. The same DataFrame functions
serve batch and Structured Streaming inputs.

Layout:
    sources/    readers: trip history, trip topic, metric store, object storage options
    functions/  column-level rules: payload decoding, exact rounding, time text
    operators/  DataFrame -> DataFrame jobs: metrics, segments, replay, lateness, lookups
    streaming/  long-running Structured Streaming jobs and their sinks
    plans/      named jobs over a folder of tables, each returning a DataFrame
    llm/        text corpora for language models, a part of its own
"""

__version__ = "0.1.0"
