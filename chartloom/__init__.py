"""chartloom: weekly music-chart data engineering on Apache Spark.

The package turns landed weekly chart files, catalogue documents and raw
catalogue-API responses into enriched, de-duplicated and summarised tables.
Everything is expressed as lazy DataFrame transformations so that Catalyst
plans the work and the same code runs on a laptop or a large cluster.

Layout:
    functions   Column -> Column helpers (id normalisation, dates, nested fields)
    sources     table readers, CSV/JSON decoding and idempotent sinks
    operators   DataFrame -> DataFrame building blocks
    plans       end-to-end jobs taking (spark, data_dir)
    streaming   Structured Streaming jobs with checkpointed progress
"""

__version__ = "0.1.0"
