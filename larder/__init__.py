"""larder: Spark-native building blocks for batch and streaming data products.

The library turns landed, headerless delimited text into typed tables driven by
Avro schema contracts, keeps current rows across re-landed files, co-groups and
denormalises related tables, computes counts, sums and statistics by key, and
publishes the results as Avro, Parquet, text lines or catalog tables.

Every operator takes and returns DataFrames and is expressed with built-in
Spark SQL expressions so that Catalyst can prune, push down and code-generate
the whole plan.
"""

__version__ = "0.1.0"
