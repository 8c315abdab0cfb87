"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

Every job reads the source Parquet tables (`ticket_export`, `developer_roster`,
`sprint_period`, `developer_leave`, `product_catalog`, `ticket_product`),
builds its result with the library, performs the writes the job owns under
the session's `spark.checkpoint.dir`, and returns the result as a DataFrame.
Modules also hold DuckDB SQL that states the same results over the same
tables, used by the tests as an independent check.
"""
