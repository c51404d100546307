"""Order, loyalty and customer analytics on Spark.

`ledgerline.jobs` runs each query over a folder of Parquet tables; the model,
report and refresh functions in `ledgerline.plans` take and return DataFrames.
"""
