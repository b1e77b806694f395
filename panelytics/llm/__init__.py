"""Operators that turn crawled pages and raw documents into training data for language models.

All operators pass unrelated input columns through unchanged, regardless of their names, and
overwrite any input column that has the same name as an output column. Intermediate results are
checkpointed to the shared directory in `spark.checkpoint.dir`, so losing an executor only requires
rerunning its tasks.
"""
