"""Batch jobs that read inputs and write named tables to an output directory.

Every table is a `StoredTable`, so a job can be interrupted at any point and safely rerun. Read a
table with `panelytics.sources.store.read_table(spark, output, name)`.
"""
