"""Streaming queries that incrementally update stored tables.

Records can arrive months late and must still be counted, so no stream has a watermark. State is
kept per entity and period, never per raw row. Offsets and state are checkpointed under
`<output>/_streams`, and all writes are idempotent, so a restarted stream resumes where it stopped.

Each `start_*` function returns its running queries. Without a trigger `interval` they process the
available data and stop; with one, such as "5 minutes", they keep running. Tables are created by
the first micro-batch.
"""
