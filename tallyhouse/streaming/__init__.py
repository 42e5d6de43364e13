"""Structured Streaming jobs.

Each `start_...` function takes streaming DataFrames and a store, and returns the running query. The
matching `stream_...` function runs it on Parquet files and returns the result once caught up. Files
are read from `<inbox>/<table>`, or replayed from the source table if no `inbox` is given. If
`every` sets a trigger interval, such as '1 minute', the job polls for new files until stopped.

The jobs use no watermarks, because votes must be counted and duplicates detected no matter how late
they arrive. State is therefore kept on disk. The live tally and election night jobs evict an
election's state when it closes; the other jobs retain state for their whole lifetime.
"""
