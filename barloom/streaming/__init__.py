"""Structured Streaming jobs that incrementally update stored tables.

Each `*_writer` takes streaming DataFrames from any source and returns a writer, on which the caller
sets a trigger and a checkpoint location. Each `stream_*` job runs a writer on the input tables.

Bars can be restated months later and duplicates can arrive arbitrarily late, so no watermark is
safe and late rows are never dropped. Permanent state is kept in tables that commit each
micro-batch at most once and write only the changed rows. Batches are pre-aggregated or salted
before they are combined with that state, so a symbol with a very large number of rows does not
skew the load onto a single task.
"""
