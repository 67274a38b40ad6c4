"""Structured Streaming: ingest and the live dashboard.

Streams read sample tables as they grow (Parquet file source with an
explicit schema), keep their state in the checkpoint (de-duplication of
replayed rows, windowed aggregates, per-process probe state) and write with
``foreachBatch`` into versioned tables, one folder per micro-batch, so that a
batch replayed after a failure overwrites its own output instead of adding
to it. Readers of such a table take the latest version of every key.
"""
