"""Structured Streaming jobs that update stored tables as files arrive.

Each job owns a folder with its table and checkpoint, and exposes `start(stream, interval)` and
`read()`. Restarting on the same folder resumes from the checkpoint. Without an interval, a job
processes all available data and stops.

Clinical rows can arrive months late and must not be dropped, so there are no watermarks. State
grows with the keys seen, and is kept in RocksDB unless the session configures another state store.
"""
