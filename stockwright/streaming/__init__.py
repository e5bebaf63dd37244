"""Structured Streaming jobs that incrementally update demand, plans and forecasts.

Arbitrarily late data is accepted, so watermarks cannot bound Spark's state store. It is therefore
used only for running aggregates per category. Row-level state, such as item versions and processed
requests, is persisted in stored tables.

Each ``live_*`` function accepts streams from any source. Each ``stream_*`` job feeds one of them by
replaying input tables, and resumes where it stopped when restarted with the same ``output_dir``.
"""
