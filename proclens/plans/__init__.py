"""Runnable jobs: each takes a session and a folder of tables
(``proc_metrics``, ``legacy_metrics``, ``raw_samples``, ``probes``,
``listings``, ``users``, one ``<name>.parquet`` each) plus parameters, and
returns the result as a DataFrame."""
