"""Readers and writers of the sample tables."""

from proclens.sources.store import (
    dedupe_samples, load_store, read_listings, read_metrics, read_probes,
    read_raw_samples, read_users, union_samples)

__all__ = ["dedupe_samples", "load_store", "read_listings", "read_metrics",
           "read_probes", "read_raw_samples", "read_users", "union_samples"]
