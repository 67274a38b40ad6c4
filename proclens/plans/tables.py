"""Loading the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proclens.sources.store import (load_store, read_listings, read_probes,
                                    read_raw_samples, read_users, table_path)

#: Stored-sample tables of the two collector generations.
STORE_TABLES = ("proc_metrics", "legacy_metrics")


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both generations of stored samples as one table, duplicates kept."""
    return load_store(spark, *(table_path(data_dir, t) for t in STORE_TABLES))


def raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_samples(spark, table_path(data_dir, "raw_samples"))


def probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_probes(spark, table_path(data_dir, "probes"))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listings(spark, table_path(data_dir, "listings"))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_users(spark, table_path(data_dir, "users"))
