"""File-system helpers on the Hadoop API, so they work on any store Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Names of the ``name=value`` folder levels under ``path``, outermost first.

    Looks at one folder per level, so the cost does not grow with the data.
    """
    fs, jpath = hadoop_fs(spark, path)
    names = []
    while fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        sub = [st.getPath() for st in fs.listStatus(jpath)
               if st.isDirectory() and "=" in st.getPath().getName()]
        if not sub:
            break
        names.append(sub[0].getName().split("=", 1)[0])
        jpath = sub[0]
    return names
