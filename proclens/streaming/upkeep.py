"""The stream that fills a store and keeps it healthy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proclens.operators.scope import DEFAULT_AS_OF, retention_cutoff
from proclens.plans.tables import STORE_TABLES
from proclens.schema import METRICS_SCHEMA, UNSIGNED_64, read_schema
from proclens.session import new_work_dir
from proclens.sources.store import table_path, union_samples
from proclens.sources.upkeep import ROWS_PER_FILE, flush, hours_of_store, tidy
from proclens.streaming.io import read_stream, run_to_end, sized_session, trigger_of

DAY = 86400


def store_upkeep(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF, days: float = 7,
                 rows_per_file: int = ROWS_PER_FILE, out: str | None = None,
                 checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                 every: str | None = None) -> DataFrame:
    """Store samples of both collector generations as they arrive, expire old ones and merge small files.

    Samples are kept for ``days`` before ``as_of`` (0 keeps all). With ``every`` the stream runs
    on, ``as_of`` goes on with the clock, and the store is tidied once a day; otherwise once all
    input is read. Returns one row per stored hour (see :func:`hours_of_store`); the samples
    themselves are read with :func:`proclens.sources.upkeep.stored_samples`.
    """
    work = new_work_dir(spark, "upkeep") if out is None or checkpoint is None else None
    out, checkpoint = out or f"{work}/store", checkpoint or f"{work}/checkpoint"
    cutoff = retention_cutoff(as_of, days, moving=every is not None)
    arriving = union_samples(*(
        read_stream(spark, table_path(data_dir, name), read_schema(METRICS_SCHEMA), max_files_per_trigger)
        for name in STORE_TABLES)).withColumns({c: F.col(c).cast("long") for c in UNSIGNED_64})
    tidied = cutoff()

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal tidied
        sized_session(spark, batch, batch.count())
        flush(batch, out, batch_id)
        if tidied is not None and cutoff() >= tidied + DAY:
            tidied = cutoff()
            tidy(spark, out, tidied, rows_per_file)

    run_to_end(arriving.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
               .trigger(**trigger_of(every)).start())
    tidy(spark, out, cutoff(), rows_per_file)
    return hours_of_store(spark, out, as_of)
