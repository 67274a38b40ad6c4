"""Mixing the sources of a corpus to target weights, repeating or thinning documents.

Words are summed per source, the target of each source follows from its weight,
and the ratio of the two is the rate at which its documents enter the mix: a
document comes as often as the whole part of the rate says, and once more with
a probability equal to its fraction, drawn from a hash so that reruns agree.
With few or very uneven documents one such draw can miss the target widely, so the
words taken are added up for many seeds in one pass, and each source uses the seed
that comes closest. Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proclens.llm.tables import read_table, stored

WEIGHTS = (5, 2, 1)
#: No source, and no document, enters the mix more often than this.
MOST_REPEATS = 3
#: Draws that each source chooses from.
SEEDS = 64


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target words of each source.

    ``sizes`` has one row for each ``source`` with its ``source_size``. Sources
    take the weights in turn, by code point, null last. Together they are to
    yield as many words as they hold, each in proportion to its weight, but none
    above ``MOST_REPEATS`` times its size; what is cut off goes to the others by
    weight. That settles at one level of words per unit of weight, with the
    sources of least room per unit at their bound. All sources are known by one
    row each, so ordering them in one task is small work.
    """
    in_turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_room = Window.orderBy("room", "turn")
    full = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    bound = MOST_REPEATS * F.col("source_size")
    return (
        sizes.withColumn("turn", in_turn)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int")))
        .withColumn("room", bound / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(bound).over(full), F.lit(0))) / F.sum("weight").over(rest))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("weight") * F.col("level"), bound.cast("double")).alias("target"),
        )
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Words of each row of ``docs``, kept so that texts are read once: ``doc_id``, ``source``, ``size``."""
    return stored(docs.select("doc_id", "source", word_count("text").alias("size")), "document_sizes")


def _draw(seed: Column) -> Column:
    """A number in [0, 1) from the document's id."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", seed), 11) / float(1 << 53)


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How often the documents of each source enter the mix: ``whole`` times, and once more where the
    draw with ``seed`` is below ``fraction``. Also has ``source_size`` and ``target``."""
    rate = F.coalesce(F.least(F.try_divide("target", "source_size"), F.lit(float(MOST_REPEATS))), F.lit(0.0))
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    # Read back from a file whose size Spark knows, a short list of sources is
    # sent to the documents instead of the documents being dealt out by source.
    rates = stored(targets.withColumn("whole", F.floor(rate)).withColumn("fraction", rate - F.col("whole")), "source_rates")
    same = F.col("sizes.source").eqNullSafe(F.col("rates.source"))
    drawn = sizes.alias("sizes").join(rates.alias("rates"), same).groupBy("rates.source").agg(
        *(F.sum(F.when(_draw(F.lit(k)) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"drawn_{k}") for k in range(SEEDS))
    )
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    closest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"drawn_{k}") - wanted), F.lit(k).alias("seed")) for k in range(SEEDS))))
    best = rates.alias("rates").join(drawn.alias("drawn"), F.col("rates.source").eqNullSafe(F.col("drawn.source")))
    return stored(best.select("rates.*", closest["seed"].alias("seed")), "source_rates")


def _copies() -> Column:
    return F.col("whole") + (_draw(F.col("seed")) < F.col("fraction")).cast("long")


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How often each row of ``docs`` enters the mix: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` (its source's) and ``copies``.

    ``docs`` has ``doc_id``, ``text`` and ``source``. A text that is null or has no
    words has size 0; a source without words has target 0 and its documents 0 copies.
    A null source is a source of its own. Rows that repeat an id draw alike.
    """
    sizes = document_sizes(docs)
    rates = source_rates(sizes, weights).withColumnRenamed("source", "of_source")
    return sizes.join(rates, F.col("source").eqNullSafe(F.col("of_source"))).select(
        *sizes.columns, "source_size", "target", _copies().alias("copies")
    )


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as its rate asks for, with its own columns, whatever their names."""
    rates = source_rates(document_sizes(docs), weights).withColumnRenamed("source", "of_source")
    whole = docs.select("doc_id", "source", F.struct(*docs.columns).alias("doc"))
    copies = whole.join(rates, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("copies", _copies()).where("copies > 0")
    return copies.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all documents takes, repeats counted."""
    return mixing_plan(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
