"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the corpus tables. :func:`run` writes the result of every stage
as Parquet and hands the next one what it reads back, so a stage is never
repeated because a later one lost an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proclens.llm.bpe import encode_and_decode
from proclens.llm.languages import in_known_languages
from proclens.llm.mixing import mixed
from proclens.llm.near_copies import without_near_copies
from proclens.llm.personal_data import redact_personal_data
from proclens.llm.tables import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: those without text or without letters."""
    return in_known_languages(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return without_near_copies(docs)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts, disguised or not."""
    return redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin the documents of each source until its words meet its share."""
    return mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and whether they decode to exactly that text."""
    return encode_and_decode(docs).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("intact"),
    )


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_copies),
    ("personal data", redact),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the tokenized corpus."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
