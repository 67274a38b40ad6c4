"""Text quality by co-training: two classifiers that see different sides of a document teach each other.

One sees the content, as frequencies of hashed byte trigrams; the other sees
metadata: source, language, length and layout. Both start from the same labelled
documents. The unlabelled ones come in as many parts as there are rounds. In each round
both classifiers judge a part, and each learns from those documents that the other is sure of.
At the end both are calibrated on labelled documents that neither learned from, and
their log odds are averaged.

Both classifiers are functions of sums over documents: trigram shares for the one, means
and products of the metadata for the other. Spark adds these up, so every document takes
part and the driver holds a few thousand numbers, however many documents there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from proclens.llm.tables import hashed_share, read_table, sliced, with_fields

#: About this many labelled documents, chosen by hash, are learned from.
LABELLED = 4_000
ROUNDS = 4
#: A classifier teaches the other from this probability on.
SURE = 0.999
TRIGRAMS = 2_048
#: Bytes scored in one round of vectorised work; a longer text forms its own round.
ROUND_BYTES = 1 << 20
_NAMES = 16

_CLASSES = np.zeros((256, 5))
_CLASSES[65:91, 0] = _CLASSES[48:58, 1] = _CLASSES[32, 2] = _CLASSES[10, 3] = 1
_CLASSES[[b for b in range(33, 127) if not chr(b).isalnum()], 4] = 1


def _rounds(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Parts of a column: first and last row, UTF-8 bytes, and where each text begins and ends in them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data, at = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
    while at < len(texts):
        end = min(len(texts), max(at + 1, int(np.searchsorted(offsets, offsets[at] + ROUND_BYTES, "right")) - 1))
        part = offsets[at : end + 1]
        yield at, end, data[part[0] : part[-1]], part - part[0]
        at = end


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that begins at each byte; the last two begin none and count as the zero byte's."""
    d = np.concatenate([data, [0, 0]]).astype(np.uint32)
    return ((d[:-2] * np.uint32(0x9E3779B1) + d[1:-1] * np.uint32(0x85EBCA77) + d[2:] * np.uint32(0xC2B2AE3D)) >> 21).astype(np.int64)


def trigram_shares(texts: pa.Array) -> np.ndarray:
    """Share of each trigram bucket in each text."""
    out = np.zeros((len(texts), TRIGRAMS), np.float32)
    for at, end, data, bounds in _rounds(texts):
        rows = np.repeat(np.arange(end - at), np.diff(bounds))
        counts = np.bincount(rows * TRIGRAMS + _trigrams(data), minlength=(end - at) * TRIGRAMS)
        out[at:end] = counts.reshape(-1, TRIGRAMS) / np.maximum(np.diff(bounds), 1)[:, None]
    return out


def metadata(texts: pa.Array, sources: pa.Array, languages: pa.Array) -> np.ndarray:
    """Length, repetitiveness, layout, source and language of each document."""
    numbers = np.zeros((len(texts), 7))
    for at, end, data, bounds in _rounds(texts):
        sizes = np.maximum(np.diff(bounds), 1)
        for k in range(5):
            total = np.concatenate([[0], np.cumsum(_CLASSES[data, k])])
            numbers[at:end, k] = np.sqrt((total[bounds[1:]] - total[bounds[:-1]]) / sizes)
        packed = [len(zlib.compress(data[a:b], 1)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        numbers[at:end, 5:] = np.stack([np.log(sizes), np.log(np.array(packed) / (sizes + 20))], axis=1)
    named = [
        np.eye(_NAMES)[[zlib.crc32((n or "").encode()) % _NAMES for n in names.to_pylist()]].reshape(-1, _NAMES)
        for names in (sources, languages)
    ]
    return np.concatenate([numbers, numbers**2, *named], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a penalised logistic regression by Newton steps; the last one is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


@dataclass(frozen=True)
class QualityModel:
    """Weights of both views, each with the slope and intercept that turn its output into log odds."""

    trigrams: np.ndarray
    metadata: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    calibration: np.ndarray

    def log_odds(self, content: np.ndarray, about: np.ndarray) -> np.ndarray:
        """Calibrated log odds of good quality by content and by metadata, from mean trigram weight and metadata."""
        seen = (about - self.centre) / self.spread @ self.metadata[:-1] + self.metadata[-1]
        return np.stack([content, seen], axis=1) * self.calibration[:, 0] + self.calibration[:, 1]


def content_scores(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean trigram weight of each text."""
    out = np.zeros(len(texts))
    for at, end, data, bounds in _rounds(texts):
        total = np.concatenate([[0], np.cumsum(weights[_trigrams(data)])])
        out[at:end] = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
    return out


def _share_sums(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Sum of the trigram shares of the texts labelled 0 and of those labelled 1."""
    out = np.zeros((2, TRIGRAMS))
    for at, end, data, bounds in _rounds(texts):
        sizes = np.diff(bounds)
        for k in (0, 1):
            weight = np.repeat((labels[at:end] == k) / np.maximum(sizes, 1), sizes)
            out[k] += np.bincount(_trigrams(data)[: len(weight)], weight, TRIGRAMS)
    return out


def _moments(seen: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Number, sums and sums of products of the metadata of rows labelled 0 and 1."""
    rows = np.column_stack([seen, np.ones(len(seen))])
    return np.stack([rows[labels == k].T @ rows[labels == k] for k in (0, 1)])


def _fit(shares: np.ndarray, moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of both classifiers: naive Bayes on trigrams, a linear discriminant on metadata."""
    bad, good = shares + 1e-2
    content = np.log(good / good.sum()) - np.log(bad / bad.sum())
    n = moments[:, -1, -1]
    means = moments[:, -1, :-1] / n[:, None]
    within = sum(m[:-1, :-1] - k * np.outer(mean, mean) for m, k, mean in zip(moments, n, means, strict=True)) / n.sum()
    weights = np.linalg.solve(within + 1e-2 * np.eye(len(within)), means[1] - means[0])
    return content, np.append(weights, -weights @ means.mean(axis=0))


def _learn_from(docs: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums over ``docs`` for either classifier, labelled by the other one where that is sure."""
    shared, width = docs.sparkSession.sparkContext.broadcast(model), len(model.centre) + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sure = shared.value, np.log(SURE / (1 - SURE))
        total = np.zeros(2 * TRIGRAMS + 2 * width**2)
        for batch in sliced(batches):
            text, source, lang = (batch.column(batch.schema.get_field_index(c)) for c in ("text", "source", "lang"))
            about = metadata(text, source, lang)
            odds = model.log_odds(content_scores(model.trigrams, text), about)
            by_content, by_metadata = np.where(odds > sure, 1, np.where(odds < -sure, 0, -1)).T
            total[: 2 * TRIGRAMS] += _share_sums(text, by_metadata).ravel()
            total[2 * TRIGRAMS :] += _moments((about - model.centre) / model.spread, by_content).ravel()
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(total[slot])], ["slot", "value"])

    sums = docs.mapInArrow(add_up, "slot int, value double").groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(2 * TRIGRAMS + 2 * width**2)
    total[sums["slot"].to_numpy()] = sums["value"].to_numpy()
    return total[: 2 * TRIGRAMS].reshape(2, -1), total[2 * TRIGRAMS :].reshape(2, width, width)


def _labelled(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram shares, metadata and labels of the labelled documents; their texts stay on the executors."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            text, source, lang, label, turn = (
                batch.column(batch.schema.get_field_index(c)) for c in ("text", "source", "lang", "quality", "turn")
            )
            shares, about = trigram_shares(text).astype(np.float32), metadata(text, source, lang)
            packed = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (shares, about)]
            yield pa.RecordBatch.from_arrays([*packed, label, turn], ["shares", "about", "quality", "turn"])

    rows = docs.mapInArrow(measure, "shares binary, about binary, quality int, turn long").toArrow().sort_by([("turn", "ascending")])
    shares = np.frombuffer(b"".join(rows["shares"].to_pylist()), np.float32).reshape(len(rows), -1 if len(rows) else 0)
    about = np.frombuffer(b"".join(rows["about"].to_pylist()), np.float64).reshape(len(rows), -1 if len(rows) else 0)
    return shares, about, rows["quality"].to_numpy()


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-train on ``docs`` (doc_id, text, source, lang), some of them labelled by ``labels`` (doc_id, quality).

    At most about ``LABELLED`` labelled documents and all others are learned from.
    None unless both labels occur often enough.
    """
    rated = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = rated.where(hashed_share("doc_id") * rated.count() < LABELLED)
    texts = docs.select("doc_id", "text", "source", "lang").where("text IS NOT NULL").withColumn("turn", F.xxhash64("text"))
    shares, about, known = _labelled(texts.join(F.broadcast(chosen), "doc_id").drop("doc_id"))
    aside = np.arange(len(known)) % 4 == 0
    if min(np.sum(known[~aside] == 1), np.sum(known[~aside] == 0)) < 2 or len(np.unique(known[aside])) < 2:
        return None

    centre, spread = about.mean(axis=0), about.std(axis=0) + 1e-6
    seen = (about - centre) / spread
    share_sums = np.stack([shares[~aside & (known == k)].sum(axis=0, dtype=np.float64) for k in (0, 1)])
    moments = _moments(seen[~aside], known[~aside])
    unlabelled = texts.join(F.broadcast(chosen), "doc_id", "left_anti").drop("doc_id")
    for turn in range(ROUNDS + 1):
        content, weights = _fit(share_sums, moments)
        outputs = shares[aside] @ content, seen[aside] @ weights[:-1] + weights[-1]
        calibration = np.array([_logistic(o[:, None], known[aside], 1e-3) for o in outputs])
        model = QualityModel(content, weights, centre, spread, calibration)
        if turn < ROUNDS:
            more = _learn_from(unlabelled.where(F.pmod("turn", F.lit(ROUNDS)) == turn), model)
            share_sums, moments = share_sums + more[0], moments + more[1]
    return model


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``content_score``, ``metadata_score`` and ``quality`` (probabilities of good quality) to every row.

    Texts that are null or empty score 0. Without a model all scores are null.
    Existing columns of these names are replaced.
    """
    names = ["content_score", "metadata_score", "quality"]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(*names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in sliced(batches):
            text, source, lang = (batch.column(batch.schema.get_field_index(c)) for c in ("text", "source", "lang"))
            scores = np.full((len(batch), 3), np.nan)
            if model is not None:
                odds = model.log_odds(content_scores(model.trigrams, text), metadata(text, source, lang))
                scores = 1 / (1 + np.exp(-np.clip(np.column_stack([odds, odds.mean(axis=1)]), -500, 500)))
                scores[pc.fill_null(pc.equal(text, ""), True).to_numpy(zero_copy_only=False)] = 0
            for name, column in zip(names, scores.T, strict=True):
                batch = batch.append_column(name, pa.array(column, pa.float64(), from_pandas=True))
            yield batch

    return kept.mapInArrow(score, with_fields(kept, **dict.fromkeys(names, DoubleType())))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether it is more likely good than bad."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id", "content_score", "metadata_score", "quality", F.coalesce(F.col("quality") >= 0.5, F.lit(True)).alias("kept")
    )
