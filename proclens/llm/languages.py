"""Language identification by prediction with partial matching.

Each language has a tree of byte contexts up to three bytes deep, learned from
labelled texts. A byte costs as many bits as its longest known context predicts;
a byte not seen there costs an escape and is predicted by the next shorter
context, seen bytes left out. The language whose tree gives a text the
shortest code wins.

Statistics are frozen after training, so all costs are laid out in one table and
a text is scored by look-ups over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from proclens.llm.tables import hashed_share, read_table, sliced, with_fields

UNDETERMINED = "und"
#: About this many labelled documents of each language are learned from, chosen by hash.
SAMPLE = 1500
#: A context of three bytes becomes a node of the trees if some language has it this often.
LEAST_SEEN = 24
#: Symbols scored in one round of vectorised work; a longer text forms its own round.
ROUND = 1 << 20


@dataclass(frozen=True)
class ContextTrees:
    """Frozen statistics of all languages.

    ``symbol`` maps bytes to symbols (0: never seen). ``pair`` maps the two preceding
    symbols to a row of ``node``, whose columns are the symbol before those; there
    stands the deepest known context. ``bits`` holds the cost of every symbol in
    every context, one column for each language. Only contexts that occur take room.
    """

    languages: list[str]
    symbol: np.ndarray
    pair: np.ndarray
    node: np.ndarray
    bits: np.ndarray

    @property
    def width(self) -> int:
        return int(self.symbol.max()) + 1


def _folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the lower-cased texts, and where each text begins and ends."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    offsets = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset : lower.offset + len(lower) + 1]
    return np.frombuffer(lower.buffers()[2] or b"", np.uint8), offsets


def _padded(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts with three pad symbols before each, and where each text's own symbols begin."""
    sizes = np.diff(offsets)
    begins = np.cumsum(sizes + 3) - sizes
    out = np.zeros(int((sizes + 3).sum()), np.int64)
    own = np.repeat(begins - offsets[:-1], sizes) + np.arange(offsets[0], offsets[-1])
    out[own] = symbols
    return out, begins


def _predict(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Symbol probabilities of contexts, given those of the next shorter context."""
    seen = counts > 0
    total, kinds = counts.sum(axis=1, keepdims=True), seen.sum(axis=1, keepdims=True)
    unseen = np.where(seen, 0, shorter)
    left = unseen.sum(axis=1, keepdims=True)
    escape = np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0)
    escaped = unseen / np.where(left > 0, left, 1)
    known = counts / np.maximum(total, 1) * (1 - escape)
    return np.where(total > 0, np.where(seen, known, escape * escaped), shorter)


def learn(texts: dict[str, pa.Array]) -> ContextTrees:
    """Context trees from texts by language."""
    languages = sorted(texts)
    folded = {k: _folded(texts[k]) for k in languages}
    seen = sum((np.bincount(data, minlength=256) for data, _ in folded.values()), np.zeros(256, np.int64))
    known = np.flatnonzero(seen)
    symbol = np.zeros(256, np.int64)
    symbol[known] = np.arange(1, len(known) + 1)
    width = len(known) + 1

    grams = {}
    for k in languages:
        data, offsets = folded[k]
        padded, begins = _padded(symbol[data], offsets)
        own = np.ones(len(padded), bool)
        for back in (1, 2, 3):
            own[begins - back] = False
        at = np.flatnonzero(own)
        context = (padded[at - 3] * width + padded[at - 2]) * width + padded[at - 1]
        grams[k] = np.unique(context * width + padded[at], return_counts=True)
    # Contexts of one symbol come first, then those of two that occur, then the frequent ones of three.
    threes = np.unique(np.concatenate([g // width for g, _ in grams.values()]))
    often = [np.bincount(np.searchsorted(threes, g // width), n, len(threes)) >= LEAST_SEEN for g, n in grams.values()]
    deep, pairs = threes[np.logical_or.reduce(often)], np.unique(threes % width**2)
    pair = np.arange(width**2) % width
    pair[pairs] = width + np.arange(len(pairs))
    shallow = width + len(pairs)
    node = np.repeat(np.arange(shallow), width).reshape(shallow, width)
    node[pair[deep % width**2], deep // width**2] = shallow + np.arange(len(deep))

    bits = np.empty(((shallow + len(deep)) * width, len(languages)), np.float32)
    for column, k in enumerate(languages):
        gram, n = grams[k]
        context, last = gram // width, gram % width

        def counts(place: np.ndarray, contexts: int, last: np.ndarray = last, n: np.ndarray = n) -> np.ndarray:
            there = place >= 0
            return np.bincount(place[there] * width + last[there], n[there], contexts * width).reshape(-1, width)

        row = pair[context % width**2]
        one = counts(context % width, width)
        none = _predict(one.sum(axis=0)[None], np.full((1, width), 1 / width))
        by_one = _predict(one, none)
        by_two = _predict(counts(row - width, len(pairs)), by_one[pairs % width])
        by_three = _predict(counts(node[row, context // width**2] - shallow, len(deep)), by_two[pair[deep % width**2] - width])
        bits[:, column] = -np.log2(np.maximum(np.concatenate([by_one, by_two, by_three]), 1e-9)).ravel()
    return ContextTrees(languages, symbol, pair.astype(np.int32), node.astype(np.int32).ravel(), bits)


def code_lengths(trees: ContextTrees, texts: pa.Array) -> np.ndarray:
    """Bits that each text (rows) takes under each language (columns)."""
    out = np.zeros((len(texts), len(trees.languages)))
    data, offsets = _folded(texts)
    width, at = trees.width, 0
    while at < len(texts):
        end = min(len(texts), max(at + 1, int(np.searchsorted(offsets, offsets[at] + ROUND, "right")) - 1))
        part = offsets[at : end + 1]
        padded, begins = _padded(trees.symbol[data[part[0] : part[-1]]], part)
        row = trees.pair[padded[1:-2] * width + padded[2:-1]].astype(np.int64)
        bits = trees.bits[trees.node[row * width + padded[:-3]].astype(np.int64) * width + padded[3:]]
        total = np.zeros((len(bits) + 1, bits.shape[1]))
        np.cumsum(bits, axis=0, dtype=np.float64, out=total[1:])
        out[at:end] = total[begins - 3 + np.diff(part)] - total[begins - 3]
        at = end
    return out


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A fixed quarter of all documents that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> ContextTrees | None:
    """Learn from the labelled documents that are not held out; None if there are none.

    The trees are fitted on about ``sample`` documents of each language, chosen
    by a hash of their text, so what reaches the driver is bounded.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    count = F.element_at(F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]), F.col("lang"))
    chosen = labelled.where(hashed_share("doc_id", "text") * count < sample)
    table = chosen.select("lang", "text").toArrow()
    languages = pc.unique(table["lang"]).to_pylist()
    texts = {k: table.filter(pc.equal(table["lang"], k))["text"].combine_chunks() for k in languages}
    return learn(texts) if texts else None


def identify_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row, judged by the whole ``text`` alone.

    ``score`` is the probability of the predicted language if all are equally
    likely beforehand. A text that is null or has no letters, or any text when
    nothing was learned, is ``und`` with score 0 and null bits. Equal code
    lengths go to the language that sorts first. Existing columns of these names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    kept = docs.drop("lang_pred", "score", "bits_per_byte")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in sliced(batches):
            texts = batch.column(batch.schema.get_field_index("text"))
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if trees is None:
                lettered, best, score, per_byte = lettered & False, *np.zeros((3, len(batch)))
            else:
                lengths = code_lengths(trees, texts)
                best = lengths.argmin(axis=1)
                least = lengths.min(axis=1)
                score = 1 / np.exp2(np.maximum(least[:, None] - lengths, -1000)).sum(axis=1)
                sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
                per_byte = least / np.maximum(sizes, 1)
            names = [trees.languages[int(k)] if ok else UNDETERMINED for k, ok in zip(best, lettered, strict=True)]
            for name, column in (
                ("lang_pred", pa.array(names, pa.string())),
                ("score", pa.array(np.where(lettered, score, 0.0), pa.float64())),
                ("bits_per_byte", pa.array(per_byte, pa.float64(), mask=~lettered)),
            ):
                batch = batch.append_column(name, column)
            yield batch

    added = with_fields(kept, lang_pred=StringType(), score=DoubleType(), bits_per_byte=DoubleType())
    return kept.mapInArrow(identify, added)


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with their own columns; all that have letters if none is labelled.

    A text in a language that was never learned counts as the learned one that is closest, and stays.
    """
    trees = learn_languages(docs)
    if trees is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    aside = {name: f"{name} of the documents" for name in ("lang_pred", "score", "bits_per_byte")}
    judged = identify_languages(docs.withColumnsRenamed(aside), trees).where(F.col("lang_pred") != UNDETERMINED)
    return judged.drop(*aside).withColumnsRenamed({kept: name for name, kept in aside.items()}).select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    trees = learn_languages(docs)
    return identify_languages(docs.select("doc_id", "text"), trees).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
