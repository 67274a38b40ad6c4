"""Exact token counts of every prefix of a text, by dynamic programming.

How a piece of text is encoded up to any point follows from how it is encoded
up to earlier points: its last token is the one token that ends there and stays
apart from the token before it. Filling that table from left to right gives the
token count of all prefixes in one pass, so questions such as "how many tokens
have the first n characters" or "how much of the text fits a budget" are
look-ups, not new encodings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from proclens.llm.bpe import REMEMBERED, load_bpe, text_slices, tokenizer_file
from proclens.llm.tables import read_table, with_fields

_NEVER = 1 << 40


class PrefixCounter:
    """Token counts of prefixes under a byte-level BPE tokenizer."""

    def __init__(self, source: str) -> None:
        self.bpe = load_bpe(source)
        self._ids = {t: i for i, t in self.bpe.token_bytes.items() if i not in self.bpe.special.values()}
        self._longest = max(map(len, self._ids))
        self._ranks = {(a, b): rank for rank, (a, b, _) in enumerate(self.bpe.merges)}
        self._made = {new: (rank, a, b) for rank, (a, b, new) in enumerate(self.bpe.merges)}
        self._apart: dict[tuple[int, int], bool] = {}
        self._totals: dict[str, int] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Symbols that stand at one end of a token while it is built, each with the rank that absorbs it."""
        edge, absorbed = [(token, _NEVER)], token
        while absorbed in self._made:
            rank, *parts = self._made[absorbed]
            absorbed = parts[side]
            edge.append((absorbed, rank))
        return edge

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their texts stand side by side.

        They don't if some pair across the border merges before either of its
        symbols is taken into its own token. At equal rank the leftmost pair goes first.
        """
        known = self._apart.get((left, right))
        if known is None:
            known = self._apart[left, right] = not any(
                (rank := self._ranks.get((a, b), _NEVER)) < until_a and rank <= until_b and rank < _NEVER
                for a, until_a in self._edge(left, 1)
                for b, until_b in self._edge(right, 0)
            )
        return known

    def _fill(self, piece: bytes, counts: list[int], last: list[int]) -> None:
        """Extend the table of token counts and last tokens from the prefixes it has to the whole piece."""
        ids, apart = self._ids, self._apart
        for end in range(len(counts), len(piece) + 1):
            for start in range(max(0, end - self._longest), end):
                token = ids.get(piece[start:end])
                if token is None:
                    continue
                pair = last[start], token
                if not start or (apart[pair] if pair in apart else self.stays_apart(*pair)):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break

    def piece_counts(self, piece: bytes) -> list[int]:
        """Token count of every prefix of one piece, from the empty one to the whole."""
        counts, last = [0], [-1]
        self._fill(piece, counts, last)
        return counts

    def _piece_totals(self, pieces: set[str]) -> Iterator[tuple[str, int]]:
        """Token counts of many pieces; in sorted order each one starts from the prefix it shares with the one before."""
        before, counts, last = b"", [0], [-1]
        for piece in sorted(pieces):
            data, shared = piece.encode(), 0
            for x, y in zip(before, data, strict=False):
                if x != y:
                    break
                shared += 1
            del counts[shared + 1 :], last[shared + 1 :]
            self._fill(data, counts, last)
            before = data
            yield piece, counts[-1]

    def forget(self) -> None:
        """Free what was remembered, for workers that live on."""
        self._totals, self._apart = {}, {}

    def totals(self, texts: list[str]) -> list[int]:
        """Token counts of whole texts."""
        if len(self._totals) > REMEMBERED or len(self._apart) > REMEMBERED:
            self.forget()
        totals = self._totals
        totals.update(dict.fromkeys(self.bpe.special, 1))
        split = [self.bpe.pieces(t) for t in texts]
        totals.update(self._piece_totals({p for pieces in split for p in pieces if p not in totals}))
        return [sum(map(totals.__getitem__, pieces)) for pieces in split]

    def table(self, text: str) -> np.ndarray:
        """Token count of every prefix of a text, by code points: entry n is for the first n.

        A text cut inside a piece is mostly split as the whole text is. The
        exceptions are white space that runs up to the cut, contractions cut
        short, and the strings of special tokens.
        """
        pieces = self.bpe.pieces(text)
        table, at, base, segment = np.zeros(len(text) + 1, np.int64), 0, 0, 0
        for piece in pieces:
            if piece in self.bpe.special:
                for cut in range(1, len(piece)):
                    table[at + cut] = table[segment] + self.totals([text[segment : at + cut]])[0]
                inner, segment = [1], at + len(piece)
            else:
                counts = self.piece_counts(piece.encode())
                ends = np.cumsum([len(c.encode()) for c in piece])
                inner = [counts[e] for e in ends]
                if piece in ("'re", "'ve", "'ll"):
                    inner[1] = 2
            table[at + len(piece) - len(inner) + 1 : at + len(piece) + 1] = base + np.array(inner)
            at, base = at + len(piece), base + inner[-1]
        for run in regex.finditer(r"\s{2,}", text):
            table[run.start() : run.end() + 1] = table[run.start()] + np.array(
                [self.piece_counts(run[0].encode())[len(run[0][:n].encode())] for n in range(len(run[0]) + 1)]
            )
        return table


@lru_cache(maxsize=2)
def load_counter(source: str) -> PrefixCounter:
    """The counter of a tokenizer file's text, built once in each Python worker."""
    return PrefixCounter(source)


def token_counts(docs: DataFrame, limit: int = 512, tokenizer: str | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Null and empty texts have no bytes and no tokens. Existing columns of these names are replaced.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))
    kept = docs.drop("n_bytes", "n_tokens", "over_limit")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(source.value)
        for part, texts in text_slices(batches):
            yield part.append_column("n_tokens", pa.array(counter.totals(texts), pa.int64()))
        counter.forget()

    return kept.mapInArrow(count, with_fields(kept, n_tokens=LongType())).withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
            "over_limit": F.col("n_tokens") > limit,
        }
    )


def prefix_tables(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``prefix_tokens``: the token counts of all prefixes of ``text``, ``[0]`` for a null or empty one.

    :func:`tokens_in_first` and :func:`longest_within` read their answers from it.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))
    kept = docs.drop("prefix_tokens")

    def tabulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(source.value)
        for part, texts in text_slices(batches, 1 << 20):
            tables = pa.array([counter.table(t) for t in texts], pa.list_(pa.int32()))
            yield part.append_column("prefix_tokens", tables)

    return kept.mapInArrow(tabulate, with_fields(kept, prefix_tokens=ArrayType(IntegerType())))


def tokens_in_first(characters: int) -> Column:
    """Tokens of a text's first ``characters`` code points; of the whole text if it is shorter."""
    return F.element_at("prefix_tokens", F.least(F.lit(characters + 1), F.size("prefix_tokens")))


def longest_within(budget: int) -> Column:
    """Code points in the longest prefix of a text that has at most ``budget`` tokens."""
    fits = F.transform("prefix_tokens", lambda tokens, n: F.when(tokens <= budget, n))
    return F.array_max(fits)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )
