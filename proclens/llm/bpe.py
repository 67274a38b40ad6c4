"""Byte-level BPE: encoding with a pair occurrence index, and decoding.

A tokenizer file names 256 byte tokens and a ranked list of merges. Encoding
splits a text into pieces and, within each piece, keeps applying the merge of
lowest rank. Here all new pieces of a batch of documents are laid out behind
each other, an index maps every mergeable pair to its positions, and the ranks
that occur are applied once each, in ascending order, updating the index around
every merge. Pieces repeat, so their ids are remembered from batch to batch.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from proclens.llm.tables import free_buffers, read_table, with_fields

#: Splits a text into the pieces that merges never cross, as the tokenizer files in this format expect.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces remembered during one task; at the bound the memory starts afresh, results stay the same.
REMEMBERED = 200_000
#: Between pieces in the layout, and in place of a symbol that was merged into its left neighbour.
_GAP, _MERGED = -1, -2


def byte_letters() -> list[str]:
    """The character that stands for each byte in the tokenizer file: itself if printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _every_other(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Places where a pair of equal symbols can merge left to right: in a run, a merge uses up the next place."""
    taken: list[int] = []
    used = -1
    for at in places.tolist():
        if at != used:
            taken.append(at)
            used = after[at]
    return np.array(taken, np.int64)


class ByteBpe:
    """A tokenizer read from the text of its JSON file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        vocabulary = spec["model"]["vocab"]
        letters = byte_letters()
        as_byte = {c: bytes([b]) for b, c in enumerate(letters)}
        self.token_bytes = {i: b"".join(as_byte[c] for c in t) for t, i in vocabulary.items()}
        self.byte_ids = np.array([vocabulary[c] for c in letters])
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        pairs = np.array([(a << 32) + b for a, b, _ in self.merges])
        self._pair_ranks = np.argsort(pairs)
        self._pairs = pairs[self._pair_ranks]
        made = set(self.byte_ids.tolist())
        for rank, (a, b, new) in enumerate(self.merges):
            if a not in made or b not in made or new in made:
                raise ValueError(f"merge {rank} does not build on earlier ones; ranks can't be applied in order")
            made.add(new)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self._piece = regex.compile(PIECES)
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text in order; the string of a special token is a piece of its own."""
        if not any(t in text for t in self.special):
            return self._piece.findall(text)
        out: list[str] = []
        for k, part in enumerate(self._special.split(text)):
            out += [part] if k % 2 else self._piece.findall(part)
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge for each pair of symbols, -1 where there is none."""
        pairs = (left << 32) + right
        place = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[place] == pairs, self._pair_ranks[place], -1)

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each piece, merging all of them together rank by rank."""
        data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        ids = self.byte_ids[data]
        ids[ends] = _GAP
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        where: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(places: np.ndarray, ranks: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            order = order[np.searchsorted(ranks[order], 0) :]
            ranks, places = ranks[order], places[order]
            if not len(ranks):
                return
            begins = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, a, b in zip(ranks[begins].tolist(), begins, [*begins[1:], len(ranks)], strict=True):
                if rank in where:
                    where[rank].append(places[a:b])
                else:
                    where[rank] = [places[a:b]]
                    heappush(active, rank)

        note(np.arange(len(ids) - 1), self._rank(ids[:-1], ids[1:]))
        while active:
            rank = heappop(active)
            left, right, new = self.merges[rank]
            at = np.concatenate(where.pop(rank))
            at = at[(ids[at] == left) & (ids[after[at]] == right)]
            if left == right:
                at = _every_other(np.unique(at), after)
            follower = after[at]
            ids[at], ids[follower] = new, _MERGED
            beyond = after[follower]
            after[at], before[beyond] = beyond, at
            ahead = before[at]
            starts = np.concatenate([ahead, at])
            note(starts, self._rank(ids[starts], ids[np.concatenate([at, beyond])]))
        kept = ids[ids != _MERGED]
        packed, ends = kept.astype("<u4").tobytes(), np.flatnonzero(kept == _GAP)
        return [packed[4 * a : 4 * b] for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist(), strict=True)]

    def forget(self) -> None:
        """Free what was remembered, for workers that live on."""
        self._known = {}

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts, as little-endian unsigned 32-bit integers."""
        split = [self.pieces(t) for t in texts]
        if len(self._known) > REMEMBERED:
            self.forget()
        known = self._known
        for t, i in self.special.items():
            known[t] = i.to_bytes(4, "little")
        new = list({p for pieces in split for p in pieces if p not in known})
        known.update(zip(new, self.merge_all([p.encode() for p in new]) if new else [], strict=True))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(source: str) -> ByteBpe:
    """The tokenizer of a file's text, built once in each Python worker."""
    return ByteBpe(source)


def tokenizer_file(path: str | None = None) -> str:
    """Text of a tokenizer's JSON file; by default byte_bpe_50k.json in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def text_slices(batches: Iterator[pa.RecordBatch], most: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches so that the ``text`` of one slice has about ``most`` bytes; null texts come as empty ones."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text"))
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if b > a:
                part = batch.slice(a, b - a)
                yield part, [t or "" for t in texts.slice(a, b - a).to_pylist()]
    free_buffers()


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add the binary column ``ids`` (packed 32-bit token ids) of ``text`` to every row.

    Special tokens that stand in a text are encoded as such; none are added. A
    null or empty text has no ids. An existing column ``ids`` is replaced.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))
    kept = docs.drop("ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(source.value)
        for part, texts in text_slices(batches):
            yield part.append_column("ids", pa.array(bpe.encode_batch(texts), pa.binary()))
        bpe.forget()

    return kept.mapInArrow(encode, with_fields(kept, ids=BinaryType()))


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add the string column ``decoded``, the text that the packed ``ids`` stand for; null for null ids."""
    source = encoded.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))
    kept = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(source.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = part.column(part.schema.get_field_index("ids")).to_pylist()
                texts = [None if i is None else bpe.decode(i) for i in ids]
                yield part.append_column("decoded", pa.array(texts, pa.string()))

    return kept.mapInArrow(decode, with_fields(kept, decoded=StringType()))


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``ids`` as :func:`encode_documents` does and ``decoded``, the text they decode to, in one pass."""
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))
    kept = docs.drop("ids", "decoded")

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(source.value)
        for part, texts in text_slices(batches):
            ids = bpe.encode_batch(texts)
            decoded = pa.array(map(bpe.decode, ids), pa.string())
            yield part.append_column("ids", pa.array(ids, pa.binary())).append_column("decoded", decoded)
        bpe.forget()

    return kept.mapInArrow(both, with_fields(kept, ids=BinaryType(), decoded=StringType()))


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: token count, and fingerprints of its ids and of the text decoded from them."""
    return encode_and_decode(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
