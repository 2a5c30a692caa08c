"""Byte-level BPE: texts to token ids and back.

Pre-tokens are merged with a rank queue: every merge rank has a bucket of
positions in a linked list of tokens, a bitmap with a summary level tells which
buckets are in use, and find-first-set gives the lowest rank.  Entries whose
pair has changed since are skipped when they come up.  A merge costs the same
however long the pre-token is.  All new pre-tokens of a text share one queue,
and each task remembers the ids of short ones, which recur.
"""

from __future__ import annotations

import base64
import functools
import heapq
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonkit.llm.arrays import slices, text_bytes

# The split pattern of the byte-level vocabularies: contractions, words,
# numbers and other signs with a leading space, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_GROUP = 256  # buckets for each bit of the summary
_SHORT = 64
# Pre-tokens that a task remembers in each of two generations; at no more than _SHORT characters each, they take some 90 MB.
_REMEMBERED = 200_000


class RankQueue:
    """Positions by merge rank, leftmost first within a rank.  An emptied queue
    is as good as new, so one serves all texts."""

    def __init__(self, ranks: int) -> None:
        self.summary = 0
        self.groups = [0] * (ranks // _GROUP + 1)
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets[rank]
        if not bucket:
            group = rank // _GROUP
            self.groups[group] |= 1 << rank % _GROUP
            self.summary |= 1 << group
        heapq.heappush(bucket, position)

    def lowest(self) -> int:
        """The lowest rank in use."""
        group = (self.summary & -self.summary).bit_length() - 1
        bits = self.groups[group]
        return group * _GROUP + (bits & -bits).bit_length() - 1

    def emptied(self, rank: int) -> None:
        """Note that the bucket of ``rank`` has run empty."""
        group = rank // _GROUP
        self.groups[group] ^= 1 << rank % _GROUP
        if not self.groups[group]:
            self.summary ^= 1 << group


class ByteBpe:
    """Encoder and decoder for one table of ranks (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT) -> None:
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.pieces = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}  # the last generation, of which what recurs is taken over
        self.queue = RankQueue(max(ranks.values(), default=0) + 1)

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Packed token ids of each pre-token."""
        rank_of, queue = self.ranks.get, self.queue
        data = b"".join(piece + b"\0" for piece in pieces)
        # The token at i is data[i:ends[i]], the one before it starts at before[i], and
        # pairs[i] is the rank of the token at i joined with the next, -1 if there is none.
        ends = list(range(1, len(data) + 1))
        before = list(range(-1, len(data) - 1))
        pairs = [rank_of(data[i : i + 2], -1) for i in range(len(data))]
        starts, start = [], 0
        for piece in pieces:
            # At both ends of a pre-token the links make the joined slice empty, which has no rank.
            stop = start + len(piece)
            before[start], ends[stop] = -1, 0
            pairs[stop - 1] = pairs[stop] = -1
            starts.append(start)
            start = stop + 1
        for i, rank in enumerate(pairs):
            if rank >= 0:
                queue.push(rank, i)
        while queue.summary:
            lowest = least = queue.lowest()
            bucket = queue.buckets[lowest]
            while bucket and least == lowest:
                i = heapq.heappop(bucket)
                if pairs[i] != lowest:
                    continue  # stale: one of the pair has merged since
                middle, left = ends[i], before[i]
                end = ends[i] = ends[middle]
                before[end], pairs[middle] = i, -1
                pairs[i] = rank = rank_of(data[i : ends[end]], -1)
                if rank >= 0:
                    queue.push(rank, i)
                    least = min(least, rank)
                pairs[left] = rank = rank_of(data[left:end], -1)
                if rank >= 0:
                    queue.push(rank, left)
                    least = min(least, rank)
            if not bucket:
                queue.emptied(lowest)
        merged = []
        for start, piece in zip(starts, pieces):
            ids, stop = [], start + len(piece)
            while start < stop:
                ids.append(self.ranks[data[start : ends[start]]])
                start = ends[start]
            merged.append(struct.pack(f"<{len(ids)}I", *ids))
        return merged

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if len(self.known) >= _REMEMBERED:
            self.known, self.before = {}, self.known
        pieces, known, before = self.pieces.findall(text), self.known, self.before
        absent = set(pieces).difference(known)
        known.update([(piece, before[piece]) for piece in absent if piece in before])
        new = {piece: piece.encode() for piece in absent if piece not in before}
        known.update((piece, struct.pack("<I", self.ranks[data])) for piece, data in new.items() if data in self.ranks)
        parts = [piece for piece, data in new.items() if data not in self.ranks]
        known.update(zip(parts, self.merge([new[piece] for piece in parts])))
        ids = b"".join(map(known.__getitem__, pieces))
        for piece in new:
            if len(piece) > _SHORT:
                del known[piece]
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def _from_file(content: bytes) -> ByteBpe:
    lines = (line.split() for line in content.splitlines() if line)
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in lines})


def _vocabulary(spark: SparkSession, path: str):
    """The rank file, read through Spark and sent once to every executor."""
    content = spark.read.format("binaryFile").load(path).select("content").first()[0]
    return spark.sparkContext.broadcast(bytes(content))


def _added(batch: pa.RecordBatch, drop: str, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != drop]
    return pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], *columns.values()], names=[*names, *columns])


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def encode_documents(
    documents: DataFrame, rank_file: str, keep: Sequence[str] = ("doc_id",), text_column: str = "text", decode: bool = False
) -> DataFrame:
    """Encode every text; special tokens are ordinary text.

    Returns the columns named by ``keep``, ``n_tokens`` and ``token_ids``, the ids packed as
    little-endian unsigned 32-bit integers, the form of token shards; with
    ``decode`` also ``decoded``, the bytes that the ids stand for, from the same
    pass.  A null or empty text has no tokens, a very long one costs time in
    proportion to its length.  Rows are independent, so repeated ones give
    repeated results.
    """
    content = _vocabulary(documents.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _from_file(content.value)
        for batch in slices(batches):
            ids = [bpe.encode(t.tobytes().decode("utf-8", "replace")) for t in text_bytes(batch.column("_text"))]
            columns = {"n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()), "token_ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array([bpe.decode(x) for x in ids], pa.binary())
            yield _added(batch, "_text", columns)

    source = documents.select(*keep, F.col(text_column).alias("_text"))
    return source.mapInArrow(run, f"{_fields(documents.select(*keep))}, n_tokens long, token_ids binary" + ", decoded binary" * decode)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for; null and empty
    ids give no bytes, and rows are independent."""
    content = _vocabulary(encoded.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _from_file(content.value)
        for batch in slices(batches):
            decoded = [bpe.decode(x.tobytes()) for x in text_bytes(batch.column("token_ids"))]
            yield _added(batch, "", {"decoded": pa.array(decoded, pa.binary())})

    return encoded.mapInArrow(run, f"{_fields(encoded)}, decoded binary")
