"""Phrases whose words occur together more often than their parts would suggest.

Texts are cut into overlapping chunks wherever a hash of the next three words
says so (a prefix-free parse).  Equal passages give equal chunks wherever they
stand, so a passage copied many times is stored and read once, with its
frequency.  A chunk ends with the three words that start the next one; phrases
are counted in the chunk that owns their first word, so each occurrence counts
exactly once.

A phrase can only be frequent if its parts are.  Filters of fixed size hold the
frequent words and word pairs; they let a few others through, which the
final exact count removes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonkit.llm.arrays import paired, run_codes, signed, slices, text_bytes, word_bounds, word_codes
from seasonkit.llm.tables import stored

MAX_WORDS = 4
_OVERLAP = MAX_WORDS - 1
_CHUNK_WORDS = 48  # words between two cuts, on average

_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _PIECE_ENDS.copy()
_GAPS[[0x20, 0x09]] = True

# Bits of a filter, kept as 64-bit words: 16 MB, whatever the corpus.
_FILTER_BITS = 27
# Bytes of chunks counted together.
_BLOCK = 3 << 20


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows, chunks, tails = [], [], []
        for row, data in enumerate(text_bytes(batch.column("text"))):
            raw = data.tobytes().lower()
            data = np.frombuffer(raw, np.uint8)
            starts, ends = word_bounds(data, _GAPS)
            if not len(starts):
                continue
            windows = run_codes(word_codes(data, starts, ends), _OVERLAP)
            cuts = np.flatnonzero(windows[1:] % np.uint64(_CHUNK_WORDS) == 0) + 1
            chunks += [raw[a:b] for a, b in zip(starts[np.append(0, cuts)].tolist(), [*ends[cuts + _OVERLAP - 1].tolist(), ends[-1]], strict=True)]
            tails += [_OVERLAP] * len(cuts) + [0]
            rows += [row] * (len(cuts) + 1)
        lang = batch.column("lang").take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([lang, pa.array(chunks, pa.binary()), pa.array(tails, pa.int32())], names=["lang", "chunk", "tail"])


class _Phrases:
    """The phrases of up to ``longest`` words in many chunks: ``codes[k - 1][i]``
    stands for the ``k`` words from word ``i`` on."""

    def __init__(self, table: pa.Table, longest: int) -> None:
        chunks = table.column("chunk").to_pylist()
        self.text = b"\n".join(chunks)
        data = np.frombuffer(self.text, np.uint8)
        self.starts, self.ends = word_bounds(data, _GAPS)
        first = np.cumsum([0, *map(len, chunks[:-1])]) + np.arange(len(chunks))
        self.chunk = np.searchsorted(first, self.starts, "right") - 1
        last = np.searchsorted(self.chunk, np.arange(len(chunks)), "right")
        self.owned = np.arange(len(self.starts)) < (last - table.column("tail").to_numpy())[self.chunk]
        self.weight = table.column("n").to_numpy()[self.chunk]
        piece = np.cumsum(_PIECE_ENDS[data])[self.starts]
        langs = table.column("lang").combine_chunks().dictionary_encode()
        self.langs, self.lang = langs.dictionary.to_pylist(), langs.indices.to_numpy()[self.chunk]
        names = [np.frombuffer(x.encode(), np.uint8) for x in self.langs]
        seeds = np.array([word_codes(x, np.array([0]), np.array([len(x)]))[0] for x in names], np.uint64)
        words = word_codes(data, self.starts, self.ends)
        self.codes, self.whole = [paired(seeds[self.lang], words)], [np.ones(len(words), bool)]
        for k in range(1, longest):
            self.codes.append(paired(self.codes[-1][:-1], words[k:]))
            self.whole.append(piece[k:] == piece[: len(piece) - k])

    def counted(self, k: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct codes of the chosen phrases of ``k`` words, a place of each and its frequency."""
        places = np.flatnonzero(chosen & self.whole[k - 1] & self.owned[: len(chosen)])
        codes, first, which = np.unique(self.codes[k - 1][places], return_index=True, return_inverse=True)
        counts = np.zeros(len(codes), np.int64)
        np.add.at(counts, which, self.weight[places])
        return codes, places[first], counts


def _blocks(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[_Phrases]:
    held, size = [], 0
    for batch in slices(batches):
        held.append(batch)
        size += batch.nbytes
        if size >= _BLOCK:
            yield _Phrases(pa.Table.from_batches(held), longest)
            held, size = [], 0
    if size:
        yield _Phrases(pa.Table.from_batches(held), longest)


def _held(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which codes are in a filter."""
    place = codes >> np.uint64(64 - _FILTER_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _filter(chunks: DataFrame, codes_of: Callable[[_Phrases], tuple], longest: int, min_count: int):
    """Broadcast a filter of the codes that occur at least ``min_count`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases in _blocks(batches, longest):
            codes, _, counts = codes_of(phrases)
            yield pa.RecordBatch.from_arrays([pa.array(signed(codes)), pa.array(counts)], names=["code", "n"])

    place = F.shiftrightunsigned("code", 64 - _FILTER_BITS)
    slots = (
        chunks.mapInArrow(run, "code long, n long")
        .groupBy("code")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_count)
        .groupBy(F.shiftright(place, 6).alias("slot"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(code, {64 - _FILTER_BITS}) & 63 AS INT))")).alias("bits"))
    )
    rows = stored(slots).toArrow()  # at most one row for each 64 bits of the filter
    bits = np.zeros(1 << (_FILTER_BITS - 6), np.uint64)
    bits[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return chunks.sparkSession.sparkContext.broadcast(bits)


def _frequent_phrases(chunks: DataFrame, min_count: int) -> DataFrame:
    """``lang, words, phrase, n`` of every phrase that occurs ``min_count`` times;
    the row of 0 words holds the number of all words of a language."""
    words = _filter(chunks, lambda p: p.counted(1, p.whole[0]), 1, min_count)

    def pairs_of(phrases: _Phrases) -> tuple:
        known = _held(words.value, phrases.codes[0])
        return phrases.counted(2, known[:-1] & known[1:])

    pairs = _filter(chunks, pairs_of, 2, min_count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases in _blocks(batches, MAX_WORDS):
            known = [_held(words.value, phrases.codes[0]), phrases.whole[1] & _held(pairs.value, phrases.codes[1])]
            for _ in range(2, MAX_WORDS):
                known.append(known[-1][:-1] & known[-1][1:])
            totals = np.zeros(len(phrases.langs), np.int64)
            np.add.at(totals, phrases.lang[phrases.owned], phrases.weight[phrases.owned])
            yield _phrase_rows(phrases.langs, 0, [b""] * len(totals), totals)
            for k, chosen in enumerate(known, 1):
                _, places, counts = phrases.counted(k, chosen)
                ends = phrases.ends[places + k - 1].tolist()
                texts = [b" ".join(phrases.text[a:b].split()) for a, b in zip(phrases.starts[places].tolist(), ends, strict=True)]
                yield _phrase_rows([phrases.langs[i] for i in phrases.lang[places].tolist()], k, texts, counts)

    rows = chunks.mapInArrow(run, "lang string, words int, phrase string, n long")
    summed = rows.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return summed.filter((F.col("n") >= min_count) | (F.col("words") == 0))


def _phrase_rows(langs: list[str], words: int, texts: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(langs, pa.string()), pa.array(np.full(len(texts), words, np.int32)), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts)]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "n"])


def _best_cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase of several words with its lowest-scoring cut in two (the earliest of equal ones)."""
    cut = F.explode(F.expr("sequence(1, words - 1)")).alias("k")
    parts = phrases.filter("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), cut)
    parts = parts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
    single = phrases.filter("words > 0")
    count_of = lambda side, name: single.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    joined = parts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) DIV CAST(l + r AS DECIMAL(20, 0))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return joined.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _longest_around(phrases: DataFrame) -> DataFrame:
    """For each phrase inside a longer one, how often the most frequent longer one occurs."""
    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> "
        "transform(sequence(1, words - size + 1), i -> array_join(slice(split(phrase, ' '), i, size), ' '))))"
    )
    longer = phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
    return longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def find_collocations(
    documents: DataFrame, keep: int = 2000, min_count: int = 30, lang_column: str = "lang", text_column: str = "text"
) -> DataFrame:
    """The ``keep`` strongest phrases of two to four words in every language.

    Letters A-Z are read as a-z; a phrase never crosses punctuation or a line
    end.  A phrase scores by its frequency ``a`` against those of its two parts
    ``l`` and ``r``, at the cut that speaks least for it.  One that occurs
    mostly (80 %) inside a longer frequent phrase is left out.  Returns the
    language, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``; equal scores go by frequency, then by text.

    A null language is ``und``; null and empty texts hold no words; repeated
    rows count each time; other columns are ignored.
    """
    source = documents.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    parsed = source.mapInArrow(_chunks, "lang string, chunk binary, tail int")
    chunks = stored(parsed.groupBy("lang", "chunk", "tail").agg(F.count(F.lit(1)).alias("n")))
    phrases = stored(_frequent_phrases(chunks, min_count))
    totals = phrases.filter("words = 0").select("lang", F.col("n").alias("total"))
    chosen = _best_cuts(phrases).join(_longest_around(phrases), ["lang", "phrase"], "left")
    chosen = chosen.filter("around IS NULL OR CAST(100 AS DECIMAL(20, 0)) * around < CAST(80 AS DECIMAL(20, 0)) * a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = chosen.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= keep)
    return ranked.join(totals, "lang").select(
        F.col("lang").alias(lang_column), "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )
