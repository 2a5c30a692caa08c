"""Array helpers that run inside tasks: texts of an Arrow batch as bytes, words,
shingles and fingerprints of fixed-length runs.

Words are maximal runs of bytes other than the six ASCII white-space
characters, so they are the same whether a text is read as bytes or as
characters.  Fingerprints are 64-bit and computed for a whole text at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Sums of powers can be made to collide in long words, so those are hashed as a whole.
_LONG_WORD = 256

_random = np.random.default_rng(20_240_501)
BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_FOLDED_CODES = BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in small pieces, so that what is made of a whole batch is never held together."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of a string column; a null is empty."""
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    present = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield values[ends[i] : ends[i + 1]] if present[i] else values[:0]


def word_bounds(data: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word; ``gaps`` tells which bytes lie between words."""
    padded = np.ones(len(data) + 2, bool)
    np.take(gaps, data, out=padded[1:-1])
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(32)
    return out


def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One fingerprint for each ordered pair."""
    return mixed(left * np.uint64(0xC2B2AE3D27D4EB4F) + (right ^ (right >> np.uint64(31))) * np.uint64(0x165667B19E3779F9))


def _power_tables(size: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < size:
        grown = 1 << size.bit_length()
        for name, base in (("_powers", _BASE), ("_inverse_powers", _INVERSE)):
            table = np.full(grown, base, np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)


def _sums(symbols: np.ndarray) -> np.ndarray:
    """Running sums of symbols times powers of one base; the difference of two,
    divided by the power at its start, depends only on the symbols between."""
    _power_tables(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers[: len(symbols)], out=sums[1:])
    return sums


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A fingerprint for every word; ``fold_case`` reads A-Z as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = _sums((_FOLDED_CODES if fold_case else BYTE_CODES)[data])
    codes = mixed((sums[ends] - sums[starts]) * _inverse_powers[starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > _LONG_WORD):
        word = data[starts[i] : ends[i]].tobytes()
        codes[i] = xxhash.xxh3_64_intdigest(word.lower() if fold_case else word)
    return codes


def run_codes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint for the ``length`` symbols from every start."""
    if len(symbols) < length:
        return np.zeros(0, np.uint64)
    sums = _sums(symbols)
    return mixed((sums[length:] - sums[:-length]) * _inverse_powers[: len(symbols) - length + 1])


def shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles of ``size`` words, sorted; a shorter text is one
    shingle as a whole and a text without words has none."""
    if not len(codes):
        return codes
    if len(codes) < size:
        return paired(run_codes(codes, len(codes)), np.array([len(codes)], np.uint64))
    return np.unique(run_codes(codes, size))


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` places lie in one of the half-open spans."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit fingerprints as Spark's signed long."""
    return np.ascontiguousarray(values, np.uint64).view(np.int64)
