"""Token counts under a unigram vocabulary, without building the tokens.

A segmentation of a text has the sum of its pieces' scores as score, and the
best one counts.  An Aho-Corasick automaton lists every vocabulary piece that
ends at each character; dynamic programming keeps the best score and its number
of pieces for each prefix.  No back-pointers are stored.

Ties go to the piece that starts first, as in the reference implementations.
A character that no piece covers alone costs ``UNKNOWN_PENALTY`` below the
lowest score and counts as its UTF-8 bytes when the vocabulary has byte pieces,
otherwise a run of such characters is one token.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_PENALTY = 10.0
SPACE = "▁"
_REMEMBERED = 500_000
_SHORT = 64


class UnigramCounter:
    """Counts tokens; ``pieces`` gives each piece with its score."""

    def __init__(self, pieces: Iterable[tuple[str, float]], byte_pieces: bool = True) -> None:
        pieces = [(piece, score) for piece, score in pieces if piece]
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.byte_pieces = byte_pieces
        # Texts can be cut before a space when no piece has a space after another sign.
        apart = SPACE in self.single and not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        self.parts = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s).+")
        self.known: dict[str, int] = {}

    def _best(self, part: str) -> int:
        """Number of pieces in the best segmentation of ``part``."""
        size = len(part)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for end, piece in self.automaton.iter(part):
            ending[end].append(piece)
        scores, counts = [0.0] * (size + 1), [0] * (size + 1)
        unknown = [False] * (size + 1)
        for end in range(1, size + 1):
            found = sorted(ending[end - 1], reverse=True)
            best, count, odd = -float("inf"), 0, False
            for length, score in found:
                total = scores[end - length] + score
                if total > best:
                    best, count, odd = total, counts[end - length] + 1, False
            if part[end - 1] not in self.single and scores[end - 1] + self.unknown > best:
                best, odd = scores[end - 1] + self.unknown, True
                if self.byte_pieces:
                    count = counts[end - 1] + len(part[end - 1].encode())
                else:
                    count = counts[end - 1] + (not unknown[end - 1])
            scores[end], counts[end], unknown[end] = best, count, odd
        return counts[size]

    def count(self, text: str) -> int:
        """Tokens of ``text``; white space must already be ``SPACE``."""
        total = 0
        for part in self.parts.findall(text):
            n = self.known.get(part)
            if n is None:
                n = self._best(part)
                if len(part) <= _SHORT:
                    if len(self.known) >= _REMEMBERED:
                        self.known.clear()
                    self.known[part] = n
            total += n
        return total


@functools.lru_cache(maxsize=2)
def _from_model(model: bytes) -> UnigramCounter:
    import sentencepiece

    p = sentencepiece.SentencePieceProcessor(model_proto=model)
    ordinary = [i for i in range(len(p)) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
    return UnigramCounter([(p.id_to_piece(i), p.get_score(i)) for i in ordinary], any(map(p.is_byte, range(len(p)))))


def count_tokens(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``n_tokens`` of every document.

    ``model_file`` is a sentencepiece model, whose pieces and scores are read
    as a unigram vocabulary.  A space is put before the text and every space
    becomes the vocabulary's space sign.  A null or empty text has no tokens;
    rows are independent of each other and other columns are ignored.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(bytes(spark.read.format("binaryFile").load(model_file).select("content").first()[0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _from_model(model.value)
        for batch in batches:
            texts = (text.as_py() for text in batch.column("_text"))
            counts = [counter.count(SPACE + text.replace(" ", SPACE)) if text else 0 for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(counts, pa.int64())], names=["_id", "n_tokens"])

    kind = documents.schema[id_column].dataType.simpleString()
    source = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    return source.mapInArrow(run, f"_id {kind}, n_tokens long").withColumnRenamed("_id", id_column)
