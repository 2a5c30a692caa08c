"""Corpus jobs over the tables of one folder (``<folder>/<table>.parquet``).

Each function takes the session and the folder, runs one operator over its
whole table and returns one row per document or page.  Tokenizer files are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonkit.llm import pairwise_quality as quality
from seasonkit.llm.byte_bpe import encode_documents
from seasonkit.llm.collocations import find_collocations
from seasonkit.llm.exact_dedup import find_exact_duplicates
from seasonkit.llm.lexical_search import search
from seasonkit.llm.main_text import extract_main_text
from seasonkit.llm.personal_data import PLAIN_KINDS, count_of, find_personal_data, listed
from seasonkit.llm.repeated_bytes import remove_repeated_bytes
from seasonkit.llm.repeated_passages import remove_repeated_passages
from seasonkit.llm.rule_ledger import MEASURES, passes, rule_ledger
from seasonkit.llm.shingle_join import near_duplicate_groups
from seasonkit.llm.source_mixing import mix_sources
from seasonkit.llm.token_counts import count_tokens
from seasonkit.sources.tables import read_table

# Relative weights of the first two levels; sources of one language are equal.
MIXTURE = {
    ("web",): 0.6,
    ("books",): 0.4,
    **{(domain, lang): weight for domain in ("web", "books") for lang, weight in (("en", 5), ("de", 2), ("fr", 2), ("es", 2))},
}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _hex_sha256(column: str) -> Column:
    return F.sha2(F.col(column), 256)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    ledger = rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select("doc_id", *MEASURES, (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed")


def held_out() -> Column:
    """A quarter of all documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.PairwiseModel:
    return quality.train(documents, labels.filter(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    documents = read_table(spark, folder, "documents")
    model = quality_model(documents, read_table(spark, folder, "labels"))
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return quality.score_documents(documents, model).select("doc_id", held_out().alias("held_out"), "score", predicted)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen so that domains, languages and sources meet their weights.

    The first ten sources are the web, the others books."""
    documents = read_table(spark, folder, "documents")
    number = F.regexp_extract("source", r"(\d+)$", 1).try_cast("int")
    domain = F.when(number < 10, "web").otherwise("books")
    return mix_sources(documents.withColumn("domain", domain), ["domain", "lang", "source"], MIXTURE).drop("body")


def document_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated byte passages."""
    cut = remove_repeated_bytes(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", _hex_sha256("kept").alias("kept_sha256"))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated word passages."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", _hex_sha256("kept").alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    encoded = encode_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), decode=True)
    return encoded.select(
        "doc_id", "n_tokens", _hex_sha256("token_ids").alias("ids_sha256"), _hex_sha256("decoded").alias("decoded_sha256")
    )


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    groups = find_exact_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("text_hash")).alias("text_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the plain kinds and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    counts = [count_of(kind).alias(f"n_{kind}") for kind in PLAIN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(*PLAIN_KINDS), 256).alias("base_sha256"), listed().alias("spans"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents most like each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return find_collocations(read_table(spark, folder, "documents"))
