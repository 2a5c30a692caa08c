"""A corpus pipeline: from raw documents to token ids.

Every stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame.  ``run`` applies all stages and
writes each result as Parquet in the shared folder before the next one reads it.

Every stage takes whole texts of any length, an empty table, repeated rows and
nulls in any column.  A null text counts as an empty one; rows without an id are
told apart by their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonkit.llm import pairwise_quality
from seasonkit.llm.byte_bpe import encode_documents
from seasonkit.llm.exact_dedup import drop_exact_duplicates
from seasonkit.llm.queries import quality_model, tokenizer_file
from seasonkit.llm.shingle_join import drop_near_duplicates
from seasonkit.llm.source_mixing import mix_sources
from seasonkit.llm.tables import small_or_shuffled, stored
from seasonkit.sources.tables import read_table

LANGUAGE_WEIGHTS = {("en",): 5, ("de",): 2, ("fr",): 2, ("es",): 2}
# Share of the tokens that the mixture keeps.
BUDGET_SHARE = 0.9


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; each row is judged by its text alone."""
    model = quality_model(docs, read_table(spark, sf_dir, "labels"))
    return pairwise_quality.keep_good(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of texts that are equal but for white space;
    of rows that repeat in full one stays."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; texts without words have none and stay."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that languages and sources meet their weights; a null
    language or source is one of its own."""
    chosen = mix_sources(docs, ["lang", "source"], LANGUAGE_WEIGHTS, budget_share=BUDGET_SHARE, max_epochs=1)
    chosen = stored(chosen.select(F.col("doc_id").alias("_id"), F.col("body").alias("_body")).distinct())
    same = docs["doc_id"].eqNullSafe(chosen["_id"]) & (F.xxhash64(docs["text"]) == chosen["_body"])
    return docs.join(small_or_shuffled(chosen), same, "left_semi")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; ``lossless`` if they decode to its text (no ids for an empty one)."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = encode_documents(docs, ranks, keep=["doc_id", "lang", "source", "text"], decode=True)
    lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", lossless.alias("lossless"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
