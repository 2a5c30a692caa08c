"""Every stage of the corpus pipeline on the documents that the one before it kept, and the models on odd rows."""

from __future__ import annotations

import base64
import re

import corpus_pipeline
import pytest
import tiktoken

from seasonkit.llm import pairwise_quality
from seasonkit.llm.byte_bpe import SPLIT, decode_documents, encode_documents
from seasonkit.llm.queries import quality_model, tokenizer_file
from seasonkit.llm.shingle_join import near_duplicate_groups
from seasonkit.llm.token_counts import count_tokens

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """What each stage returned, by name; the documents under ``documents``."""
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Made-up odd rows: no text, an empty one, no id, no language and a copy.
    odd = [(900_001, None, "en", "src0", 0), (900_002, "", "en", "src0", 0), (None, "no id at all", None, None, 12), (900_003, "no id  at all", "en", "src1", 13)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    found = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        found[name] = docs
    return found


def test_stages_keep_the_columns_and_only_rows_of_their_input(stages):
    names = list(stages)
    for before, name in zip(names, names[1:-1]):
        assert stages[name].columns == COLUMNS
        assert stages[name].exceptAll(stages[before]).isEmpty()
        assert 0 < stages[name].count() <= stages[before].count()


def test_quality_keeps_what_the_model_accepts(stages, spark, data_dir):
    model = quality_model(stages["documents"], spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet"))
    scored = pairwise_quality.score_documents(stages["documents"], model)
    assert stages["quality"].count() == scored.filter(scored.score >= pairwise_quality.THRESHOLD).count()


def test_copies_are_gone_after_the_duplicate_stages(stages):
    texts = [re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in stages["exact_duplicates"].collect()]
    before = {re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in stages["quality"].collect()}
    assert len(texts) == len(set(texts)) and set(texts) == before
    groups = near_duplicate_groups(stages["near_duplicates"]).filter("n_shingles > 0")
    assert groups.count() == groups.select("component_id").distinct().count()


def test_tokens_stand_for_the_texts(stages):
    tokens = stages["tokens"].collect()
    assert len(tokens) == stages["mixture"].count() and all(r.lossless for r in tokens)


def test_tokenizers_and_models_on_odd_rows(spark, stages, data_dir):
    texts = [(1, "some text"), (1, "some text"), (None, "x"), (2, None), (3, ""), (4, "ab" * 100_000)]
    docs = spark.createDataFrame([(*row, "t", 1.0) for row in texts], "doc_id long, text string, token_ids string, score double")
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = decode_documents(encode_documents(docs, ranks), ranks).collect()
    with open(ranks, "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    want = sorted((str(i), len(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in texts)
    assert sorted((str(r.doc_id), r.n_tokens, bytes(r.decoded)) for r in encoded) == want
    assert encode_documents(docs.limit(0), ranks).count() == 0

    counted = count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    assert counted.count() == len(texts) and count_tokens(docs.limit(0), tokenizer_file("piece_bpe_32k.model")).count() == 0

    model = quality_model(stages["documents"], spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet"))
    scores = pairwise_quality.score_documents(docs, model).collect()
    assert len(scores) == len(texts) and all(0 <= r.score <= 1 for r in scores)
    assert pairwise_quality.keep_good(docs.limit(0), model).count() == 0
