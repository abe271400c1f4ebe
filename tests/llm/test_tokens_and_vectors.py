"""Token files, packing and vector search: exact round trips and brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchframe.llm import packing, vector_search, wavelet
from pitchframe.llm.tokens import tokenizer_file

TEXTS = [None, "", "Plain words, twice: plain words!", "Ünïcode 😀 naïve\tline\n\nend", "x1y2 " * 9000, "a", "a"]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("start", F.lit("own"))


def expected_ids(tokenizer: str, end_id: int) -> list[list[int]]:
    encode = Tokenizer.from_str(tokenizer).encode
    return [[*encode(t or "", add_special_tokens=False).ids, end_id] for t in TEXTS]


def test_wavelet_matrix_answers_like_the_plain_list():
    ids = np.random.default_rng(1).integers(0, 40, 3000).astype(np.uint32)
    matrix = wavelet.WaveletMatrix(wavelet.pack_planes(ids, 16), len(ids))
    assert matrix.decode().tolist() == ids.tolist()
    for value in (0, 7, 39, 41):
        places = np.flatnonzero(ids == value)
        for end in (0, 1, 511, 512, 2999, 3000):
            assert matrix.rank(value, end) == (places < end).sum()
        assert [matrix.select(value, i) for i in range(min(5, len(places)))] == places[:5].tolist()


def test_token_files_give_back_every_id(spark, docs, tokenizer, scratch_dir):
    path = f"{scratch_dir}/shards"
    wavelet.write_token_shards(docs, path, tokenizer, end_id=1, shard_tokens=1000)
    got = sorted(wavelet.read_documents(spark, path).collect(), key=lambda r: r["doc_id"])
    start = 0
    for r, ids in zip(got, expected_ids(tokenizer, 1), strict=True):
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_packing_places_each_id_once_with_one_short_sequence_a_task(docs, tokenizer):
    pieces = packing.pack_documents(docs.coalesce(1), tokenizer, end_id=2, window=512).collect()
    found: dict[int, list[int]] = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own = found.setdefault(p["doc_id"], [])
        assert p["start"] == len(own)
        own.extend(np.frombuffer(p["ids"], "<u4").tolist())
    assert [found[i] for i in range(len(TEXTS))] == expected_ids(tokenizer, 2)
    fill: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == fill.get(p["sequence_id"], 0)
        fill[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(fill.values()) <= 512 and sum(n < 512 for n in fill.values()) <= 1


def test_vector_search_matches_all_inner_products(spark):
    vectors = np.random.default_rng(2).integers(-90, 90, (400, 24))
    vectors[11] = vectors[12] = vectors[13]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist())]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    found = vector_search.top_vectors(frame, F.col("id") % 50 == 0, k=5, block=64, query_block=3).collect()
    want = set()
    for q in range(0, 400, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_vector_blocks_never_pass_through_the_driver(spark):
    vectors = np.random.default_rng(3).integers(-90, 90, (120, 8))
    vectors[7] *= 10**6
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    found = vector_search.top_vectors(frame, F.col("id") % 50 == 0, k=1, block=16, query_block=2)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    want = {q: max(int(vectors[i] @ vectors[q]) for i in range(120) if i != q) for q in (0, 50, 100)}
    assert {r["query_id"]: r["score"] for r in found.collect()} == want


def test_odd_vectors_take_no_part(spark, scratch_dir):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, 0.25]), (1, [1.0, 0.0]), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, None), (5, [None, 1.0]), (6, []), (None, [1.0, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = vector_search.nearest_embeddings_job(spark, scratch_dir).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 128 * 256)]


def test_empty_tables(spark, tokenizer, scratch_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, tokenizer, end_id=2).count() == 0
    wavelet.write_token_shards(none, f"{scratch_dir}/none", tokenizer, end_id=1)
    assert wavelet.read_documents(spark, f"{scratch_dir}/none").count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    assert vector_search.top_vectors(vectors, F.col("id") % 50 == 0).count() == 0
