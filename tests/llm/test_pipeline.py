"""The corpus pipeline from odd documents to packed sequences."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_take_effect_and_keep_the_columns(spark, scratch_dir):
    def text(seed: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(90))

    # The address is made up for the test.
    rows = [(i, "web", "en", text(i) + " bo@x.co") for i in range(30)]
    rows += [(100, "web", "en", rows[0][3]), (101, None, None, None), (102, "web", "en", "short"), (None, "book", None, text(99))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")

    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, scratch_dir).checkpoint()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[:3] == [32, 31, 31]
    assert docs.where("text like '%@%'").count() == 0
    assert docs.where("doc_id is null").count() == 2

    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {p["doc_id"] for p in packed} <= {*range(30), 100, None}
    assert len({p["doc_id"] for p in packed} & {0, 100}) == 1


def test_repeated_and_null_ids_lose_no_other_text(spark, scratch_dir):
    one, two = (" ".join(f"{w}{i}" for i in range(120)) for w in ("ab", "cd"))
    rows = [(1, one), (2, f"{one} more"), (2, two), (None, f"{two} more"), (None, "a third text of six words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r["text"] for r in corpus_pipeline.keep_one_copy(spark, docs, scratch_dir).collect()]
    assert sorted(t[:4] for t in kept) == ["a th", "ab0 ", "cd0 "]
