"""Turn a folder of documents into packed training sequences.

Five stages in a row: drop badly formed documents, keep one document of each group
of near copies, redact personal data, mix the sources by weight, and pack the rest
into sequences of 4096 tokens.  Every stage but the last returns documents with
the columns it got; its result is written before the next one reads it, so a lost
executor costs at most the stage it was in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.common import read_table
from pitchframe.llm.mixing import mix_documents
from pitchframe.llm.near_copies import group_near_copies
from pitchframe.llm.packing import pack_documents
from pitchframe.llm.pii import redact_personal_data
from pitchframe.llm.quality import keep_good_documents
from pitchframe.llm.tokens import tokenizer_file
from pitchframe.session import checkpoint_dir


def work_folder(spark: SparkSession) -> str:
    """A new folder that all executors share."""
    return f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"


def written(docs: DataFrame, folder: str) -> DataFrame:
    """The same rows, written to ``folder`` and read back."""
    docs.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the labels beside them."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Rows are told apart by a key of their own, so null and repeated ids lose nothing.
    """
    keyed = written(docs.withColumn("__row", F.monotonically_increasing_id()), f"{work_folder(spark)}/keyed")
    groups = group_near_copies(keyed.select(F.col("__row").alias("doc_id"), "text"))
    others = groups.where("doc_id != class_id").select(F.col("doc_id").alias("__row"))
    return keyed.join(others, "__row", "left_anti").select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their personal data replaced by its kind."""
    clean = redact_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and place in a sequence."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", keep_well_formed),
    ("near copies", keep_one_copy),
    ("personal data", redact),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    folder = work_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
