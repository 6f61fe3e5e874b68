"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on all documents that the stage before it kept. Its result is written to
the shared work folder and read back, so that a lost executor costs a task of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.common import numbered, stored
from revisio.llm.mixing import mix_documents, with_domain, word_count
from revisio.llm.near_documents import near_duplicates
from revisio.llm.packing import pack_documents
from revisio.llm.quality import score_quality
from revisio.llm.toxicity import score_toxicity
from revisio.tables import load


def whole(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Each row of ``docs`` as one value ``document`` beside ``columns``, so that no name of theirs can clash."""
    return docs.select(F.struct("*").alias("document"), *columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7."""
    scored = score_toxicity(whole(docs, "doc_id", "text"), load(spark, folder, "labels"))
    return scored.filter("score < 0.7").select("document.*")


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is 0.3 or more."""
    scored = score_quality(whole(docs, "doc_id", "text"), load(spark, folder, "labels"))
    return scored.filter("score >= 0.3").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest id, and all that have none.

    Ids can be missing or come twice, so rows are compared and dropped by a number of their own.
    """
    rows = numbered(whole(docs, "doc_id", "text"), "row")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), percent=80)
    groups = stored(groups.select(F.col("doc_id").alias("row"), "component_id"), "row-groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    # Copies grow with the input, so they are matched by a shuffle at every size.
    copies = stored(groups.join(first, "row", "left_anti").select("row"), "copies").hint("shuffle_hash")
    return rows.join(copies, "row", "left_anti").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents at the standard weights of domains, languages and sources; some come twice."""
    return mix_documents(with_domain(whole(docs, "doc_id", "lang", "source", word_count()))).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", keep_one_of_each),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
