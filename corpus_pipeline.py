"""From raw documents to token ids: the cleaning steps of a training corpus.

Each stage works on all that the one before it kept, and its result is written
before the next one reads it.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.bpe import encode_documents, tokenizer_text
from barsignals.llm.common import broadcast_if_small, materialise, read_table
from barsignals.llm.decontamination import find_items
from barsignals.llm.jaccard_join import near_duplicate_groups
from barsignals.llm.line_quality import score_documents, train_line_model
from barsignals.llm.personal_data import find_personal_data


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a ``row_id`` each, as doc_id may be missing or repeat; written, so that the numbers stay."""
    return materialise(docs.withColumn("row_id", F.monotonically_increasing_id()))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered documents whose row_id is not among ``dropped``, without their numbers."""
    return rows.join(broadcast_if_small(materialise(dropped.select("row_id").distinct())), "row_id", "left_anti").drop("row_id")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line classifier takes for junk."""
    model = train_line_model(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return score_documents(docs, model).where("quality_score >= 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep one row: that with the smallest id, or any if none has an id."""
    rows = _numbered(docs)
    groups = near_duplicate_groups(rows.select(F.col("row_id").alias("doc_id"), "text"))
    members = materialise(groups.select(F.col("doc_id").alias("row_id"), "component_id").join(rows.select("row_id", "doc_id"), "row_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id"))
    kept = (members.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
            .select("component_id", F.col("first.row_id").alias("kept_id")))
    return _without(rows, members.join(broadcast_if_small(materialise(kept)), "component_id").where("row_id != kept_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows = _numbered(docs)
    found = find_items(rows.select(F.col("row_id").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return _without(rows, found.select(F.col("doc_id").alias("row_id")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count characters anew."""
    found = find_personal_data(docs)
    return found.withColumns({"text": F.col("pii_redacted"), "n_chars": F.length("pii_redacted").cast("long")}).select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids, four little-endian bytes each, and their number."""
    # A small cache, as the Python workers of the stages before still hold their own memory.
    return encode_documents(docs, tokenizer_text(), cached_words=100_000).select("doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
