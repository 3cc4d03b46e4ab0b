"""Exact duplicates against everything seen before: a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are reduced
to one row per digest, set against the index by a sort-merge anti-join, which
shuffles none of the index, and what is new is appended.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.common import materialise, read_table, shared_folder, text_or_empty
from barsignals.llm.hot_groups import join_groups

BUCKETS = 64


def text_digest(column: str = "text") -> Column:
    """SHA-256 of a text after each run of white space became one blank; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(text_or_empty(column), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256))


class DigestIndex:
    """The digests below ``path``, a folder that all executors share, each with the id of the row that stayed.

    A new index gets ``buckets`` buckets and keeps that number; an existing one
    is opened as it is.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        try:
            buckets = spark.read.schema("buckets int").parquet(f"{path}/settings").first()["buckets"]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(f"{path}/settings")
        self.spark = spark
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        location = f"{path}/digests".replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, doc_id BIGINT, batch STRING) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")
        self.buckets = buckets

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, documents: DataFrame, batch: str | None = None) -> DataFrame:
        """Append the texts that the index lacks, and tell what became of every row.

        Returns ``doc_id, keep_id, group_size, kept, digest``: the id of the row
        that stays for this text, how many rows of these documents have it, and
        whether this row is the one.  Of equal new texts the row with the smallest
        doc_id stays (one of them if that id repeats, and a row without an id only
        if none has one).  A text that was in the index before keeps no new row.
        Null texts count as empty.  A ``batch`` that is added again, say after a
        failure, gives the same result.
        """
        batch = batch or uuid.uuid4().hex
        rows = materialise(documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                                            text_digest().alias("digest")))
        first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
        groups = materialise(rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")))
        new = groups.join(self.read().hint("merge"), "digest", "left_anti")
        (new.select("digest", F.col("first.doc_id").alias("doc_id"), F.lit(batch).alias("batch"))
         .repartition(self.buckets, "digest").write.insertInto(self.table))
        stays = groups.join(self.read().hint("merge").withColumnRenamed("doc_id", "keep_id"), "digest")
        kept_row = F.when(F.col("batch") == batch, F.col("first.row"))
        stays = materialise(stays.select("digest", "keep_id", "group_size", kept_row.alias("kept_row")))
        joined = join_groups(rows, stays, "digest", "group_size", rows.count())
        return joined.select("doc_id", "keep_id", "group_size", F.col("row").eqNullSafe(F.col("kept_row")).alias("kept"), "digest")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the row that stays for its text, from a new index."""
    index = DigestIndex(spark, f"{shared_folder(spark)}/digest-index-{uuid.uuid4().hex}")
    return index.add(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
