"""The tables the scheduled jobs write, as Parquet folders under one root.

``market_data`` and ``rsi_weekly`` are partitioned by year.  A merge reads
only the partitions its batch touches, joins on the key, checkpoints the
merged rows (so the plan no longer reads the files it is about to replace)
and rewrites just those partitions with dynamic partition overwrite.  That is
a single-writer protocol: it is not atomic across partitions, and two jobs
must not merge into the same table at once.  Log tables are append-only.

Dynamic overwrite leaves a partition without new rows as it was.  A merge that
deletes therefore writes one row of nulls to each year it deletes from; reads
leave such rows out, and the next merge into that year drops them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsignals import schemas
from barsignals.functions import timestamp_ntz
from barsignals.session import checkpoint_dir

TABLES = {
    "market_data": (schemas.MARKET_DATA, "date"),
    "rsi_weekly": (schemas.RSI_WEEKLY, "week_start"),
    "rsi_state": (schemas.RSI_STATE, "week_start"),
    "quarantine": (schemas.QUARANTINE, None),
    "trading_signals": (schemas.TRADING_SIGNALS, None),
    "model_predictions": (schemas.MODEL_PREDICTIONS, None),
    "pipeline_runs": (schemas.PIPELINE_RUNS, None),
    "training_metrics": (schemas.TRAINING_METRICS, None),
    "model_registry": (schemas.MODEL_REGISTRY, None),
    "signal_log_deduped": (None, None),
    "weekly_bars": (schemas.WEEKLY_BARS, "week_start"),
    "signal_alerts": (schemas.SIGNAL_ALERTS, "date"),
    "stream_primary": (schemas.STREAM_BEST, "date"),
    "stream_csv": (schemas.STREAM_BEST, "date"),
    "stream_feed_keys": (schemas.FEED_KEYS, None),
}


class Store:
    """Named tables below ``root`` (a shared folder on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        checkpoint_dir(spark)

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def models_path(self) -> str:
        return os.path.join(self.root, "models")

    def _schema(self, table: str) -> T.StructType:
        schema, part = TABLES[table]
        if part is not None:
            schema = T.StructType(schema.fields + [T.StructField("year", T.IntegerType(), True)])
        return schema

    def read(self, table: str, keep_partition: bool = False) -> DataFrame:
        """The table, or an empty frame of its schema before the first write."""
        schema = self._schema(table)
        try:
            reader = self.spark.read.schema(schema)
            if TABLES[table][1] is None:
                reader = reader.option("recursiveFileLookup", "true")
            df = reader.parquet(self.path(table))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            df = self.spark.createDataFrame([], schema)
        part = TABLES[table][1]
        if part is not None:
            df = df.where(F.col(part).isNotNull())
            if not keep_partition:
                df = df.drop("year")
        return df

    def read_touched(self, table: str, keys: DataFrame) -> DataFrame:
        """Stored rows of the year partitions that ``keys`` (with the table's
        date column) touch; the year list is broadcast, so only those
        partitions are scanned (dynamic partition pruning)."""
        part = TABLES[table][1]
        years = keys.select(F.year(part).alias("year")).distinct()
        return (self.read(table, keep_partition=True)
                .join(F.broadcast(years), "year", "left_semi").drop("year"))

    def append(self, table: str, df: DataFrame) -> None:
        schema = TABLES[table][0]
        cols = [f.name for f in schema.fields] if schema is not None else df.columns
        df.select(*cols).write.mode("append").parquet(self.path(table))

    def write_epoch(self, table: str, df: DataFrame, epoch_id: int) -> None:
        """Rows of one streaming micro-batch; a replay of the batch replaces them."""
        cols = [f.name for f in TABLES[table][0].fields]
        df.select(*cols).write.mode("overwrite").parquet(f"{self.path(table)}/epoch-{epoch_id}")

    def overwrite(self, table: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    def _rewrite_partitions(self, table: str, merged: DataFrame, delete: DataFrame | None = None) -> None:
        checkpoint_dir(self.spark)
        if delete is not None:
            emptied = delete.select(F.year(TABLES[table][1]).alias("year")).distinct()
            merged = merged.unionByName(emptied, allowMissingColumns=True)
        cols = [f.name for f in self._schema(table).fields]
        frozen = merged.select(*cols).checkpoint(eager=True)
        (frozen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year").parquet(self.path(table)))

    def _touched(self, table: str, batch: DataFrame,
                 also: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """Stored rows of the years the batch (and ``also``) touches, and the
        batch with its year.

        The year list is bounded by the calendar, so broadcasting it is safe.
        """
        part = TABLES[table][1]
        batch_y = batch.withColumn("year", F.year(part))
        years = batch_y.select("year")
        if also is not None:
            years = years.unionByName(also.select(F.year(part).alias("year")))
        stored = self.read(table, keep_partition=True).join(
            F.broadcast(years.distinct()), "year", "left_semi")
        return stored, batch_y

    def create(self, table: str, rows: DataFrame) -> None:
        """Write the first rows of a table by year, straight to its folder, replacing what is there."""
        columns = [f.name for f in self._schema(table).fields]
        (rows.withColumn("year", F.year(TABLES[table][1])).select(*columns)
         .write.mode("overwrite").partitionBy("year").parquet(self.path(table)))

    def upsert_last_write_wins(self, table: str, batch: DataFrame, keys: Sequence[str],
                               delete: DataFrame | None = None) -> None:
        """Replace stored rows whose key is in the batch and insert new keys.

        The batch must hold one row per key; its values, ``created_at``
        included, overwrite the stored ones even when equal.  Keys in
        ``delete`` are removed.
        """
        stored, batch_y = self._touched(table, batch, delete)
        kept = stored.join(batch_y.select(*keys), list(keys), "left_anti")
        if delete is not None:
            kept = kept.join(delete.select(*keys), list(keys), "left_anti")
        self._rewrite_partitions(table, kept.unionByName(batch_y), delete)

    def upsert_keep_created(self, table: str, batch: DataFrame, keys: Sequence[str], now,
                            only_changed: bool = False, compare: Sequence[str] = (),
                            delete: DataFrame | None = None) -> None:
        """Merge keeping ``created_at`` of stored keys and moving ``updated_at``.

        Keys in the batch take all batch values (a NULL overwrites a value)
        with ``updated_at = now``; new keys get ``created_at = now``.  With
        ``only_changed``, a batch row equal to the stored one in ``compare``
        columns leaves the stored row and its timestamps as they were.  Keys in
        ``delete`` are removed; the batch must not hold them.
        """
        now_c = timestamp_ntz(now)
        stored, batch_y = self._touched(table, batch, delete)
        if delete is not None:
            stored = stored.join(delete.select(*keys), list(keys), "left_anti")
        value_cols = [c for c in batch.columns if c not in keys and c not in ("created_at", "updated_at")]
        s = stored.select(*keys, *[F.col(c).alias(f"s_{c}") for c in value_cols + ["created_at", "updated_at", "year"]])
        b = batch_y.select(*keys, *[F.col(c).alias(f"b_{c}") for c in value_cols + ["year"]],
                           F.lit(True).alias("_in_batch"))
        j = s.join(b, list(keys), "full_outer")
        in_batch = F.col("_in_batch").isNotNull()
        if only_changed:
            same = None
            for c in compare:
                eq = F.col(f"s_{c}").eqNullSafe(F.col(f"b_{c}"))
                same = eq if same is None else same & eq
            same = same & F.col("s_created_at").isNotNull()
            take_batch = in_batch & ~same
        else:
            take_batch = in_batch
        out = [F.col(k) for k in keys]
        for c in value_cols + ["year"]:
            out.append(F.when(take_batch, F.col(f"b_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
        out.append(F.when(take_batch, F.coalesce(F.col("s_created_at"), now_c))
                   .otherwise(F.col("s_created_at")).alias("created_at"))
        out.append(F.when(take_batch, now_c).otherwise(F.col("s_updated_at")).alias("updated_at"))
        self._rewrite_partitions(table, j.select(*out), delete)
