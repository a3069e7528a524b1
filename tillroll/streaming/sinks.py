"""Exactly-once sinks for ``foreachBatch``.

``UpsertTable`` keeps the rows a streaming aggregation emits in update mode.
Each micro-batch is written to its own ``_batch=<id>`` partition with a
dynamic overwrite, so a batch replayed after a failure replaces what it
wrote the first time instead of adding to it.  Readers take, per key, the
row of the latest batch: an aggregation with map-side combining, not a
scan of one key at a time.  ``compact`` writes the latest rows as a
snapshot in a new folder; later reads start from the newest snapshot and
only the batches after it, which partition pruning keeps cheap.  Nothing
already written is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import path_exists

BATCH_COLUMN = "_batch"


class UpsertTable:
    """A table of the latest row per key, fed by micro-batches."""

    def __init__(self, path: str, keys):
        self.path = path
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(self.path))

    @property
    def snapshots(self) -> str:
        return self.path.rstrip("/") + "_snapshots"

    def _latest_snapshot(self, spark: SparkSession):
        if not path_exists(spark, self.snapshots):
            return None
        done = spark.read.parquet(self.snapshots).select(F.max("upto")).first()[0]
        return done

    def read(self, spark: SparkSession) -> DataFrame:
        """The latest row per key."""
        batches = spark.read.parquet(self.path)
        upto = self._latest_snapshot(spark)
        if upto is not None:
            snap = (spark.read.parquet(self.snapshots).where(F.col("upto") == upto)
                    .withColumnRenamed("upto", BATCH_COLUMN))
            batches = batches.where(F.col(BATCH_COLUMN) > upto).unionByName(snap)
        values = [c for c in batches.columns if c not in self.keys and c != BATCH_COLUMN]
        latest = batches.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession) -> int | None:
        """Write the latest rows up to the newest batch as a snapshot; returns that batch."""
        newest = spark.read.parquet(self.path).select(F.max(BATCH_COLUMN)).first()[0]
        if newest is None or newest == self._latest_snapshot(spark):
            return newest
        current = self.read(spark).withColumn("upto", F.lit(newest).cast("bigint")).checkpoint()
        (current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("upto").parquet(self.snapshots))
        return newest
