"""A table that is kept current by merging batches into it by key.

Rows lie in buckets by a hash of their key.  A batch reads the buckets that its keys fall in, merges
its totals and writes those buckets anew; all others stay untouched, and reading never has to add up
batches.  A manifest written last names the current folder of every bucket.  A batch that was stopped
before its manifest leaves the table as it was and is merged again after the restart; a batch that has
a manifest is not merged twice.  Readers keep the files they have opened, since nothing is overwritten;
folders that no manifest in use names can be deleted at any time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breadcast.session import complete_folders, cut_lineage
from breadcast.streaming.upserts import merge_totals


class MergedTable:
    """The table below ``path``, for the batches of one streaming query, whose ids only grow.

    ``derive`` adds columns that follow from a key's merged totals; they are stored with them.
    """

    def __init__(self, path: str, key: list[str], derive: Callable[[DataFrame], DataFrame] = lambda totals: totals, buckets: int = 64):
        self.path = path.rstrip("/")
        self.key, self.derive, self.buckets = key, derive, buckets

    def manifest(self, spark: SparkSession) -> tuple[int, dict[int, str]]:
        """The last merged batch (-1 before any) and each bucket's current folder."""
        written = complete_folders(spark, f"{self.path}/manifests")
        if not written:
            return -1, {}
        rows = spark.read.schema("bucket int, folder string").parquet(f"{self.path}/manifests/{written[-1]}").collect()
        return int(written[-1].split("-")[0]), {r["bucket"]: r["folder"] for r in rows}

    def write_batch(self, totals: DataFrame, batch_id: int) -> None:
        """Merges the totals of a batch; does nothing when this batch has been merged before."""
        spark = totals.sparkSession
        merged_until, folders = self.manifest(spark)
        if batch_id <= merged_until:
            return
        arriving = cut_lineage(totals.withColumn("bucket", F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")))
        touched = [r["bucket"] for r in arriving.select("bucket").distinct().collect()]
        stored = [f"{folders[b]}/bucket={b}" for b in touched if b in folders]
        if stored:
            kept = spark.read.parquet(*stored).withColumn("bucket", F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int"))
            arriving = arriving.unionByName(kept.select(arriving.columns))
        folder = f"{self.path}/data/{batch_id:012d}-{uuid.uuid4().hex}"
        # Dealt by bucket before they are merged, the rows are where they are written: the table is shuffled once.
        merged = self.derive(merge_totals(arriving.repartition("bucket"), ["bucket", *self.key]))
        merged.write.partitionBy("bucket").parquet(folder)
        self._publish(spark, batch_id, folders | dict.fromkeys(touched, folder))

    def _publish(self, spark: SparkSession, batch_id: int, folders: dict[int, str]) -> None:
        rows = spark.createDataFrame(sorted(folders.items()), "bucket int, folder string")
        rows.coalesce(1).write.parquet(f"{self.path}/manifests/{batch_id:012d}-{uuid.uuid4().hex}")

    def current(self, spark: SparkSession) -> DataFrame:
        """The table after the last merged batch."""
        folders = self.manifest(spark)[1]
        if not folders:
            raise ValueError(f"no batch has been merged into {self.path} yet")
        return spark.read.parquet(*[f"{folder}/bucket={b}" for b, folder in sorted(folders.items())])
