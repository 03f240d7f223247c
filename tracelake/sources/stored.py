"""Incremental Parquet tables with idempotent, numbered batch writes.

Each batch is written in full to one folder and becomes visible once Spark commits it. Rewriting a batch overwrites
that folder, and a writer reads only earlier batches, so a retry sees the same snapshot as the first attempt.
A table supports one writer at a time, and its batches are numbered consecutively from 0.

Two mechanisms keep the cost of a batch from growing in proportion to the table's history:

- Tiered compaction: every `MERGE_WIDTH` batches are compacted into one folder, every `MERGE_WIDTH` of those into the
  next tier, and so on. Read and write amplification are both logarithmic. Superseded folders are not deleted.
- Hash partitioning: a folder larger than `spark.tracelake.bucketBytes` is hash-partitioned and sorted by the table's
  clustering key, `locality`. A lookup lists and reads only the partitions that may contain matching rows.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from tracelake.plans.sizes import broadcast_if_fits, is_small
from tracelake.sources.files import (
    list_child_names,
    get_folder_size_bytes,
    is_committed,
)
from tracelake.sources.tables import empty_table

BUCKET_BYTES_SETTING = "spark.tracelake.bucketBytes"
DEFAULT_BUCKET_BYTES = 16 * 1024 * 1024
MAX_BUCKET_BITS = 16
MERGE_WIDTH = 8

RowFilter = Callable[[DataFrame], DataFrame]


class AppendTable:
    """An append-only table.

    Rows are clustered by the `locality` expressions, such as a key or a timestamp truncated to the hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        locality: Sequence[Column | str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.locality = locality
        self._stored_schema = schema
        self._listed_buckets: dict[str, set[int]] = {}

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, using exponential search to avoid a directory listing."""
        stride, next_id = 1, 0
        while self.has_batch(stride - 1):
            next_id, stride = stride, 2 * stride
        while stride := stride // 2:
            next_id += stride * self.has_batch(next_id + stride - 1)
        return next_id

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return is_committed(self.spark, self._batch_folder(batch_id))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write `rows` as the given batch, overwriting any previous attempt, and compact if needed."""
        self._as_stored(rows, batch_id).write.mode("overwrite").parquet(
            self._batch_folder(batch_id)
        )
        self._merge_up_to(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot of the table, or the snapshot preceding batch `before`."""
        return self._visible(
            self._current([[folder] for folder in self._live_folders(before)])
        )

    def read_matching(
        self, lookup_df: DataFrame, on: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Read a snapshot like `read`, semi-joined to `lookup_df` on the immutable columns `on`.

        Matching rows must also have the same `locality` values. The lookup keys are broadcast if they fit, so a small
        batch filters the scanned partitions without shuffling them.
        """
        paths = self._paths_for(lookup_df, self._live_folders(before))
        keys_df = lookup_df.select(
            *(col(name).alias(f"_wanted_{name}") for name in on)
        ).distinct()
        if paths and not is_small(self._load(paths)):
            keys_df = broadcast_if_fits(keys_df)
        return self._visible(
            self._current(
                paths,
                lambda rows: rows.join(
                    keys_df, _null_safe_join_condition(on, "_wanted_"), "semi"
                ),
            )
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._visible(self._load([[self._batch_folder(batch_id)]]))

    def _as_stored(self, rows: DataFrame, batch_id: int) -> DataFrame:
        fields = StructType.fromDDL(self._stored_schema)
        return rows.select(*(col(field.name).cast(field.dataType) for field in fields))

    def _current(
        self, paths: list[list[str]], keep: RowFilter = lambda rows: rows
    ) -> DataFrame:
        """Load the current row versions from `paths`, which are grouped by folder, oldest folder first."""
        return keep(self._load(paths))

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def _load(self, paths: list[list[str]]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema)
        return reader.parquet(
            *(path for folder_paths in paths for path in folder_paths),
            recursiveFileLookup=True,
        )

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id:08d}"

    def _merged_folder(self, end_batch: int) -> str:
        return f"{self.path}/merged-{_get_compaction_start_batch(end_batch):08d}-{end_batch:08d}"

    def _live_folders(self, before: int | None, since: int = 0) -> list[str]:
        """Return the minimal set of committed folders covering batches in [`since`, `before`), oldest first."""
        folders = []
        end_batch = (self.next_batch() if before is None else before) - 1
        while end_batch >= since:
            if is_committed(self.spark, self._merged_folder(end_batch)):
                folders.append(self._merged_folder(end_batch))
                end_batch = _get_compaction_start_batch(end_batch)
            elif self.has_batch(end_batch):
                folders.append(self._batch_folder(end_batch))
            end_batch -= 1
        return folders[::-1]

    def _merge_up_to(self, end_batch: int) -> None:
        """Compact the batch range ending at `end_batch`, if any, or partition that batch alone if it is large."""
        folders = [
            *self._live_folders(
                end_batch, since=_get_compaction_start_batch(end_batch)
            ),
            self._batch_folder(end_batch),
        ]
        size_bytes = (
            sum(get_folder_size_bytes(self.spark, folder) for folder in folders)
            if self.locality
            else 0
        )
        num_buckets = math.ceil(
            size_bytes
            / int(self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))
        )
        bits = min(MAX_BUCKET_BITS, max(num_buckets - 1, 0).bit_length())
        # Compaction output from a previous attempt at this batch must always be overwritten.
        if (
            len(folders) == 1
            and not bits
            and not is_committed(self.spark, self._merged_folder(end_batch))
        ):
            return
        rows = self._current([[folder] for folder in folders])
        if not _get_compaction_start_batch(end_batch):
            rows = self._as_stored(self._visible(rows), end_batch)
        if bits:
            rows = rows.withColumn("bucket", self._bucket(bits)).hint(
                "rebalance", "bucket"
            )
            writer = rows.sortWithinPartitions(
                "bucket", *self.locality
            ).write.partitionBy("bucket")
        else:
            writer = rows.hint("rebalance").write
        self._listed_buckets.clear()
        writer.mode("overwrite").parquet(self._merged_folder(end_batch))

    def _bucket(self, bits: int) -> Column:
        """Return the bucket ID: a 1 bit, then the top bits of the `locality` hash. Right shifts give coarser IDs."""
        return shiftrightunsigned(xxhash64(*self.locality), 64 - bits) + (1 << bits)

    def _buckets_of(self, folder: str) -> set[int]:
        if folder not in self._listed_buckets:
            names = (
                name.partition("bucket=")[2]
                for name in list_child_names(self.spark, folder)
            )
            self._listed_buckets[folder] = {int(name) for name in names if name}
        return self._listed_buckets[folder]

    def _paths_for(self, lookup_df: DataFrame, folders: list[str]) -> list[list[str]]:
        """Prune each folder to the partition paths that may match `lookup_df`, keeping unpartitioned folders whole."""
        bits = {
            folder: max(self._buckets_of(folder), default=1).bit_length() - 1
            for folder in folders
        }
        max_bits = max(bits.values(), default=0)
        buckets = (
            [
                bucket
                for (bucket,) in lookup_df.select(self._bucket(max_bits))
                .distinct()
                .collect()
            ]
            if max_bits
            else []
        )

        def prune_partitions(folder: str) -> list[str]:
            matching_buckets = {
                bucket >> (max_bits - bits[folder]) for bucket in buckets
            } & self._buckets_of(folder)
            return (
                [f"{folder}/bucket={bucket}" for bucket in sorted(matching_buckets)]
                if bits[folder]
                else [folder]
            )

        return list(filter(None, map(prune_partitions, folders)))


class UpsertTable(AppendTable):
    """A table in which each batch replaces or deletes all rows for the keys it contains.

    A row whose optional `deleted` column is true is a tombstone for its key. The `locality` values, which default to
    the key, must be the same for all versions of a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: list[str],
        locality: Sequence[Column | str] = (),
    ):
        super().__init__(spark, path, schema, locality or keys)
        self.keys = keys
        self._stored_schema = f"{schema}, _batch bigint, _deleted boolean"

    def read_keys(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows whose key appears in `lookup_df`."""
        return self.read_matching(lookup_df, self.keys, before)

    def versions(self) -> DataFrame:
        """Read the rows in the live folders, including superseded versions. Needs no join, so it is cheap to sample."""
        return self._visible(
            self._load([[folder] for folder in self._live_folders(None)])
        )

    def _as_stored(self, rows: DataFrame, batch_id: int) -> DataFrame:
        is_deleted = (
            col("deleted").eqNullSafe(True) if "deleted" in rows.columns else lit(False)
        )
        return super()._as_stored(
            rows.withColumns({"_batch": lit(batch_id), "_deleted": is_deleted}),
            batch_id,
        )

    def _current(
        self, paths: list[list[str]], keep: RowFilter = lambda rows: rows
    ) -> DataFrame:
        """Drop rows superseded by the same key in a later folder, without aggregating the large base folder."""
        versions = keep(self._load(paths))
        if len(paths) < 2:
            return versions
        keys = (col(name).alias(f"_changed_{name}") for name in self.keys)
        changes = (
            keep(self._load(paths[1:]))
            .groupBy(*keys)
            .agg(F.max("_batch").alias("_newest"))
        )
        return versions.join(
            changes,
            _null_safe_join_condition(self.keys, "_changed_")
            & (col("_batch") < col("_newest")),
            "anti",
        )

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(~col("_deleted")).drop("_batch", "_deleted")


def _get_compaction_start_batch(end_batch: int) -> int:
    """Return the first batch ID in the range that is compacted once `end_batch` is written."""
    width = 1
    while (end_batch + 1) % (width * MERGE_WIDTH) == 0:
        width *= MERGE_WIDTH
    return end_batch + 1 - width


def _null_safe_join_condition(names: Sequence[str], prefix: str) -> Column:
    return reduce(and_, (col(name).eqNullSafe(col(prefix + name)) for name in names))
