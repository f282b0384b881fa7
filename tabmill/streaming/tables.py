"""Parquet tables written incrementally in batches.

Each batch ID has its own folder. Retrying a failed batch overwrites the previous attempt, and readers see
only committed batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.functions.expressions import Names, as_list
from tabmill.operators.columns import Schema, conform_to_schema, to_ddl, literal_table
from tabmill.operators.filters import dedup_keep_first
from tabmill.sources.filesystem import CreatedFolderTracker, glob_paths
from tabmill.sources.sinks import write_parquet


class AppendTable:
    """A table to which each batch appends rows."""

    def __init__(self, spark: SparkSession, folder: str, schema: Schema):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._own = CreatedFolderTracker(spark)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob_paths(self._spark, f"{self._folder}/batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting any previous attempt."""
        write_parquet(
            conform_to_schema(df, self._schema),
            self._own.claim(f"{self._folder}/batch={batch_id}"),
            "overwrite",
        )

    def discard_before(self, batch_id: int) -> None:
        """Delete batches before ``batch_id`` that this instance created. Batches from previous runs are kept."""
        for committed_id in self.batches():
            if committed_id < batch_id:
                self._own.remove(f"{self._folder}/batch={committed_id}")

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the given committed batches, or all of them by default."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids:
            return literal_table(self._spark, [], self._schema)
        folders = [f"{self._folder}/batch={batch_id}" for batch_id in batch_ids]
        return self._spark.read.schema(to_ddl(self._schema)).parquet(*folders)


class UpsertTable:
    """A merge-on-read table in which each batch upserts rows by key.

    Each batch writes only its changed rows, and reads return the latest row per key. A full snapshot is written
    every ``snapshot_every`` batches, so readers never need older data. Data this run wrote before the previous
    snapshot is then deleted, which gives slow readers one snapshot interval to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        keys: Names,
        snapshot_every: int = 16,
    ):
        self._changes = AppendTable(
            spark, f"{folder}/changes", {**schema, "changed_in": "bigint"}
        )
        self._snapshots = AppendTable(
            spark, f"{folder}/snapshots", {**schema, "changed_in": "bigint"}
        )
        self._keys = as_list(keys)
        self._snapshot_every = snapshot_every

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self._changes.batches(), default=-1)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write new and updated rows. Expects one row per key."""
        self._changes.append(
            changes_df.withColumn("changed_in", F.lit(batch_id)), batch_id
        )
        # Snapshot up to the previous batch only, because the current batch can still be replayed.
        if (
            batch_id > 0
            and batch_id % self._snapshot_every == 0
            and batch_id - 1 not in self._snapshots.batches()
        ):
            previous_snapshot_id = max(self._snapshots.batches(), default=-1)
            self._snapshots.append(self._latest_rows(batch_id - 1), batch_id - 1)
            self._changes.discard_before(previous_snapshot_id + 1)
            self._snapshots.discard_before(previous_snapshot_id)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table's state after batch ``as_of``, which defaults to the latest batch."""
        return self._latest_rows(self.last_batch() if as_of is None else as_of).drop(
            "changed_in"
        )

    def _latest_rows(self, as_of: int) -> DataFrame:
        snapshot_ids = [
            batch_id for batch_id in self._snapshots.batches() if batch_id <= as_of
        ][-1:]
        snapshot_id = max(snapshot_ids, default=-1)
        change_ids = [
            batch_id
            for batch_id in self._changes.batches()
            if snapshot_id < batch_id <= as_of
        ]
        if (
            snapshot_id < as_of < max(self._snapshots.batches(), default=-1)
            and as_of not in change_ids
        ):
            raise LookupError(
                f"The table as it was after batch {as_of} is no longer kept."
            )
        df = self._changes.read(change_ids)
        if snapshot_ids:
            df = df.unionByName(self._snapshots.read(snapshot_ids))
        return dedup_keep_first(df, self._keys, [-F.col("changed_in")])
