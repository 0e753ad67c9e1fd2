"""A merge-on-read Parquet table of reviews that supports upserts.

Updated reviews are spread across all files, so updating in place would rewrite the whole table on
every batch. Instead, each batch stores only its inserted and updated rows. Reads merge these changes
with the latest snapshot, and `compact` writes a new snapshot once enough of them have accumulated.

Snapshots and changes share the same hash bucketing on review ID, so a batch only scans the buckets that
contain its reviews, and neither reads nor compaction shuffle the snapshot.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from treelens.operators.versions import latest
from treelens.sources.buckets import (
    BucketSpec,
    bucket_count,
    filter_buckets,
    estimate_sort_tasks,
)
from treelens.sources.folders import Folder
from treelens.sources.series import TableSeries
from treelens.sources.tables import to_ddl_schema
from treelens.workspace import (
    ScratchScope,
    with_broadcast_hint_if_fits,
    materialize_with_metrics,
    size_in_bytes_expr,
)

KEY = "review_id"
_BUCKETS_FILE = "buckets"

# Columns that order a review's versions. Both are null in the initial snapshot, so any delivery is newer.
VERSION_FIELDS = {"changed_at": "TIMESTAMP_NTZ", "delivery_id": "BIGINT"}


class VersionedTable:
    """One current row per review, with the given `fields` and version columns. Supports one writer at a time.

    Each change also records the version columns and `remembered` fields of the row it replaced. The number of
    `buckets` is fixed by the first write and defaults to a count sized for that write, so set it explicitly
    if the table will grow much larger.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: Mapping[str, str],
        remembered: Sequence[str] = (),
        buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._wanted_buckets = buckets
        self._fields = {**fields, **VERSION_FIELDS}
        self._replaced = [*VERSION_FIELDS, *remembered]
        replaced_type = f"STRUCT<{to_ddl_schema({name: self._fields[name] for name in self._replaced})}>"
        self._snapshots = TableSeries(
            spark, f"{folder}/snapshots", to_ddl_schema(self._fields)
        )
        self._changes = TableSeries(
            spark,
            f"{folder}/changes",
            to_ddl_schema({**self._fields, "replaced": replaced_type}),
        )

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot, deduplicated by review ID, unless it already exists."""
        if 0 in self._snapshots:
            return
        if self._changes.numbers():
            raise ValueError(
                "The starting table must be written before the first batch"
            )
        columns = (
            (
                f"CAST(NULL AS {VERSION_FIELDS[name]}) AS {name}"
                if name in VERSION_FIELDS
                else name
            )
            for name in self._fields
        )
        df = df.selectExpr(*columns)
        tasks = estimate_sort_tasks(df)
        bucket_spec = self._buckets(tasks)
        with bucket_spec.as_shuffle_width(self._spark, tasks):
            self._snapshots.add(0, df.dropDuplicates([KEY]), bucket_spec.write)

    def _buckets(self, tasks: int) -> BucketSpec:
        if not self._folder.exists(_BUCKETS_FILE):
            self._folder.write(
                _BUCKETS_FILE,
                b"%d" % (self._wanted_buckets or bucket_count(self._spark, tasks)),
            )
        return self._stored_buckets()

    def _stored_buckets(self) -> BucketSpec:
        return BucketSpec(KEY, int(self._folder.read(_BUCKETS_FILE)))

    def upsert(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Insert new reviews and update those with a newer version. Batch IDs start at 1 and must increase.

        Returns the applied changes, each with a `replaced` struct that is null for inserts.
        Idempotent: replaying a committed batch returns the same rows without modifying the table.
        """
        if batch_id not in self._changes:
            last_batch_id = self._changes.last_number()
            if batch_id <= last_batch_id:
                raise ValueError(
                    f"Batch {batch_id} is out of order; the last one was {last_batch_id}"
                )
            df = updates.select(*self._fields)
            tasks = estimate_sort_tasks(df)
            bucket_spec = self._buckets(tasks)
            with ScratchScope(), bucket_spec.as_shuffle_width(self._spark, tasks):
                self._changes.add(
                    batch_id, self._newer_than_stored(df), bucket_spec.write
                )
        return self._changes.read([batch_id])

    def changes_after(self, batch_id: int) -> DataFrame:
        """Return the changes applied by `upsert` in all batches after `batch_id`."""
        return self._changes.read(
            number for number in self._changes.numbers() if number > batch_id
        )

    def versions_near(self, reviews: DataFrame) -> DataFrame:
        """Return the snapshot rows and subsequent changes in the buckets that the given reviews hash to."""
        bucket_ids = self._stored_buckets().touched_by(reviews)
        snapshot, changes = (
            filter_buckets(layer, bucket_ids) for layer in self._layers()
        )
        return snapshot.unionByName(changes.drop("replaced"))

    def _newer_than_stored(self, updates: DataFrame) -> DataFrame:
        incoming, metrics = materialize_with_metrics(
            latest(updates, [KEY], list(VERSION_FIELDS)), size=size_in_bytes_expr([KEY])
        )
        versions = self.versions_near(incoming).select(KEY, *self._replaced)
        matched = versions.join(
            with_broadcast_hint_if_fits(incoming.select(KEY), metrics["size"]),
            KEY,
            "left_semi",
        )
        stored = latest(matched, [KEY], list(VERSION_FIELDS))
        joined = incoming.join(
            stored.selectExpr(KEY, f"struct({', '.join(self._replaced)}) AS replaced"),
            KEY,
            "left",
        )
        return joined.filter(
            "replaced IS NULL OR (changed_at, delivery_id) > (replaced.changed_at, replaced.delivery_id)"
        )

    def _layers(self) -> tuple[DataFrame, DataFrame]:
        snapshot_id = self._snapshots.last_number()
        if snapshot_id in self._snapshots:
            snapshot = self._stored_buckets().read(
                self._spark,
                self._snapshots.location(snapshot_id),
                self._snapshots.schema,
            )
        else:
            snapshot = self._snapshots.read([])
        return snapshot, self.changes_after(snapshot_id)

    def current(self) -> DataFrame:
        """Return the current version of every review, using a per-bucket hash anti-join to drop superseded rows."""
        snapshot, changes = self._layers()
        unchanged = snapshot.join(
            changes.select(KEY).hint("shuffle_hash"), KEY, "left_anti"
        )
        return latest(
            changes.drop("replaced"), [KEY], list(VERSION_FIELDS)
        ).unionByName(unchanged)

    def compact(self, min_batches: int = 1) -> None:
        """Merge the changes into a new snapshot if at least `min_batches` batches were committed since the last one.

        Older snapshots stay on disk, but are not read again.
        """
        snapshot_id = self._snapshots.last_number()
        pending_batches = [
            batch_id for batch_id in self._changes.numbers() if batch_id > snapshot_id
        ]
        if pending_batches and len(pending_batches) >= min_batches:
            bucket_spec = self._stored_buckets()
            with bucket_spec.as_shuffle_width(self._spark):
                self._snapshots.add(
                    pending_batches[-1], self.current(), bucket_spec.write
                )
