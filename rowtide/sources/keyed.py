"""Stored tables that support merging by key without a full table rewrite."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rowtide.operators.skew import is_broadcast_size, estimate_row_bytes
from rowtide.sources.stored import BatchId, StoredTable

# Auto-increment keys are bucketed by range, with 2^22 consecutive ids per bucket.
RANGE_BITS = 22
# Other keys are bucketed by hash. The bucket count starts at FIRST_BUCKETS and increases as the
# buckets exceed MAX_BUCKET_BYTES.
FIRST_BUCKETS = 16
MAX_BUCKET_BYTES = 128 * 1024 * 1024


class KeyedTable:
    """A stored table partitioned by key bucket, so a merge rewrites only the affected buckets.

    Bucket size is bounded, so the cost of updating one row does not grow with the table. A
    ``sequential`` key is bucketed by id range, so inserts and updates to recent rows affect few
    buckets. Any other key is bucketed by hash, and the table is rebucketed each time it roughly
    doubles in size. An optional ``section`` column subpartitions each bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        sequential: bool = False,
        section: str | None = None,
    ) -> None:
        self._schema, self._key = schema, list(key)
        self._table = StoredTable(
            spark, path, ["key_bucket", *([section] if section else [])]
        )
        layout = (
            {"range_bits": RANGE_BITS}
            if sequential
            else {"hash_buckets": FIRST_BUCKETS}
        )
        self._table.create(
            StructType([*schema.fields, StructField("key_bucket", LongType())]),
            {"key": self._key, **layout},
        )
        metadata = self._table.notes
        if metadata["key"] != self._key or not layout.keys() <= metadata.keys():
            raise ValueError(f"{path} is keyed or laid out differently: {metadata}")

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read().select(*self._schema.fieldNames())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._table.replace(self._bucketed(df))
        self._spread_if_outgrown({bucket for bucket, *_ in self._table.partitions()})

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch: BatchId | None = None,
        sections: Callable[[str | None], bool] = lambda section: True,
    ) -> None:
        """Rewrite the affected buckets with ``combine(existing_df, updates_df)``.

        ``combine`` must process each key independently and leave keys without updates unchanged.
        If the updated keys are small enough to broadcast, rows for all other keys bypass it. It
        only receives existing rows whose section value, as a string, passes the ``sections``
        predicate. The keys of ``updates_df`` are read several times, so cache it if it is
        expensive to compute.
        """
        if self._table.has_batch(batch):
            return
        keys_df = updates_df.select(*self._key)
        bucket_ids, key_bytes = keys_df.agg(
            F.collect_set(self._bucket()), F.sum(estimate_row_bytes(keys_df))
        ).first()
        buckets = set(map(str, bucket_ids))
        if not buckets:
            return
        affected_partitions = {
            (bucket, *section)
            for bucket, *section in self._table.partitions()
            if bucket in buckets and all(map(sections, section))
        }
        existing_df = self._table.read(affected_partitions).drop("key_bucket")
        if affected_partitions and is_broadcast_size(key_bytes):
            matched_df = existing_df.join(F.broadcast(keys_df), self._key, "left_semi")
            unmatched_df = existing_df.join(
                F.broadcast(keys_df), self._key, "left_anti"
            )
            merged_df = unmatched_df.unionByName(
                combine(matched_df, updates_df).select(*existing_df.columns)
            )
        else:
            merged_df = combine(existing_df, updates_df)
        self._table.replace_partitions(
            self._bucketed(merged_df), affected_partitions, batch
        )
        self._spread_if_outgrown(buckets)

    def _spread_if_outgrown(self, written_buckets: Collection[str]) -> None:
        """Rebucket a hash-bucketed table if its buckets have grown too large.

        Hash buckets grow evenly, so one is sampled before measuring the whole table.
        """
        num_buckets = self._table.notes.get("hash_buckets")
        if num_buckets is None or not written_buckets:
            return
        sample_bucket = min(written_buckets)
        sample_partitions = {
            p for p in self._table.partitions() if p[0] == sample_bucket
        }
        if self._table.size(sample_partitions) <= MAX_BUCKET_BYTES:
            return
        required_buckets = self._table.size() // MAX_BUCKET_BYTES
        if required_buckets >= num_buckets:
            metadata = {"hash_buckets": 2 * required_buckets}
            self._table.replace(
                self._bucketed(self.read(), 2 * required_buckets), notes=metadata
            )

    def _bucketed(self, df: DataFrame, hash_buckets: int | None = None) -> DataFrame:
        bucket_col = self._bucket(hash_buckets).alias("key_bucket")
        return df.select(*self._schema.fieldNames(), bucket_col)

    def _bucket(self, hash_buckets: int | None = None) -> Column:
        layout = self._table.notes
        if "range_bits" in layout:
            return F.shiftright(F.col(self._key[0]).cast("long"), layout["range_bits"])
        return F.pmod(
            F.xxhash64(*self._key), F.lit(hash_buckets or layout["hash_buckets"])
        )
