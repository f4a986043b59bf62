"""Parquet tables with idempotent micro-batch writes. Readers only see committed writes."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from ledgerlens.functions.names import quote_identifiers
from ledgerlens.operators.rows import latest_per_key
from ledgerlens.sources.files import (
    exists,
    escape_glob,
    glob_paths,
    read_json,
    remove,
    write_json,
)
from ledgerlens.sources.tables import write_table
from ledgerlens.workspace import checkpoint, create_local_df

# Use a custom commit marker because Spark's `_SUCCESS` marker may be disabled on the cluster.
_COMMIT_MARKER_FILE = "_finished.json"
_DEFINITION_FILE = "definition.json"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one directory per micro-batch. Replaying a batch overwrites its directory."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        write_table(df, f"{self.path}/batch={batch_id}")
        write_json(
            self.spark,
            f"{self.path}/batch={batch_id}/{_COMMIT_MARKER_FILE}",
            {"batch": batch_id},
        )

    def read(self) -> DataFrame:
        batch_ids = _list_partition_values(
            self.spark, self.path, "batch=*", _COMMIT_MARKER_FILE
        )
        return _read_parquet_folders(
            self.spark,
            self.schema,
            [f"{self.path}/batch={batch_id}" for (batch_id,) in batch_ids],
        )


@dataclass(frozen=True)
class KeyedTable:
    """An upsert table that keeps the latest row per key, ordered by the `version` columns.

    Keys are hash-partitioned into `buckets`. An upsert rewrites only the affected buckets, as a new generation.
    Reads use the latest generation of each bucket and need no shuffle.

    Superseded buckets written by this instance are deleted immediately. Those from an earlier run are only listed
    by `superseded`, to be cleaned up by a retention policy.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    version: Sequence[str]
    buckets: int
    _written: dict[int, set[int]] = field(default_factory=dict, init=False)

    @classmethod
    def declare(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        version_columns: Sequence[str],
        num_buckets: int | None = None,
    ) -> "KeyedTable":
        """Open the table, creating it if needed. `num_buckets` defaults to the session's shuffle partition count."""
        if not exists(spark, f"{path}/{_DEFINITION_FILE}"):
            num_buckets = num_buckets or int(
                spark.conf.get("spark.sql.shuffle.partitions")
            )
            definition = {
                "schema": schema.toNullable().jsonValue(),
                "keys": keys,
                "version": version_columns,
            }
            write_json(
                spark,
                f"{path}/{_DEFINITION_FILE}",
                definition | {"buckets": num_buckets},
            )
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        definition = read_json(spark, f"{path}/{_DEFINITION_FILE}")
        return cls(
            spark, path, StructType.fromJson(definition.pop("schema")), **definition
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge rows into the table. The merge is idempotent, so `batch_id` is optional."""
        bucket_col = (
            pmod(xxhash64(*quote_identifiers(self.keys)), lit(self.buckets))
            .cast("int")
            .alias("_bucket")
        )
        df = checkpoint(df.to(self.schema))
        affected_buckets = {
            bucket for (bucket,) in df.select(bucket_col).distinct().collect()
        }
        if not affected_buckets:
            return
        existing_df = _read_parquet_folders(
            self.spark,
            self.schema,
            [
                path
                for bucket, path in self._current().items()
                if bucket in affected_buckets
            ],
        )
        # Deduplicate the batch first to limit skew from hot keys, since each bucket is shuffled to a single task.
        merged_df = (
            latest_per_key(df, self.keys, self.version)
            .unionByName(existing_df)
            .select("*", bucket_col)
        )
        merged_df = latest_per_key(
            merged_df.repartitionById(self.buckets, "_bucket"),
            ["_bucket", *self.keys],
            self.version,
        )

        generation = (
            1
            + max(
                _list_partition_values(self.spark, self.path, "generation=*"),
                default=(0,),
            )[0]
        )
        merged_df.write.partitionBy("_bucket").parquet(self._folder(generation))
        write_json(
            self.spark,
            f"{self._folder(generation)}/{_COMMIT_MARKER_FILE}",
            {"batch": batch_id},
        )
        self._retire(affected_buckets)
        self._written[generation] = affected_buckets

    def read(self) -> DataFrame:
        return _read_parquet_folders(
            self.spark, self.schema, list(self._current().values())
        )

    def superseded(self) -> list[str]:
        """Return the bucket directories that have been replaced by a newer generation and are no longer read."""
        return sorted(
            {self._folder(*partition) for partition in self._finished()}
            - set(self._current().values())
        )

    def _finished(self) -> list[tuple[int, ...]]:
        committed_generations = set(
            _list_partition_values(
                self.spark, self.path, "generation=*", _COMMIT_MARKER_FILE
            )
        )
        partitions = _list_partition_values(
            self.spark, self.path, "generation=*", "_bucket=*"
        )
        return [
            partition
            for partition in partitions
            if partition[:1] in committed_generations
        ]

    def _current(self) -> dict[int, str]:
        return {
            bucket: self._folder(generation, bucket)
            for generation, bucket in self._finished()
        }

    def _retire(self, replaced_buckets: set[int]) -> None:
        for generation, live_buckets in list(self._written.items()):
            if live_buckets <= replaced_buckets:
                remove(self.spark, self._folder(generation))
                del self._written[generation]
                continue
            for bucket in live_buckets & replaced_buckets:
                remove(self.spark, self._folder(generation, bucket))
            live_buckets -= replaced_buckets

    def _folder(self, generation: int, bucket: int | None = None) -> str:
        return f"{self.path}/generation={generation}" + (
            "" if bucket is None else f"/_bucket={bucket}"
        )


def _list_partition_values(
    spark: SparkSession, path: str, *patterns: str
) -> list[tuple[int, ...]]:
    """Return the sorted integer partition values of all paths that match `patterns`, one glob per directory level."""
    matches = (
        match.split("/")[-len(patterns) :]
        for match in glob_paths(spark, "/".join([escape_glob(path), *patterns]))
    )
    return sorted(
        tuple(int(segment.partition("=")[2]) for segment in segments if "=" in segment)
        for segments in matches
    )


def _read_parquet_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    if not paths:
        return create_local_df(spark, [], schema.toDDL())
    return spark.read.schema(schema).parquet(*paths)
