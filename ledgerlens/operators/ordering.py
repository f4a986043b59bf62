"""Row numbers, running totals and lag/lead over ordered groups of any size.

A plain window sends each group to one task. Here the rows are range-partitioned on the group and sort keys,
so a large group spans many partitions, and the rows are shuffled only once. A window cannot be restricted to
a physical partition, so state is carried across Arrow batches instead. Each partition is initialised from a
boundary row of the adjacent partition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, max_by, min_by, struct
from pyspark.sql.types import StructField, StructType

from ledgerlens.functions.arrays import Batches
from ledgerlens.functions.names import quote_identifier, quote_identifiers
from ledgerlens.functions.numeric import integers
from ledgerlens.workspace import checkpoint

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
_ROW_INDEX_IN_PARTITION_EXPR = f"monotonically_increasing_id() & {(1 << 33) - 1}"


@dataclass(frozen=True)
class Ordered:
    """A range-partitioned, sorted DataFrame. Chain the `with_` methods, then call `result()`."""

    rows: DataFrame
    by: tuple[str, ...]
    ranges: int

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
    ) -> "Ordered":
        """Range-partition and sort `df` on `by`, then `order_by`. Ties within a group are ordered arbitrarily."""
        sort_keys = [
            *quote_identifiers(by),
            *(
                quote_identifier(col) if isinstance(col, str) else col
                for col in order_by
            ),
        ]
        # Range bounds are sampled, so checkpoint to fix the partitioning before multiple plans depend on it.
        sorted_df = checkpoint(
            df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .selectExpr(
                "*",
                "spark_partition_id() AS _range",
                f"{_ROW_INDEX_IN_PARTITION_EXPR} AS _position",
            )
        )
        return cls(sorted_df, tuple(by), sorted_df.rdd.getNumPartitions())

    def with_row_numbers(self, output_col: str) -> "Ordered":
        """Add a 1-based row number within each group."""
        if self.by:
            return self.with_running_totals({output_col: lit(1)})
        partition_sizes = (
            dict(self.rows.groupBy("_range").count().collect())
            if self.ranges > 1
            else {}
        )
        offsets = accumulate(
            (
                partition_sizes.get(partition_id, 0)
                for partition_id in range(self.ranges)
            ),
            initial=1,
        )
        row_number = integers(offsets, "bigint")[F.col("_range")] + F.col("_position")
        return replace(self, rows=self.rows.withColumn(output_col, row_number))

    def with_running_totals(self, amounts: Mapping[str, Column]) -> "Ordered":
        """Add the cumulative sum of each integer amount within its group, including the current row."""
        df = self.rows.withColumns(
            {
                name: coalesce(amount.cast("long"), lit(0))
                for name, amount in amounts.items()
            }
        )
        by, names = list(self.by), list(amounts)
        local_totals_df = df.mapInArrow(
            partial(_compute_running_totals, by, names, None), df.schema
        )
        local_ends = self._edge_rows(local_totals_df, names, max_by)
        global_ends = _cumsum_by_group(local_ends, by, names) if local_ends else None
        return replace(
            self,
            rows=df.mapInArrow(
                partial(_compute_running_totals, by, names, global_ends), df.schema
            ),
        )

    def with_neighbours(self, value: Column, before: str, after: str) -> "Ordered":
        """Add the lag and lead of `value` as columns `before` and `after`; null at group boundaries."""
        df = self.rows.withColumn("_value", value)
        value_type = df.schema["_value"].dataType
        schema = StructType(
            [
                *self.rows.schema,
                StructField(before, value_type),
                StructField(after, value_type),
            ]
        ).toNullable()
        edges = self._edge_rows(df, ["_value"], min_by, max_by)
        return replace(
            self,
            rows=df.mapInArrow(
                partial(_compute_lag_lead, list(self.by), before, after, edges), schema
            ),
        )

    def result(self) -> DataFrame:
        return self.rows.drop("_range", "_position")

    def _edge_rows(
        self, df: DataFrame, names: Sequence[str], *agg_funcs
    ) -> pa.Table | None:
        """Collect the group keys, `names` and `_range` of each partition's first or last row, in sort order."""
        if self.ranges <= 1:
            return None
        row = struct(*quote_identifiers([*self.by, *names]), "_range", "_position")
        boundary_df = df.groupBy("_range").agg(
            array(*(agg_func(row, "_position") for agg_func in agg_funcs)).alias("rows")
        )
        return (
            boundary_df.select(inline("rows"))
            .toArrow()
            .sort_by([("_range", "ascending"), ("_position", "ascending")])
        )


def add_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number ordered by `order_by`, over the whole table or within each group."""
    return Ordered.of(df, order_by, by).with_row_numbers(output_col).result()


def _compute_running_totals(
    by: list[str], names: list[str], ends: pa.Table | None, batches: Batches
) -> Batches:
    prev_row = None
    for batch in map(pa.table, batches):
        prev_row = (
            _get_adjacent_boundary_rows(ends, batch)[0]
            if prev_row is None
            else prev_row
        )
        totals = _cumsum_by_group(
            _concat_tables([*by, *names], prev_row, batch), by, names
        ).slice(len(prev_row))
        prev_row = totals[-1:]
        yield from _with_columns(
            batch, {name: totals[name] for name in names}
        ).to_batches()


def _compute_lag_lead(
    by: list[str], before: str, after: str, edges: pa.Table | None, batches: Batches
) -> Batches:
    prev_row = None
    for batch, next_batch in pairwise(chain(map(pa.table, batches), [None])):
        prev_row = (
            _get_adjacent_boundary_rows(edges, batch)[0]
            if prev_row is None
            else prev_row
        )
        padded = _concat_tables(
            [*by, "_value"],
            prev_row,
            batch,
            (
                next_batch[:1]
                if next_batch
                else _get_adjacent_boundary_rows(edges, batch)[1]
            ),
        )
        indices = len(prev_row) + np.arange(len(batch))
        is_start = np.append(_find_group_starts(padded, by), True)
        lag_indices = pa.array(indices - 1, mask=is_start[indices])
        lead_indices = pa.array(indices + 1, mask=is_start[indices + 1])
        # A boundary row may widen a nested type, but all batches of a task must have the same schema.
        values = padded["_value"].cast(batch["_value"].type)
        prev_row = batch[-1:]
        lag_lead_cols = {
            before: values.take(lag_indices),
            after: values.take(lead_indices),
        }
        yield from _with_columns(batch.drop("_value"), lag_lead_cols).to_batches()


def _get_adjacent_boundary_rows(
    edges: pa.Table | None, batch: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Return the boundary rows just before and just after the partition of `batch`. Either may be empty."""
    if not edges:
        return batch[:0], batch[:0]
    partition_id = batch["_range"][0].as_py()
    start, end = np.searchsorted(edges["_range"], [partition_id, partition_id + 1])
    return edges[max(start - 1, 0) : start], edges[end : end + 1]


def _concat_tables(names: list[str], *tables: pa.Table) -> pa.Table:
    return pa.concat_tables(
        [table.select(names) for table in tables], promote_options="permissive"
    )


def _with_columns(
    table: pa.Table, columns: Mapping[str, pa.ChunkedArray | np.ndarray]
) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | dict(columns))


def _cumsum_by_group(table: pa.Table, by: list[str], names: list[str]) -> pa.Table:
    group_offsets = np.maximum.accumulate(
        np.arange(len(table)) * _find_group_starts(table, by)
    )
    prefix_sums = {
        name: np.concatenate([[0], np.cumsum(table[name])]) for name in names
    }
    return _with_columns(
        table,
        {name: sums[1:] - sums[group_offsets] for name, sums in prefix_sums.items()},
    )


def _find_group_starts(table: pa.Table, by: list[str]) -> np.ndarray:
    is_start = np.arange(len(table)) == 0
    for name in by:
        codes = pc.dictionary_encode(
            table[name].combine_chunks(), null_encoding="encode"
        ).indices.to_numpy()
        is_start[1:] |= codes[1:] != codes[:-1]
    return is_start
