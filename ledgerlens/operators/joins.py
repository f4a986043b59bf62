"""Lookup, salted and one-to-one joins for enriching large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerlens.functions.names import to_column, quote_identifier, quote_identifiers
from ledgerlens.workspace import checkpoint, fits_broadcast

HOT_KEY_MIN_ROWS = 250_000
MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 50


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Null-safe join of `df` to a lookup table with few rows per key. `how` is inner, left, semi or anti.

    The lookup table is materialised once and broadcast if small enough. Otherwise this falls back to `salted_join`.
    """
    lookup_df = lookup_df if lookup_df.isLocal() else checkpoint(lookup_df)
    if fits_broadcast(lookup_df):
        return _null_safe_join(df, broadcast(lookup_df), on, how, where)
    return salted_join(df, lookup_df, on, how, where)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Like `join_lookup`, but always shuffles. Hot keys are salted, and their lookup rows replicated for each salt."""
    key_hash = xxhash64(*quote_identifiers(on))
    num_salts = _num_salts(df, key_hash)
    row_salt = pmod(
        xxhash64(
            *quote_identifiers(name for name, dtype in df.dtypes if "map<" not in dtype)
        ),
        num_salts,
    )
    # Cast the join keys, because equal values only have equal hashes if their types match.
    key_casts = {
        name: to_column(name).try_cast(dtype)
        for name, dtype in {*df.dtypes} - {*lookup_df.dtypes}
        if name in on
    }
    replicated_df = lookup_df.withColumns(key_casts).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _null_safe_join(
        df.withColumn("_salt", row_salt),
        replicated_df.hint("merge"),
        [*on, "_salt"],
        how,
        where,
    ).drop("_salt")


def _num_salts(df: DataFrame, key_hash: Column) -> Column:
    """Estimate the number of salts per key from a sample, as a power of two. This only affects performance."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_MIN_ROWS)
    sample_df = df.select(key_hash.alias("key_hash")).sample(fraction, seed=0)
    skew_df = sample_df.groupBy("key_hash").agg(
        ceil(log2(count("*") / fraction / HOT_KEY_MIN_ROWS)).alias("doublings")
    )
    hot_keys_df = (
        skew_df.filter("doublings > 0").orderBy(desc("doublings")).limit(MAX_HOT_KEYS)
    )
    num_salts = lit(1)
    for exponent, hashes in (
        hot_keys_df.groupBy("doublings").agg(collect_list("key_hash")).collect()
    ):
        num_salts = when(key_hash.isin(hashes), 1 << exponent).otherwise(num_salts)
    return num_salts.cast("long")


def _null_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    aliases = {name: f"_lookup_{position}" for position, name in enumerate(on)}
    # Use plain equality for non-nullable keys, which lets Spark pack integer join keys into a single long.
    operators = {name: "<=>" if lookup_df.schema[name].nullable else "=" for name in on}
    keys_match = expr(
        " AND ".join(
            f"{quote_identifier(name)} {operators[name]} {alias}"
            for name, alias in aliases.items()
        )
    )
    condition = keys_match if where is None else keys_match & where
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_one_to_one(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner join two tables on a unique key. Columns present in both are taken from `other`."""
    replaced_cols = [name for name in other.columns if name != key]
    return df.drop(*replaced_cols).join(other, key)
