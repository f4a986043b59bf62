import pytest
from pyspark.sql.functions import col, count_if
from ledgerlens.llm import sieve
from ledgerlens.llm.sieve import split_by_bloom_filter


def make_keyed_df(spark, num_rows: int, id_expr: str, column_name: str):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        f"struct({id_expr} AS id, 7L AS part) AS key", f"id AS {column_name}"
    )


def test_bloom_filter_at_one_byte_per_key_has_few_false_positives_and_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 250)
    candidates_df, rejected_df = split_by_bloom_filter(
        make_keyed_df(spark, 42_000, "id", "row"),
        make_keyed_df(spark, 2_000, "id", "entry"),
        "key",
    )
    true_positives, false_positives = candidates_df.agg(
        count_if(col("row") < 2_000), count_if(col("row") >= 2_000)
    ).first()
    assert true_positives == 2_000 and false_positives < 0.05 * 40_000
    assert rejected_df.count() == 40_000 - false_positives
