"""Tests for benchmark decontamination. The questions and contaminated documents are synthetic."""

import pandas as pd
import pytest

from ledgerlens.llm import queries
from ledgerlens.workspace import create_local_df
from tests.llm.samples import make_documents_df, generate_text, with_conflicting_columns

QUESTION_TEMPLATE = "{0} walks {2} {4} to school while {1} walks {3} {4}. How much farther does {5} walk than {1} in the end?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Maria", "Tom", 12, 7, "km", "Maria")
ARITHMETIC_ITEM = "What is 12 + 7 + 30 + 41 + 5 + 66 + 8 in all?"
SHORT_ITEM = "Which river runs through both of these old towns?"
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, ARITHMETIC_ITEM),
    (None, SHORT_ITEM),
    (3, "Why so?"),
    (4, None),
    (5, ""),
    (6, generate_text(77, 60)),
]

# Each case is (text, is contaminated, is reparameterised).
CASES = [
    (BENCHMARK_ITEM, True, False),
    (BENCHMARK_ITEM.upper().replace(" ", " \n"), True, False),
    (BENCHMARK_ITEM.title().replace(".", " -"), True, False),
    (QUESTION_TEMPLATE.format("Zoë", "Ravi", "3.5", "two", "miles", "Zoë"), True, True),
    (QUESTION_TEMPLATE.format("Zoë", "Ravi", 3, 2, "miles", "Lena"), False, False),
    (QUESTION_TEMPLATE.format("Ravi", "Ravi", 3, 2, "miles", "Ravi"), False, False),
    (
        BENCHMARK_ITEM.replace("walks", "swims")
        .replace("farther", "longer")
        .replace("than", "with"),
        False,
        False,
    ),
    (ARITHMETIC_ITEM, True, False),
    (
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 Ann Bob Cy Di Ed Flo Gus Hal Ivy",
        False,
        False,
    ),
    (SHORT_ITEM, True, False),
    ("Why so?", True, False),
    ("Why not so?", False, False),
    (" ".join(generate_text(77, 60).split()[20:33]), True, False),
    (" ".join(generate_text(77, 60).split()[20:32]), False, False),
    (
        " ".join(
            [
                *generate_text(77, 60).split()[:10],
                "inserted",
                *generate_text(77, 60).split()[10:20],
            ]
        ),
        True,
        False,
    ),
]


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


def test_detects_contamination_in_sample_corpus_without_python_udfs(
    spark, medium_tables, sample_texts, monkeypatch
):
    monkeypatch.setattr(
        "pyspark.sql.udf._wrap_function",
        lambda *_: pytest.fail("a Python function was shipped"),
    )
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, medium_tables).collect()
        if row.contaminated
    }
    items = pd.read_parquet(f"{medium_tables}/benchmark.parquet").text
    exact_match_ids = {
        doc_id
        for doc_id, text in sample_texts.items()
        if any(item in text for item in items)
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(exact_match_ids)
    )
