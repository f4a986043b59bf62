import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import linking, queries
from ledgerlens.llm.linking import JaccardSimilarity, find_bucket_components
from ledgerlens.llm.near_duplicates import ChosenPathJoin
from ledgerlens.workspace import create_local_df
from tests.llm.samples import (
    make_documents_df,
    replace_words,
    generate_text,
    shingle_set,
    brute_force_cluster_ids,
)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("aAbÉé \t\n\v\f\r \x1c", max_size=25), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_hashing_shingles_preserves_intersection_sizes(texts, shingle_size):
    hashed_sets = [
        set(row)
        for row in JaccardSimilarity(shingle_size)
        .sets(pa.array(texts))
        .as_lists()
        .to_pylist()
    ]
    raw_sets = [shingle_set(text, shingle_size) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


def cluster_single_bucket(spark, texts: list[str]) -> dict[int, int]:
    items_df = create_local_df(
        spark,
        [(bytes([n]), text) for n, text in enumerate(texts)],
        "item binary, text string",
    )
    components_df = find_bucket_components(
        items_df.selectExpr("0L AS bucket", "item"), items_df, JaccardSimilarity()
    )
    return {item[0]: root[0] for item, root in components_df.collect()}


def test_block_comparison_finds_all_matches_missed_by_pivot(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_TEXTS", 8)
    texts = [
        replace_words(generate_text(n % 2, 100), n, 1 + n % 5 // 2) for n in range(90)
    ] + [generate_text(0, 100), generate_text(99, 100)]
    expected = {
        n: cluster_id
        for n, cluster_id in enumerate(brute_force_cluster_ids(texts, 5))
        if cluster_id < n
    }
    assert len(expected) > 30 and cluster_single_bucket(spark, texts) == expected


def test_overlapping_texts_below_threshold_are_never_candidate_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(linking, "_intersections", None)
    assert (
        cluster_single_bucket(
            spark,
            [f"{generate_text(999, 85)} {generate_text(n, 15)}" for n in range(100)],
        )
        == {}
    )


@pytest.mark.parametrize(
    ("extra_words", "least", "most"),
    [(20, 297, 300), (21, 0, 0)],
    ids=["at", "just below"],
)
def test_duplicate_count_at_similarity_threshold_boundary(
    spark, extra_words, least, most
):
    texts = [
        " ".join(f"w{pair}-{n}" for n in range(84 + extra))
        for pair in range(300)
        for extra in (0, extra_words)
    ]
    assert (
        least
        <= ChosenPathJoin()
        .cluster(make_documents_df(spark, enumerate(texts)))
        .filter("NOT kept")
        .count()
        <= most
    )
