import zlib
from collections import Counter

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import queries
from ledgerlens.llm.packing_plan import plan_sequences


def assert_contiguous(chunks: pd.DataFrame, capacity: int) -> None:
    end_offsets = chunks.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - chunks.length == chunks.offset
    ).all() and end_offsets.max() <= capacity


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**11)),
    st.integers(1, 12),
)
def test_plan_assigns_every_chunk_exactly_once(histogram, num_groups):
    assigned_counts = Counter()
    for run in plan_sequences(histogram, 60, num_groups, 0.2):
        assert run.sequences > 0 and 0 < sum(run.lengths) <= 60
        for length in run.lengths:
            assigned_counts[length] += run.sequences
    assert assigned_counts == histogram


def test_configuration_packing_outperforms_best_fit():
    # Best-fit decreasing needs 11,000 sequences; the optimal packing needs 9,000, with no padding.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(run.sequences for run in plan_sequences(histogram, 100, 5, 0.2)) == 9000
    assert (
        sum(run.sequences for run in plan_sequences(histogram, 100, 5, 1.0)) == 11_000
    )


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 0.9, 200_000).astype(int) % 2048 + 1
    )
    plan = plan_sequences(
        {length: n * 10**5 for length, n in Counter(lengths.tolist()).items()},
        2048,
        256,
        0.25,
    )
    assert len(plan) < 10_000
    assert sum(run.sequences for run in plan) <= 1.005 * lengths.sum() * 10**5 / 2048
