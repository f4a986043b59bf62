import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import language_model, queries, word_classes
from ledgerlens.llm.language_model import ClassBigramModel
from tests.llm.samples import make_documents_df, split_words

PARTS_OF_SPEECH = [
    "the a this that",
    "cat dog bird fish mouse",
    "sees likes follows feeds",
]


def tokens(text: str | None) -> list[bytes]:
    return [*split_words(text), b""]


def expected_unigram_stats(
    text: str | None, counts: Counter, total_tokens: int
) -> tuple[int, int, float]:
    token_counts = [counts[token] for token in tokens(text)]
    return (
        len(token_counts),
        np.count_nonzero(token_counts),
        sum(
            math.log10((n + 0.5) / (total_tokens + 0.5 * (len(counts) + 1)))
            for n in token_counts
        ),
    )


def get_word_classes(model: ClassBigramModel, words: list[bytes]) -> list[int]:
    class_ids = model.classes[model.lexicon.look_up(pa.array(words, pa.string()))[0]]
    return [int(class_id) if word else 0 for word, class_id in zip(words, class_ids)]


def test_exchange_clustering_separates_parts_of_speech(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice(part.split()) for part in PARTS_OF_SPEECH * 3)
        for _ in range(200)
    ]
    model = ClassBigramModel.fit(
        make_documents_df(spark, enumerate(texts)), classes=8, rounds=12
    )
    class_sets = [
        set(get_word_classes(model, split_words(part))) for part in PARTS_OF_SPEECH
    ]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))

    fluent_row, scrambled_row = sorted(
        model.score(
            make_documents_df(spark, [(1, "a cat sees"), (2, "cat a sees")])
        ).collect()
    )
    assert fluent_row.base_score == pytest.approx(scrambled_row.base_score)
    assert fluent_row.score > fluent_row.base_score > scrambled_row.score


def test_packs_bigrams_for_both_words_into_one_row_per_block():
    first, second = np.divmod(np.arange(200 * 200), 200)
    bigrams = pa.table({"first": first, "second": second, "n": first + (1 << 40)})
    (packed_batch,) = word_classes._pack_bigrams_by_block(
        8, iter(bigrams.to_batches(1000))
    )
    assert packed_batch["block"].to_pylist() == list(range(8))
    unpacked_columns = [
        np.frombuffer(b"".join(packed_batch[name].to_pylist()), dtype)
        for name, dtype in word_classes._CONTEXT_DTYPES.items()
    ]
    bigram_rows = zip(*bigrams.to_pydict().values())
    assert sorted(zip(*unpacked_columns)) == sorted(
        entry for a, b, n in bigram_rows for entry in [(a, 2 * b, n), (b, 2 * a + 1, n)]
    )


def test_sparse_gains_match_full_table_computation():
    def n_log_n(counts) -> float:
        return sum(n * math.log(n) for n in np.ravel(counts) if n)

    counts = np.random.default_rng(1).integers(0, 30, (5, 5)).astype(float)
    successor_counts = np.array([0.0, 3, 0, 1, 2])
    predecessor_counts = np.array([4.0, 2, 0, 0, 0])
    self_loops = 2
    gains = word_classes._ClassCounts(counts).gains(
        np.r_[successor_counts, predecessor_counts],
        self_loops,
        successor_counts.sum() + self_loops,
    )
    for target_class, gain in enumerate(gains):
        updated_counts = counts.copy()
        updated_counts[target_class] += successor_counts
        updated_counts[:, target_class] += predecessor_counts
        updated_counts[target_class, target_class] += self_loops
        marginal_delta = n_log_n(
            counts[target_class].sum() + successor_counts.sum() + self_loops
        ) - n_log_n(counts[target_class].sum())
        assert gain == pytest.approx(
            n_log_n(updated_counts) - n_log_n(counts) - 2 * marginal_delta
        )


def test_each_frequent_word_gets_its_own_lexicon_id(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CACHED_WORDS", 40)
    frequent_words = [*(f"w{i}ing" for i in range(34_000)), "long" * 20 + "ing"]
    texts = [" ".join(frequent_words)] * 20 + ["fleeting passing"] * 19
    model = ClassBigramModel.fit(
        make_documents_df(spark, enumerate(texts)), classes=4, rounds=1
    )
    *frequent_ids, first_rare_id, second_rare_id = model.lexicon.look_up(
        pa.array([*frequent_words, "fleeting", "passing"])
    )[0]
    assert len(set(frequent_ids)) == len(frequent_words)
    assert first_rare_id == second_rare_id and second_rare_id not in frequent_ids
    assert model.tokens == sum(len(tokens(text)) for text in texts)
