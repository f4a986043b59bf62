"""Score texts with a class-based bigram language model (Brown et al., 1992).

A word's probability is P(class | previous class) * P(word | class). Exact counts are stored for every word, in
a table that grows with the corpus. Frequent words are clustered individually; rare words have too few contexts
for that, so they are bucketed by suffix and clustered by bucket. This also assigns a class to out-of-vocabulary
words, and lets a task look up any word's class without a shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
)

from ledgerlens.functions.arrays import Batches
from ledgerlens.llm.corpus import (
    byte_lengths,
    slice_by_size,
    make_text_udf,
    limit_arrow_batch_bytes,
    text_or_empty,
)
from ledgerlens.llm.ragged import Ragged, make_struct_array
from ledgerlens.llm.word_classes import fit_word_classes
from ledgerlens.llm.words import Words, hash_strings
from ledgerlens.operators.joins import join_lookup
from ledgerlens.workspace import stage_as_parquet

END = " "
PSEUDO_COUNT = 0.5
CACHED_WORDS = 1 << 18

_CACHED_WORD_BYTES = 64
_SUFFIX_LENGTH = 3
_COUNT_SLICE_BYTES = 4 << 20
_MAX_PARTIAL_COUNT_ROWS = 1 << 20


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary sent to every task: all individually clustered words and a cache of rarer ones, by descending count.

    Clustering units have consecutive ids: 0 is the end-of-text token, followed by `clustered` individual words
    and then `endings` suffix buckets for all other words.
    """

    words: pa.Array
    counts: np.ndarray
    clustered: int
    endings: int

    @property
    def units(self) -> int:
        return 1 + self.clustered + self.endings

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit id and count. The count is 0 for words outside the lexicon."""
        ranks = (
            pc.index_in(words, self.words.cast(words.type))
            .fill_null(len(self.words))
            .to_numpy()
        )
        suffixes = pc.dictionary_encode(pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH))
        buckets = (hash_strings(suffixes.dictionary) % self.endings).astype(np.int64)[
            suffixes.indices.to_numpy()
        ]
        return (
            1 + np.where(ranks < self.clustered, ranks, self.clustered + buckets),
            np.append(self.counts, 0)[ranks],
        )


@dataclass(frozen=True)
class ClassBigramModel:
    """Class-based bigram model. `steps[a, b]` is log10 P(class b | class a) minus log10 of b's smoothed token count."""

    word_counts: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    steps: np.ndarray
    tokens: int
    vocabulary: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classes: int = 64,
        min_count: int = 20,
        num_suffix_buckets: int = 4096,
        rounds: int = 8,
    ) -> "ClassBigramModel":
        """Fit the model on the full text of every row, including duplicates. A null text adds only an end token.

        Words seen at least `min_count` times are clustered individually, and the rest are hashed into
        `num_suffix_buckets` buckets. Empty input gives a uniform distribution over classes and words.
        """
        limit_arrow_batch_bytes(docs.sparkSession)
        texts = docs.select(text_or_empty().alias("text"))
        partial_counts = texts.mapInArrow(
            partial(_aggregate_partition_counts, _count_words), "key string, n long"
        )
        word_counts = stage_as_parquet(
            partial_counts.groupBy(col("key").alias("word")).agg(F.sum("n").alias("n"))
        )
        lexicon = _build_lexicon(word_counts, min_count, num_suffix_buckets)

        partial_bigrams = texts.mapInArrow(
            partial(_aggregate_partition_counts, partial(_count_bigrams, lexicon)),
            "key long, n long",
        )
        bigrams = partial_bigrams.groupBy("key").agg(F.sum("n").alias("n"))
        bigrams = bigrams.selectExpr(
            f"key DIV {lexicon.units} AS first", f"key % {lexicon.units} AS second", "n"
        )
        unit_classes, counts = fit_word_classes(bigrams, lexicon.units, classes, rounds)

        class_udf = make_text_udf(
            lambda words: pa.array(unit_classes[lexicon.look_up(words)[0]]), "long"
        )
        size_by_class = dict(
            word_counts.groupBy(
                when(col("word") == END, 0).otherwise(class_udf("word"))
            )
            .count()
            .collect()
        )
        class_sizes = np.array(
            [size_by_class.get(class_id, 0) for class_id in range(classes)]
        )
        # Each class reserves probability mass for one unknown word, and rare classes back off to the class priors.
        smoothed_counts = counts.sum(axis=0) + PSEUDO_COUNT * (class_sizes + 1)
        transitions = (counts + classes * smoothed_counts / smoothed_counts.sum()) / (
            counts.sum(axis=1, keepdims=True) + classes
        )
        steps = np.log10(transitions / smoothed_counts)
        return cls(
            word_counts,
            lexicon,
            unit_classes,
            steps,
            int(counts.sum()),
            int(class_sizes.sum()),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

        Tokens are the words plus one end token. `score` is the text's log10 probability, and `base_score` is its
        log10 probability under a smoothed unigram model. A null text is scored as an empty one. Null ids and
        duplicate rows are preserved, and other columns are ignored.
        """
        schema = (
            "n_tokens long, class_part double, word_part double, rare array<string>"
        )
        score_udf = make_text_udf(
            partial(_compute_partial_scores, self.lexicon, self.classes, self.steps),
            schema,
            _COUNT_SLICE_BYTES,
        )
        partial_scores = stage_as_parquet(
            docs.select(
                monotonically_increasing_id().alias("row"),
                "doc_id",
                score_udf("text").alias("of"),
            )
        )

        uncached_words = partial_scores.select("row", explode("of.rare").alias("word"))
        count = coalesce("n", lit(0))
        aggregations = F.sum(log10(count + PSEUDO_COUNT)).alias("rare_part"), count_if(
            count == 0
        ).alias("unknown")
        rare_scores = (
            join_lookup(uncached_words, self.word_counts, ["word"], "left")
            .groupBy("row")
            .agg(*aggregations)
        )

        end_count = (
            self.word_counts.filter(col("word") == END).agg(F.sum("n")).first()[0] or 0
        )
        word_score = (
            col("of.word_part")
            + _coalesce_zero("rare_part")
            + math.log10(end_count + PSEUDO_COUNT)
        )
        n_tokens = col("of.n_tokens")
        score = word_score + col("of.class_part")
        return partial_scores.join(rare_scores.hint("merge"), "row", "left").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (n_tokens - _coalesce_zero("unknown") - int(not end_count)).alias(
                "n_known"
            ),
            (
                word_score
                - n_tokens
                * math.log10(self.tokens + PSEUDO_COUNT * (self.vocabulary + 1))
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )


def _coalesce_zero(name: str) -> Column:
    return coalesce(name, lit(0))


def _build_lexicon(
    word_counts: DataFrame, min_count: int, num_suffix_buckets: int
) -> Lexicon:
    """Collect all words seen at least `min_count` times, plus the top frequency bins that fit in `CACHED_WORDS`."""
    words = word_counts.filter(col("word") != END)
    is_short = octet_length("word") <= _CACHED_WORD_BYTES
    frequency_bin = floor(8 * log2("n"))
    histogram = sorted(
        words.filter(is_short).groupBy(frequency_bin).count().collect(), reverse=True
    )
    num_cached_bins = np.count_nonzero(
        np.cumsum([size for _, size in histogram]) <= CACHED_WORDS
    )
    is_cached = is_short & frequency_bin.isin(
        [bin_id for bin_id, _ in histogram[:num_cached_bins]]
    )
    top_words = words.filter((col("n") >= min_count) | is_cached).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    counts = top_words["n"].to_numpy()
    num_clustered = int((counts >= min_count).sum())
    return Lexicon(
        top_words["word"].combine_chunks(), counts, num_clustered, num_suffix_buckets
    )


def _aggregate_partition_counts(
    count: Callable[[pa.Array], pa.Table], batches: Batches
) -> Batches:
    """Apply `count` to a partition's texts and pre-aggregate the results in bounded memory before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.select(["key", "n_sum"]).rename_columns(["key", "n"])

    pending = []
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch["text"]), _COUNT_SLICE_BYTES):
            pending = [merge_counts([*pending, count(batch["text"][chunk])])]
            if len(pending[0]) > _MAX_PARTIAL_COUNT_ROWS:
                yield from pending.pop().to_batches(1 << 16)
    for table in pending:
        yield from table.to_batches(1 << 16)


def _count_words(texts: pa.Array) -> pa.Table:
    words = Words.of(texts)
    keys = pa.concat_arrays([words.vocabulary, pa.array([END], words.vocabulary.type)])
    return pa.table(
        {"key": keys, "n": np.append(np.bincount(words.codes.values), len(texts))}
    )


def _count_bigrams(lexicon: Lexicon, texts: pa.Array) -> pa.Table:
    words = Words.of(texts)
    prev_units, next_units = _bigram_labels(
        words.codes, lexicon.look_up(words.vocabulary)[0]
    )
    keys, counts = np.unique(
        prev_units * lexicon.units + next_units, return_counts=True
    )
    return pa.table({"key": keys, "n": counts})


def _bigram_labels(codes: Ragged, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second label of every bigram, padding each text with 0 at both ends."""
    sequence = labels[codes.values]
    return np.insert(sequence, codes.offsets[:-1], 0), np.insert(
        sequence, codes.offsets[1:], 0
    )


def _compute_partial_scores(
    lexicon: Lexicon, classes: np.ndarray, steps: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Return each text's locally computable score terms, and the words whose counts are not in the lexicon."""
    words = Words.of(texts)
    codes, (units, counts) = words.codes, lexicon.look_up(words.vocabulary)
    class_scores = Ragged(
        steps[_bigram_labels(codes, classes[units])],
        codes.offsets + np.arange(len(texts) + 1),
    )
    word_scores = codes.with_values(
        np.where(counts > 0, np.log10(counts + PSEUDO_COUNT), 0)[codes.values]
    )
    rare_codes = codes.where((counts == 0)[codes.values])
    return make_struct_array(
        n_tokens=class_scores.sizes,
        class_part=class_scores.reduce(np.add),
        word_part=word_scores.reduce(np.add),
        rare=rare_codes.with_values(
            words.vocabulary.take(rare_codes.values)
        ).as_lists(),
    )
