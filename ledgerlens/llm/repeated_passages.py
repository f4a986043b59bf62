"""Cross-document passage deduplication.

Near-duplicate paragraphs are found with MinHash LSH: candidates that collide in a band are verified by exact
Jaccard similarity, and within each connected component every paragraph outside the earliest document is a
duplicate. Adjacent duplicates are merged into one passage, however short each is. This misses passages embedded
in the middle of a paragraph or split into different paragraphs, so exact duplicates are also detected at any
offset: every sliding window of words is bucketed by a single MinHash value (its anchor), and colliding windows
are compared in full.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from ledgerlens.functions.numeric import holds
from ledgerlens.llm.corpus import (
    text_digest,
    row_key,
    make_text_udf,
    flatten_doc_struct,
    text_or_empty,
    join_doc_results,
)
from ledgerlens.llm.linking import JaccardSimilarity, find_bucket_components
from ledgerlens.llm.ragged import Ragged, sizes_to_offsets, ranges, make_struct_array
from ledgerlens.llm.sieve import sparse_join
from ledgerlens.llm.words import WORD_PATTERN, Words, compute_minhashes, mix64
from ledgerlens.operators.joins import join_lookup
from ledgerlens.workspace import checkpoint, stage_as_parquet

TEXTS_PER_GROUP = 2048

_MAX_WORD_INDEX = (1 << 31) - 1
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_words": pa.int64(),
        "removed_spans": pa.list_(_SPAN_TYPE),
    }
)
_SPANS_DDL = "array<struct<start: int, end: int>>"


def tune_lsh_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the LSH bands and rows per band that reach `recall` at `threshold` with the fewest false positives."""
    for rows_per_band in range(max_hashes, 0, -1):
        miss_prob = 1 - threshold**rows_per_band
        num_bands = (
            math.ceil(math.log(1 - recall) / math.log(miss_prob))
            if 0 < miss_prob < 1
            else 1
        )
        if (
            num_bands * rows_per_band <= max_hashes
            and 1 - miss_prob**num_bands >= recall
        ):
            return num_bands, rows_per_band
    raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")


@dataclass(frozen=True)
class PassageDeduplicator:
    """Removes passages of at least `min_words` words that already appear in an earlier document.

    Paragraphs are split on `separator`, which must be whitespace. A pair of paragraphs exactly at the similarity
    threshold collides with probability `recall`, using at most `hashes` MinHash values. Exact duplicates are
    always found.
    """

    min_words: int = 50
    similarity: JaccardSimilarity = JaccardSimilarity()
    recall: float = 0.99
    hashes: int = 64
    separator: str = "\n"

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return every row with its deduplicated `text`, `removed_words` and `removed_spans`.

        `removed_spans` holds character offsets into the original text. A passage is kept in the document with
        the smallest id, nulls last. Duplicates within a document, or across rows with the same id, are not
        removed, so duplicate rows get the same result. Null and empty texts are unchanged, and a text that is
        removed entirely becomes an empty string.
        """
        texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
        duplicates = self._similar_paragraphs(texts).join(
            self._literal_repeats(texts), "key", "full"
        )
        joined = join_doc_results(docs, duplicates)
        has_duplicates = col("paragraphs").isNotNull() | col("word_spans").isNotNull()
        removal_udf = make_text_udf(
            self._cut, f"text string, removed_words long, removed_spans {_SPANS_DDL}"
        )
        deduplicated = joined.withColumn(
            "cut",
            removal_udf(
                when(has_duplicates, col("doc.text")), "paragraphs", "word_spans"
            ),
        )
        return flatten_doc_struct(
            deduplicated,
            text=when(has_duplicates, col("cut.text")).otherwise(col("doc.text")),
            removed_words=col("cut.removed_words"),
            removed_spans=col("cut.removed_spans"),
        )

    def _similar_paragraphs(self, texts: DataFrame) -> DataFrame:
        """Return, per `key`, the indices of the `paragraphs` whose component first appears in an earlier document.

        Texts whose duplicate paragraphs total fewer than `min_words` words are omitted.
        """
        paragraphs = texts.select(
            "key",
            posexplode(split("text", re.escape(self.separator))).alias(
                "number", "text"
            ),
        )
        paragraphs = paragraphs.filter(col("text").rlike(WORD_PATTERN)).withColumn(
            "item", text_digest(col("text"))
        )
        occurrences = stage_as_parquet(paragraphs.drop("text"))

        profile_udf = make_text_udf(self._profile, "words long, bands array<long>")
        by_digest = paragraphs.select(
            "key", "item", profile_udf("text").alias("profile")
        ).groupBy("item")
        profiles = by_digest.agg(first("profile").alias("profile"), *_min_max_doc_ids())
        profiles = stage_as_parquet(
            profiles.select("item", "profile.*", "first", "last")
        )
        bucket_members = profiles.select(explode("bands").alias("bucket"), "item")
        candidates = join_lookup(
            bucket_members,
            _find_duplicate_keys(bucket_members, "bucket"),
            ["bucket"],
            "semi",
        )
        roots = find_bucket_components(
            candidates, paragraphs.select("item", "text"), self.similarity
        )

        components = roots.unionByName(
            roots.select(col("root").alias("item"), "root").distinct()
        )
        repeated = join_lookup(
            profiles.drop("bands"), components, ["item"], "left"
        ).filter("first < last OR root IS NOT NULL")
        repeated = checkpoint(repeated.withColumn("root", coalesce("root", "item")))
        with_owner = join_lookup(
            repeated,
            repeated.groupBy("root").agg(F.min("first").alias("owner")),
            ["root"],
        )
        is_later_doc = expr("key.id > owner")
        duplicates = join_lookup(
            occurrences,
            with_owner.select("item", "owner", "words"),
            ["item"],
            "inner",
            is_later_doc,
        )
        per_doc = duplicates.groupBy("key").agg(
            collect_set("number").alias("paragraphs"), F.sum("words").alias("words")
        )
        return per_doc.filter(col("words") >= self.min_words).drop("words")

    def _profile(self, paragraphs: pa.Array) -> pa.Array:
        """Return each paragraph's word count (`words`) and LSH band keys (`bands`)."""
        num_bands, rows_per_band = tune_lsh_bands(
            self.similarity.percent / 100, self.recall, self.hashes
        )
        words = Words.of(paragraphs)
        signatures = compute_minhashes(
            words.shingles(self.similarity.width), num_bands * rows_per_band
        )
        band_keys = mix64(np.arange(num_bands))
        for row in range(rows_per_band):
            band_keys = mix64(band_keys ^ signatures[:, row::rows_per_band])
        paragraph_bands = Ragged(
            band_keys.ravel().view(np.int64), num_bands * np.arange(len(paragraphs) + 1)
        )
        return make_struct_array(
            words=words.codes.sizes, bands=paragraph_bands.as_lists()
        )

    def _literal_repeats(self, texts: DataFrame) -> DataFrame:
        """Return, per `key`, the `word_spans` covered by `min_words`-word windows found in an earlier document."""
        anchors_udf = make_text_udf(
            lambda batch: self._anchors(Words.of(batch)).distinct().as_lists(),
            "array<long>",
        )
        profiles = stage_as_parquet(
            texts.select(
                "key",
                text_digest(col("text")).alias("item"),
                anchors_udf("text").alias("anchors"),
            )
        )
        profiles = profiles.filter(size("anchors") > 0)

        # An exact duplicate of an earlier text is removed in full, so its windows can be skipped.
        duplicate_digests = (
            profiles.groupBy("item").agg(*_min_max_doc_ids()).filter("first < last")
        )
        flagged = join_lookup(profiles, duplicate_digests, ["item"], "left").withColumn(
            "is_copy", expr("(key.id > first) <=> true")
        )
        full_span = array(
            struct(lit(0).alias("start"), lit(_MAX_WORD_INDEX).alias("end"))
        )
        duplicate_docs = (
            flagged.filter("is_copy")
            .select("key")
            .distinct()
            .withColumn("word_spans", full_span)
        )

        doc_anchors = flagged.filter("NOT is_copy").select(
            "key", explode("anchors").alias("anchor")
        )
        duplicate_windows = self._repeated_windows(texts, doc_anchors).select(
            "key", explode("starts").alias("start")
        )
        window_starts = duplicate_windows.groupBy("key").agg(
            sort_array(collect_set("start")).alias("at")
        )
        return duplicate_docs.unionByName(
            window_starts.select(
                "key", self._merge_windows(col("at")).alias("word_spans")
            )
        )

    def _repeated_windows(self, texts: DataFrame, doc_anchors: DataFrame) -> DataFrame:
        """Return `key` and `starts` of duplicate windows, checking only those whose anchor occurs in several texts.

        Frequent anchors are salted to limit skew: windows are first compared within each salt bucket, and then
        only each bucket's earliest occurrence is compared across buckets.
        """
        num_salts = ceil(count("*") / TEXTS_PER_GROUP).alias("lots")
        shared_anchors = checkpoint(
            doc_anchors.groupBy("anchor")
            .agg(count("*").alias("n"), num_salts)
            .filter("n > 1")
            .drop("n")
        )
        collisions_by_doc = join_lookup(
            doc_anchors, shared_anchors, ["anchor"], "semi"
        ).groupBy("key")
        candidates = sparse_join(
            texts, collisions_by_doc.agg(collect_set("anchor").alias("anchors")), "key"
        )
        windows_udf = make_text_udf(
            self._windows_at,
            "array<struct<starts: array<int>, window: long, anchor: long>>",
        )
        windows = candidates.select("key", inline(windows_udf("text", "anchors")))

        salted = join_lookup(
            windows, shared_anchors.filter("lots > 1"), ["anchor"], "left"
        )
        salted = salted.select(
            "key", "starts", "window", pmod(xxhash64("key"), "lots").alias("lot")
        )
        min_id_in_bucket = F.min("key.id").over(Window.partitionBy("window", "lot"))
        flagged = salted.withColumn(
            "is_later", col("key.id") > min_id_in_bucket
        ).filter("is_later OR lot IS NOT NULL")
        flagged = stage_as_parquet(
            flagged.selectExpr(
                "key", "starts", "if(is_later, NULL, window) AS undecided"
            )
        )

        unresolved = flagged.filter("undecided IS NOT NULL")
        id_ranges = (
            unresolved.groupBy("undecided")
            .agg(*_min_max_doc_ids())
            .filter("first < last")
        )
        cross_bucket_duplicates = join_lookup(
            unresolved, id_ranges, ["undecided"], "semi", expr("key.id > first")
        )
        return flagged.filter("undecided IS NULL").unionByName(cross_bucket_duplicates)

    def _anchors(self, words: Words) -> Ragged:
        """Return each window's minimum shingle hash. Adjacent windows usually share it, so few are distinct."""
        shingle_width = max(1, self.min_words // 3)
        shingles = words.shingles(shingle_width)
        rolling_min, covered = shingles.values, 1
        while step := min(covered, self.min_words - shingle_width + 1 - covered):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        window_counts = np.maximum(words.codes.sizes - self.min_words + 1, 0)
        return Ragged(
            rolling_min[ranges(shingles.offsets[:-1], window_counts)].view(np.int64),
            sizes_to_offsets(window_counts),
        )

    def _windows_at(self, texts: pa.Array, shared_anchors: pa.Array) -> pa.Array:
        """Return each text's distinct windows that have a shared anchor, with all of their start positions."""
        words = Words.of(texts)
        anchors = self._anchors(words)
        window_hashes = words.shingles(self.min_words).values
        matches = np.flatnonzero(pc.is_in(anchors.values, shared_anchors.flatten()))
        text_indices = anchors.owners[matches]
        group_ids = pc.dictionary_encode(
            window_hashes[matches] ^ mix64(text_indices)
        ).indices.to_numpy()
        order = np.argsort(group_ids, kind="stable")
        offsets = sizes_to_offsets(np.bincount(group_ids))
        starts = Ragged(
            (matches - anchors.offsets[text_indices])[order].astype(np.int32), offsets
        ).as_lists()
        first_indices = matches[order[offsets[:-1]]]
        windows = make_struct_array(
            starts=starts,
            window=window_hashes[first_indices].view(np.int64),
            anchor=anchors.values[first_indices],
        )
        return Ragged(
            windows, np.searchsorted(first_indices, anchors.offsets)
        ).as_lists()

    def _merge_windows(self, starts: Column) -> Column:
        def find_run_boundaries(direction: int) -> Column:
            return F.filter(
                starts,
                lambda start, i: ~holds(
                    F.abs(get(starts, i + direction) - start) <= self.min_words
                ),
            )

        def make_span(first_start: Column, last_start: Column) -> Column:
            return struct(
                first_start.alias("start"), (last_start + self.min_words).alias("end")
            )

        return zip_with(find_run_boundaries(-1), find_run_boundaries(1), make_span)

    def _cut(
        self, texts: pa.Array, paragraphs: pa.Array, word_spans: pa.Array
    ) -> pa.Array:
        results = []
        for text, paragraph_indices, spans in zip(
            texts.to_pylist(),
            paragraphs.to_pylist(),
            word_spans.to_pylist(),
            strict=True,
        ):
            removed_spans = self._character_spans(
                text, paragraph_indices or [], spans or []
            )
            boundaries = [
                0,
                *(offset for span in removed_spans for offset in span),
                len(text),
            ]
            remaining_text = "".join(
                text[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
            )
            removed_words = sum(
                len(text[start:end].encode().split()) for start, end in removed_spans
            )
            results.append(
                {
                    "text": remaining_text,
                    "removed_words": removed_words,
                    "removed_spans": [*map(tuple, removed_spans)],
                }
            )
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    def _character_spans(
        self, text: str, paragraph_indices: list[int], word_spans: list[dict]
    ) -> list[list[int]]:
        """Return the merged character spans to remove, each including its trailing whitespace."""
        if not text:
            return []
        word_starts = [
            *(word.start() for word in re.finditer(WORD_PATTERN, text)),
            len(text),
        ]
        word_offsets = sizes_to_offsets(
            [
                len(paragraph.encode().split())
                for paragraph in text.split(self.separator)
            ]
        )
        spans = [(word_offsets[i], word_offsets[i + 1]) for i in paragraph_indices] + [
            (span["start"], span["end"]) for span in word_spans
        ]
        merged = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        return [
            [
                word_starts[start] if start else 0,
                word_starts[min(end, len(word_starts) - 1)],
            ]
            for start, end in merged
            if end - start >= self.min_words
        ]


def _min_max_doc_ids() -> tuple[Column, Column]:
    return F.min("key.id").alias("first"), F.max("key.id").alias("last")


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter(col("count") > 1).select(key)
