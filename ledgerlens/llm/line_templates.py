"""Remove boilerplate lines, including those that differ in a few fields, with a Drain tree (He et al., 2017).

A line is routed to a leaf by its token count and leading tokens. Within a leaf, it is merged into the most
similar template, whose differing tokens become wildcards. Tokens containing a digit, an @ or a URL scheme are
masked as wildcards up front; the masked line is called its `shape`. Leaves are independent, so Spark groups by
leaf, and only leaves that occur in enough documents are parsed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerlens.functions.arrays import Batches
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.corpus import row_key, flatten_doc_struct, join_doc_results
from ledgerlens.llm.sieve import sparse_join
from ledgerlens.llm.words import WORD_PATTERN
from ledgerlens.operators.joins import join_lookup
from ledgerlens.operators.ordering import add_row_number
from ledgerlens.workspace import checkpoint, stage_as_parquet

WILDCARD = "<*>"
RUN_LINES = 2048
MAX_TOKENS_PER_CHUNK = 1 << 17

_VARIABLE_MARKER_PATTERN = r"[0-9@]|://"
_VARIABLE_TOKEN_PATTERN = rf"(?<![^ ])(?=[^ ]*?(?:{_VARIABLE_MARKER_PATTERN}))[^ ]+"


@dataclass(frozen=True)
class LineDeduplicator:
    """Find and remove lines whose template recurs in at least `min_documents` distinct texts.

    The tree routes on the first `depth` tokens. A line is merged into a template if the result has at least
    `min_constants` constant tokens and they make up at least a `similarity` fraction of the line. Blank lines
    are never dropped, and a line with only variable tokens, such as a row of numbers, is compared unmasked.
    """

    min_documents: int = 10
    depth: int = 2
    similarity: float = 0.6
    min_constants: int = 4

    def recurring_templates(self, docs: DataFrame) -> DataFrame:
        """Return each recurring `template` with its `n_documents` and the smallest document id as `first_id`."""
        return self._recurring(self._parse(docs))

    def drop_recurring(self, docs: DataFrame, keep_first: bool = False) -> DataFrame:
        """Return every row with recurring lines removed from `text` and counted in `removed_lines`.

        With `keep_first`, a template's lines are kept in the document with the smallest id (nulls last).
        Null and empty texts are unchanged, a text that loses all its lines becomes empty, and duplicate rows
        get the same result.
        """
        lines = self._parse(docs)
        recurring = self._recurring(lines).select(
            xxhash64("template").alias("template_hash"), "first_id"
        )
        hashed_lines = lines.select(
            "key", "number", xxhash64("template").alias("template_hash")
        )
        lines_to_drop = join_lookup(
            hashed_lines,
            recurring,
            ["template_hash"],
            "semi",
            expr("key.id > first_id") if keep_first else None,
        )
        joined = join_doc_results(
            docs,
            lines_to_drop.groupBy("key").agg(collect_set("number").alias("dropped")),
        )

        is_affected = col("dropped").isNotNull()
        joined = joined.withColumn("lines", when(is_affected, split("doc.text", "\n")))
        kept_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
        cleaned_text = array_join(
            transform(kept_indices, lambda index: col("lines")[index]), "\n"
        )
        return flatten_doc_struct(
            joined,
            text=when(is_affected, cleaned_text).otherwise(col("doc.text")),
            removed_lines=when(is_affected, size("dropped")).otherwise(0),
        )

    def _recurring(self, lines: DataFrame) -> DataFrame:
        aggregations = count_distinct("key.text_hash").alias("n_documents"), F.min(
            "key.id"
        ).alias("first_id")
        return (
            lines.groupBy("template")
            .agg(*aggregations)
            .filter(col("n_documents") >= self.min_documents)
        )

    def _parse(self, docs: DataFrame) -> DataFrame:
        """Return `key`, line `number` and `template` for lines whose leaf occurs in at least `min_documents` texts."""
        keyed_docs = docs.select(row_key().alias("key"), "text")
        lines = keyed_docs.select(
            "key", posexplode(split("text", "\n")).alias("number", "line")
        )
        lines = lines.withColumn(
            "tokens", regexp_extract_all("line", lit(WORD_PATTERN), 0)
        )
        prefix_tokens = (get("tokens", position) for position in range(self.depth))
        leaf_id = xxhash64(
            size("tokens"),
            *(
                when(t.rlike(_VARIABLE_MARKER_PATTERN), WILDCARD).otherwise(t)
                for t in prefix_tokens
            ),
        )
        line_leaves = stage_as_parquet(
            lines.select(
                "key", "number", size("tokens").alias("width"), leaf_id.alias("leaf")
            )
        )

        leaf_doc_counts = (
            line_leaves.filter("width > 0")
            .groupBy("leaf")
            .agg(count_distinct("key.text_hash").alias("n_documents"))
        )
        candidates = join_lookup(
            line_leaves,
            leaf_doc_counts.filter(col("n_documents") >= self.min_documents),
            ["leaf"],
            "semi",
        )
        candidates_by_doc = candidates.groupBy("key").agg(
            collect_set(struct("number", "leaf", "width")).alias("wanted")
        )
        candidate_docs = sparse_join(keyed_docs, candidates_by_doc, "key").withColumn(
            "lines", split("text", "\n")
        )
        line_structs = transform(
            "wanted",
            lambda candidate: candidate.withField(
                "line", get("lines", candidate.number)
            ),
        )
        candidate_lines = candidate_docs.select("key", inline(line_structs))
        masked_lines = stage_as_parquet(
            candidate_lines.withColumn("shape", _mask_line(col("line"))).drop("line")
        )

        templates = self._generalise(
            checkpoint(_with_default_partner(masked_lines).distinct())
        )
        parsed = join_lookup(masked_lines, templates, ["shape"], "left")
        return parsed.select(
            "key", "number", coalesce("template", "shape").alias("template")
        )

    def _generalise(self, shapes: DataFrame) -> DataFrame:
        """Map each distinct `shape` that gains wildcards to its `template`, merging until no two in a leaf can merge.

        A leaf too large for one task is parsed in sorted chunks, and the resulting templates are parsed again as
        long as each pass halves the leaf. After that, templates that can still merge are regrouped into new leaves.
        """
        sort_keys = ["partner", xxhash64("shape") != col("partner"), "shape"]
        numbered = add_row_number(shapes, sort_keys, "number", by=["leaf"])
        by_chunk = numbered.groupBy(
            "leaf",
            "width",
            floor((col("number") - 1) / _max_lines_per_chunk()).alias("run"),
        )
        chunks = by_chunk.agg(sort_array(collect_list("shape")).alias("shapes"))
        schema = "leaf long, width int, run long, shape string, template string"
        parsed = checkpoint(
            chunks.mapInArrow(lambda batches: self._parse_runs(batches), schema)
        )

        is_halved = 2 * count_distinct("template") <= count("*")
        leaf_stats = parsed.groupBy("leaf").agg(
            F.max("run").alias("last_run"), is_halved.alias("halved")
        )
        multi_chunk_leaves = checkpoint(leaf_stats.filter("last_run > 0"))
        if halved_flags := {
            row.halved
            for row in multi_chunk_leaves.select("halved").distinct().collect()
        }:
            remaining = join_lookup(parsed, multi_chunk_leaves, ["leaf"]).selectExpr(
                "leaf", "width", "template AS shape", "halved"
            )
            remaining = checkpoint(remaining.distinct())
            next_shapes = _with_default_partner(remaining.filter("halved"))
            if not all(halved_flags):
                next_shapes = checkpoint(
                    next_shapes.unionByName(
                        self._regroup(remaining.filter("NOT halved"))
                    )
                )
            if next_shapes.count():
                merged = self._generalise(next_shapes).toDF("template", "merged")
                parsed = join_lookup(parsed, merged, ["template"], "left")
                parsed = parsed.withColumn("template", coalesce("merged", "template"))
        return parsed.filter("shape <> template").select("shape", "template")

    def _regroup(self, shapes: DataFrame) -> DataFrame:
        """Return mergeable shapes, with their component as `leaf` and their lowest neighbouring hash as `partner`.

        Templates only lose constants, so the other shapes can never merge. Sorted by `partner`, a component starts
        with two mergeable shapes, so it shrinks on every pass even if it spans several chunks.
        """
        shapes = shapes.select(
            "leaf", "width", "shape", xxhash64("shape").alias("item")
        )
        by_cell = (
            self._cells(shapes)
            .join(shapes.select("item", "shape").hint("merge"), "item")
            .groupBy("cell")
        )
        cell_members = by_cell.agg(
            sort_array(collect_list(struct("item", "shape"))).alias("members")
        ).drop("cell")
        edges = checkpoint(
            cell_members.mapInArrow(
                lambda batches: self._link_cells(batches), "item long, partner long"
            )
        )
        if not edges.count():
            return _with_default_partner(shapes.limit(0))
        endpoints = edges.select(
            explode(array("item", "partner")).alias("item"), "partner"
        )
        with_partner = join_lookup(
            shapes,
            endpoints.groupBy("item").agg(F.min("partner").alias("partner")),
            ["item"],
        )
        with_root = join_lookup(
            with_partner, connected_components(edges), ["item"], "left"
        )
        return with_root.select(
            coalesce("root", "item").alias("leaf"), "width", "shape", "partner"
        )

    def _cells(self, shapes: DataFrame) -> DataFrame:
        """Return `cell` and `item` such that any two mergeable shapes share a cell of at most about two chunks.

        Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): the rarest constant that two such shapes share
        is not among the `min_overlap` - 1 most frequent of either, so only the other constants form buckets. A
        large bucket is hashed into blocks that are compared pairwise. A leaf becomes a single bucket if that
        replicates fewer rows, as it does for very long lines.
        """
        tokens = shapes.select(
            "leaf",
            "width",
            "item",
            posexplode(split("shape", " ")).alias("at", "token"),
        )
        constants = tokens.filter(col("token") != WILDCARD)
        constants = constants.select(
            "leaf", "width", "item", xxhash64("leaf", "at", "token").alias("bucket")
        )
        shared_constants = join_lookup(
            constants,
            constants.groupBy("bucket").count().filter("count > 1"),
            ["bucket"],
        )
        buckets_by_frequency = sort_array(collect_list(struct("count", "bucket")))[
            "bucket"
        ]
        ranked = shared_constants.groupBy("leaf", "width", "item").agg(
            buckets_by_frequency.alias("buckets")
        )
        min_overlap = greatest(
            lit(self.min_constants), ceil(self.similarity * col("width"))
        )
        prefix = F.slice(
            "buckets",
            1,
            greatest(size("buckets") - min_overlap + 1, lit(0)).cast("int"),
        )
        members = checkpoint(
            ranked.select("leaf", "width", "item", explode(prefix).alias("bucket"))
        )

        bucket_blocks = members.groupBy("bucket").agg(
            ceil(count("*") / F.min(_max_lines_per_chunk())).alias("blocks")
        )
        members = join_lookup(members, bucket_blocks, ["bucket"])
        num_items = count_distinct("item")
        num_blocks = ceil(num_items / F.min(_max_lines_per_chunk()))
        leaf_blocks = members.groupBy("leaf").agg(
            when(num_items * num_blocks < F.sum("blocks"), num_blocks).alias(
                "leaf_blocks"
            )
        )
        bucketed = join_lookup(members, leaf_blocks, ["leaf"]).selectExpr(
            "item",
            "if(leaf_blocks IS NULL, bucket, leaf) AS bucket",
            "coalesce(leaf_blocks, blocks) AS blocks",
        )
        block_pairs = bucketed.distinct().selectExpr(
            "*", "pmod(item, blocks) AS own", "explode(sequence(0, blocks - 1)) other"
        )
        return block_pairs.selectExpr(
            "array(bucket, least(own, other), greatest(own, other)) AS cell", "item"
        )

    def _link_cells(self, batches: Batches) -> Batches:
        """Compare all shapes in each cell, linking each to the first mergeable shape of every component so far."""
        for batch in batches:
            for cell in batch["members"]:
                items, (lines, _) = cell.values.field("item"), _encode_masked_lines(
                    cell.values.field("shape")
                )
                min_overlap, labels, edges = (
                    self._needed(lines.shape[1]),
                    np.arange(len(lines)),
                    [],
                )
                for index, line in enumerate(lines):
                    matches = np.flatnonzero(
                        _count_shared_constants(lines[:index], line) >= min_overlap
                    )
                    if len(matches):
                        matched_labels, first_indices = np.unique(
                            labels[matches], return_index=True
                        )
                        labels[np.isin(labels, matched_labels)] = index
                        edges += [
                            (index, partner) for partner in matches[first_indices]
                        ]
                if edges:
                    yield pa.record_batch(
                        [items.take(endpoints) for endpoints in np.transpose(edges)],
                        ["item", "partner"],
                    )

    def _parse_runs(self, batches: Batches) -> Batches:
        for batch in batches:
            templates = [
                template
                for chunk in batch["shapes"]
                for template in self._drain(chunk.values)
            ]
            rows = batch.select(["leaf", "width", "run"]).take(
                batch["shapes"].value_parent_indices()
            )
            shapes = batch["shapes"].flatten()
            yield rows.append_column("shape", shapes).append_column(
                "template", pa.array(templates, shapes.type)
            )

    def _drain(self, shapes: pa.Array) -> list[str]:
        """Run Drain on lines from a single leaf and return each line's final template."""
        if len(shapes) == 1:
            return shapes.to_pylist()
        lines, vocabulary = _encode_masked_lines(shapes)
        min_overlap = self._needed(lines.shape[1])
        templates, num_templates, assignments = np.zeros_like(lines), 0, []
        for line in lines:
            overlaps = _count_shared_constants(templates[:num_templates], line)
            if num_templates and overlaps.max() >= min_overlap:
                assignments.append(overlaps.argmax())
                templates[assignments[-1]] *= templates[assignments[-1]] == line
            else:
                assignments.append(num_templates)
                templates[num_templates], num_templates = line, num_templates + 1
        decoded = [
            " ".join(words)
            for words in vocabulary.to_numpy(zero_copy_only=False)[
                templates[:num_templates]
            ]
        ]
        return [decoded[index] for index in assignments]

    def _needed(self, width: int) -> float:
        return max(self.min_constants, self.similarity * width)


def _max_lines_per_chunk() -> Column:
    return expr(f"greatest(2, least({RUN_LINES}, {MAX_TOKENS_PER_CHUNK} DIV width))")


def _with_default_partner(shapes: DataFrame) -> DataFrame:
    """Set a placeholder `partner`, so that shapes are chunked in lexicographic order."""
    return shapes.selectExpr("leaf", "width", "shape", "0L AS partner")


def _encode_masked_lines(shapes: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode equal-width shapes as a matrix of token ids and a vocabulary. The wildcard has id 0."""
    tokens = pc.split_pattern(shapes, " ").flatten()
    encoded = pc.dictionary_encode(
        pa.concat_arrays([pa.array([WILDCARD], tokens.type), tokens])
    )
    return encoded.indices.to_numpy()[1:].reshape(len(shapes), -1), encoded.dictionary


def _count_shared_constants(lines: np.ndarray, line: np.ndarray) -> np.ndarray:
    return np.count_nonzero(lines == np.where(line > 0, line, -1), axis=1)


def _mask_line(line: Column) -> Column:
    """Normalise whitespace and mask variable tokens, unless masking would leave only wildcards."""
    normalised = array_join(regexp_extract_all(line, lit(WORD_PATTERN), 0), " ")
    masked = regexp_replace(normalised, _VARIABLE_TOKEN_PATTERN, WILDCARD)
    return when(
        line.rlike(_VARIABLE_MARKER_PATTERN) & masked.rlike(f"[^ {WILDCARD}]"), masked
    ).otherwise(normalised)
