"""Exact token counts, with large documents encoded in overlapping chunks across tasks.

A tokenizer splits text into pre-tokens from left to right with no lookbehind, and encodes each independently. A
chunk's encoding can therefore be wrong only near its truncated end, and from its truncated start until it
resynchronises. If two adjacent chunks share a pre-token with the same offsets and ids, away from both chunk
boundaries, then the left chunk is correct up to that point and the right chunk from there on. They are spliced
at the first such pre-token. If any overlap has none, the document is re-chunked with larger overlaps, in the
worst case until it is a single chunk.
"""

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    bool_and,
    col,
    get,
    lead,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from ledgerlens.functions.arrays import Batches
from ledgerlens.llm.corpus import make_text_udf, text_or_empty
from ledgerlens.llm.tokenizer import TextEncoder
from ledgerlens.workspace import broadcast_if_small, checkpoint

OVERLAP_GROWTH_FACTOR = 8

# Maximum lookahead of a split pattern, in characters, beyond a truncated special token.
_LOOKAHEAD = 4
_CHUNK_OVERLAP_DDL = "struct<pre_tokens: array<struct<start: long, end: long, ids: array<long>>>, tokens_before: array<long>>"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 32_768, overlap: int = 128
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, as if each text were encoded in a single call.

    Texts larger than `chunk_chars` bytes are split into chunks of that many characters plus `overlap`. Null
    and empty texts have zero tokens, null ids and duplicate rows are kept, and other columns are ignored.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("overlap must be between 1 and chunk_chars")
    encoder = TextEncoder(docs.sparkSession, tokenizer_path)
    texts = docs.select(
        "doc_id", octet_length(text_or_empty()).cast("long").alias("n_bytes"), "text"
    )
    is_large = col("n_bytes") > chunk_chars
    valid_text = make_valid_utf8("text").alias("text")

    count_udf = make_text_udf(
        lambda batch: pa.array(encoder.encode(batch).sizes), "long"
    )
    counts = [
        texts.filter(~is_large).select(
            "doc_id", "n_bytes", count_udf(valid_text).alias("n_tokens")
        )
    ]

    row_id = monotonically_increasing_id().alias("serial")
    large_docs = pending = checkpoint(
        texts.filter(is_large).select(row_id, "doc_id", "n_bytes", valid_text)
    )
    while True:
        totals = checkpoint(
            _merge_chunk_counts(
                _build_encoded_chunks(
                    pending, encoder, max(chunk_chars, overlap), overlap
                )
            )
        )
        counts.append(totals.filter("aligned").select("doc_id", "n_bytes", "n_tokens"))
        unaligned = totals.filter("NOT aligned").select("serial")
        if unaligned.isEmpty():
            return reduce(DataFrame.unionByName, counts)
        pending = large_docs.join(broadcast_if_small(unaligned), "serial", "semi")
        overlap = overlap * OVERLAP_GROWTH_FACTOR


def _build_encoded_chunks(
    large_docs: DataFrame, encoder: TextEncoder, step: int, overlap: int
) -> DataFrame:
    documents = large_docs.select(
        struct("serial", "doc_id", "n_bytes").alias("document"), "text"
    )
    chunk_schema = documents.withColumn("start", lit(0).cast("long")).schema
    chunks = documents.mapInArrow(
        partial(_cut, step, overlap), chunk_schema
    ).repartition("document.serial", "start")
    encode_udf = make_text_udf(
        partial(_encode_chunks, encoder, step, overlap),
        f"n_tokens long, head {_CHUNK_OVERLAP_DDL}, tail {_CHUNK_OVERLAP_DDL}",
    )
    return chunks.select(
        "document", "start", encode_udf("text", "start").alias("of")
    ).select("document", "start", "of.*")


def _cut(step: int, overlap: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_index, text_scalar in enumerate(batch["text"]):
            text = text_scalar.as_py()
            starts = range(0, max(len(text) - overlap, 1), step)
            chunks = pa.array(
                [text[start : start + step + overlap] for start in starts],
                text_scalar.type,
            )
            document = batch["document"].take([row_index] * len(starts))
            yield pa.record_batch(
                {"document": document, "text": chunks, "start": starts}
            )


def _encode_chunks(
    encoder: TextEncoder, step: int, overlap: int, chunks: pa.Array, starts: pa.Array
) -> pa.Array:
    """Return each chunk's token count and the pre-tokens in its head and tail overlaps, less a safety margin."""
    margin = encoder.longest_added_token + _LOOKAHEAD
    results = []
    for chunk, chunk_start in zip(chunks.to_pylist(), starts.to_pylist(), strict=True):
        encoding = encoder.tokenizer.encode(chunk, add_special_tokens=False)
        ids, offsets = encoding.ids, encoding.offsets
        pre_token_starts = np.flatnonzero(
            np.diff(encoding.word_ids, prepend=-1)
        ).tolist()
        char_starts = [offsets[start][0] for start in pre_token_starts]
        result = {"n_tokens": len(ids)}
        for side, overlap_start in (("head", 0), ("tail", step)):
            low, high = np.searchsorted(
                char_starts, [overlap_start + margin, overlap_start + overlap - margin]
            )
            pre_tokens = [
                {
                    "start": chunk_start + offsets[start][0],
                    "end": chunk_start + offsets[end][0],
                    "ids": ids[start:end],
                }
                for start, end in pairwise(pre_token_starts[low:high])
            ]
            result[side] = {
                "pre_tokens": pre_tokens,
                "tokens_before": pre_token_starts[low:high],
            }
        results.append(result)
    int_list_type = pa.list_(pa.int64())
    pre_token_type = pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "ids": int_list_type}
    )
    overlap_type = pa.struct(
        {"pre_tokens": pa.list_(pre_token_type), "tokens_before": int_list_type}
    )
    return pa.array(
        results,
        pa.struct({"n_tokens": pa.int64(), "head": overlap_type, "tail": overlap_type}),
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum the tokens between splice points per document, and flag whether every overlap has a splice point."""

    def count_tokens_before_splice(overlap_col: str) -> Column:
        position = array_position(f"{overlap_col}.pre_tokens", col("splice")).cast(
            "int"
        )
        return get(f"{overlap_col}.tokens_before", position - 1)

    chunk_pairs = chunks.withColumn(
        "next_head", lead("head").over(Window.partitionBy("document").orderBy("start"))
    )
    chunk_pairs = chunk_pairs.withColumn(
        "splice", get(array_intersect("tail.pre_tokens", "next_head.pre_tokens"), 0)
    )
    is_last = col("next_head").isNull()
    tokens_before_next_chunk = count_tokens_before_splice(
        "tail"
    ) - count_tokens_before_splice("next_head")
    net_tokens = when(is_last, col("n_tokens")).otherwise(tokens_before_next_chunk)
    is_aligned = bool_and(is_last | col("splice").isNotNull())
    totals = chunk_pairs.groupBy("document").agg(
        F.sum(net_tokens).alias("n_tokens"), is_aligned.alias("aligned")
    )
    return totals.select("document.*", "n_tokens", "aligned")
