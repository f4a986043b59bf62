"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the
`labels` and `benchmark` tables. All stages except the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from ledgerlens.llm.corpus import read_corpus_table, flatten_doc_struct
from ledgerlens.llm.decontamination import Decontaminator
from ledgerlens.llm.line_templates import LineDeduplicator
from ledgerlens.llm.near_duplicates import ChosenPathJoin
from ledgerlens.llm.packing import assemble_sequences, pack_documents
from ledgerlens.llm.quality import (
    QualityModel,
    filter_by_quality_score,
    compute_document_statistics,
)
from ledgerlens.llm.queries import QUALITY_THRESHOLD, TOKENIZER_FILENAME
from ledgerlens.llm.tokenizer import resolve_tokenizer_path
from ledgerlens.llm.words import WORD_PATTERN
from ledgerlens.session import build_session
from ledgerlens.workspace import stage_as_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null text is scored as an empty string. If no documents are labelled, all rows are kept.
    """
    model = QualityModel.fit(
        compute_document_statistics(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return filter_by_quality_score(docs, model, QUALITY_THRESHOLD)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, update `n_chars`, and drop documents that have no words left as a result.

    Each line template is kept in its first document, so a large cluster of near-duplicates is not removed entirely.
    Rows with no lines removed are returned unchanged, even if their text is null or empty.
    """
    nested_df = docs.select("doc_id", "text", struct("*").alias("doc"))
    cleaned_df = LineDeduplicator().drop_recurring(nested_df, keep_first=True)
    is_unchanged = col("removed_lines") == 0
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = when(is_unchanged, col("doc.n_chars")).otherwise(
            length("text")
        )
    return flatten_doc_struct(
        cleaned_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN)),
        **updated_columns
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% similarity on 5-word shingles), plus all rows with no words."""
    return ChosenPathJoin().drop_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return Decontaminator().drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER_FILENAME))


STAGES = [
    ("quality_filter", filter_by_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "source",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new folder for the Parquet table of sequences"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    args = parser.parse_args()
    assemble_sequences(
        run_pipeline(build_session(args.cores), args.source)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
