"""Queries that run the corpus operators with production settings on the tables in a source folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from ledgerlens.llm.corpus import in_fold, read_corpus_table, text_or_empty
from ledgerlens.llm.decontamination import Decontaminator
from ledgerlens.llm.language_model import ClassBigramModel
from ledgerlens.llm.line_templates import LineDeduplicator
from ledgerlens.llm.linking import JaccardSimilarity
from ledgerlens.llm.near_duplicates import ChosenPathJoin
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import QualityModel, compute_document_statistics
from ledgerlens.llm.repeated_passages import PassageDeduplicator
from ledgerlens.llm.sharding import shard_documents, record_size_bytes
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.tokenizer import resolve_tokenizer_path
from ledgerlens.llm.vector_search import GraphIndex
from ledgerlens.workspace import stage_as_parquet

TOKENIZER_FILENAME = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document piece's position in 2,048-token training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        _read_documents(spark, source),
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_folder),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def document_token_counts(
    spark: SparkSession,
    source: str,
    tokenizer_folder: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    counts = count_tokens(
        _read_documents(spark, source),
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_folder),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model fitted without the 20% holdout labels."""
    held_out = in_fold(0, 5)
    doc_stats = stage_as_parquet(
        compute_document_statistics(_read_documents(spark, source))
    )
    model = QualityModel.fit(
        doc_stats, read_corpus_table(spark, source, "labels").filter(~held_out)
    )
    scored = doc_stats.select(
        "doc_id", held_out.alias("held_out"), model.score("statistics").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def balanced_shards(
    spark: SparkSession, source: str, num_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    return shard_documents(
        _read_documents(spark, source).select("doc_id", "text"), num_shards
    ).select(
        "doc_id",
        record_size_bytes().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names and units."""
    docs = _read_documents(spark, source).select("doc_id", "text")
    return (
        Decontaminator()
        .flag(docs, read_corpus_table(spark, source, "benchmark"))
        .drop("text")
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return five approximate nearest neighbours, excluding itself, for each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log probability under a class bigram model fitted without the 20% holdout set."""
    docs = _read_documents(spark, source)
    held_out = in_fold(1, 5)
    model = ClassBigramModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def texts_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the lines whose template occurs in ten or more distinct texts."""
    return LineDeduplicator().drop_recurring(
        _read_documents(spark, source).select("doc_id", "text")
    )


def texts_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of a passage in an earlier document."""
    return PassageDeduplicator().remove_repeats(
        _read_documents(spark, source).select("doc_id", "text")
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.8 on 4-word shingles."""
    return ChosenPathJoin(JaccardSimilarity(width=4, percent=80)).cluster(
        _read_documents(spark, source)
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_corpus_table(spark, source, "documents")
