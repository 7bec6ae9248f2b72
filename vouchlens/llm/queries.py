"""Queries that run each operator on a full table in a folder and summarize the results per row.

Texts and id lists are replaced by digests, so two runs or two systems can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.llm.corpus import text_or_empty
from vouchlens.llm.expressions import split_words
from vouchlens.llm.line_dedup import drop_repeated_lines
from vouchlens.llm.near_duplicates import group_near_duplicates
from vouchlens.llm.neighbours import nearest_neighbours
from vouchlens.llm.packing import pack_documents
from vouchlens.llm.quality import extract_domain, evaluate_quality
from vouchlens.llm.secret_scan import PATTERN_KINDS, find_secrets
from vouchlens.llm.sentence_pieces import encode_pieces
from vouchlens.llm.sharding import assign_shards, compute_shard_id
from vouchlens.llm.substring_dedup import drop_repeated_passages
from vouchlens.llm.toxicity import fit_toxicity, score_toxicity

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
QUERY_STRIDE = 50
TOXICITY_THRESHOLD = 0.3
BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    embeddings_df = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot among 40 shards, and its shard after adding one more."""
    metadata_df = read_table(spark, folder).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    resharded_id = compute_shard_id(F.col("doc_id"), SHARDS + 1)
    return assign_shards(metadata_df, SHARDS).withColumn("grown_shard", resharded_id)


def piece_encodings(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_file = tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir)
    encoded_df = encode_pieces(read_table(spark, folder), model_file, verify=True)
    return encoded_df.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_pieces", "round_trips"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    grouped_df = group_near_duplicates(read_table(spark, folder))
    return grouped_df.select(
        "doc_id", "n_shingles", "component_id", "is_representative"
    )


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Drop 50-word passages seen in earlier documents; return word counts and an output digest."""
    deduplicated_df = drop_repeated_passages(read_table(spark, folder))
    return deduplicated_df.select(
        "doc_id", "n_removed", split_words(text_or_empty()).alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        _sha256(F.concat_ws(" ", "kept")).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document and host checks."""
    docs_df = read_table(spark, folder)
    return evaluate_quality(
        docs_df, extract_domain(F.col("source")), keep_text=False
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def line_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and an output digest."""
    return drop_repeated_lines(read_table(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", _sha256(text_or_empty()).alias("kept_sha256")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_secrets(read_table(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        _sha256(format_spans(filter_by_kind(*PATTERN_KINDS))).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one of four folds held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs_df = read_table(spark, folder)
    labels_df = read_table(spark, folder, "labels")
    return score_toxicity(
        docs_df, fit_toxicity(docs_df, labels_df.filter(fold != 2))
    ).select(
        "doc_id",
        fold.eqNullSafe(2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each chunk."""
    chunks_df = pack_documents(
        read_table(spark, folder), tokenizer_file(BYTE_BPE_FILE, tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
