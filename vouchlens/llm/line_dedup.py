"""Line-level deduplication across documents. No Python code runs on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.llm.corpus import Corpus, settle, text_or_empty, with_struct_fields
from vouchlens.llm.expressions import WHITESPACE, ascii_lower, indices, let
from vouchlens.operators.joins import lookup_join

# Use two 64-bit hashes, because a single hash would collide in a corpus of a trillion lines.
_HASH_COLUMNS = ("hash_high", "hash_low")


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines from ``text`` that appear in at least ``min_documents`` documents.

    Lines are split on line feeds and compared ignoring surrounding whitespace and ASCII case.
    Lines shorter than ``min_length`` code points are always kept. With ``keep_first``, the document
    with the smallest id that contains a line keeps every occurrence of it. Texts and lines are
    never truncated for comparison.

    Adds ``n_lines`` (before removal; a null or empty text has one line), ``n_dropped``, and
    ``dropped_lines`` (zero-based positions). Only hashes and positions are shuffled for counting.
    """
    corpus = Corpus.of(docs)
    lines = settle(_hash_lines(corpus.texts(), min_length))
    duplicates = (
        lines.groupBy(*_HASH_COLUMNS)
        .agg(
            F.count_distinct("rank").alias("documents"),
            F.min("rank").alias("first_rank"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    dropped = lookup_join(
        lines, duplicates, _HASH_COLUMNS, spread_by=["key"], how="inner"
    )
    if keep_first:
        dropped = dropped.filter("rank != first_rank")
    positions = F.sort_array(F.collect_list("position")).alias("dropped_lines")
    annotated = corpus.attach(settle(dropped.groupBy("key").agg(positions)))
    return with_struct_fields(
        annotated, let(F.split(text_or_empty(), "\n"), _reassemble_text)
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    lines = F.posexplode(F.split("text", "\n")).alias("position", "line")
    hashes = (
        F.xxhash64(F.lit(seed), "line").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    )
    return (
        texts.select("key", "rank", lines)
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .select("key", "rank", "position", *hashes)
    )


def _reassemble_text(lines: Column) -> Column:
    dropped = F.coalesce("dropped_lines", F.array())
    kept_lines = F.transform(
        F.array_except(indices(F.size(lines)), dropped), lambda i: lines[i]
    )
    text = F.when(F.size(dropped) > 0, F.array_join(kept_lines, "\n")).otherwise(
        F.col("text")
    )
    return F.struct(
        text.alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(dropped).cast("long").alias("n_dropped"),
        dropped.alias("dropped_lines"),
    )
