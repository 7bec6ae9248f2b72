"""Read text files as lines or CSV records, in parallel even within a single large file."""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from vouchlens.filesystem import find_paths, get_size_bytes
from vouchlens.functions.csv_text import (
    has_misplaced_closing_quote,
    ends_inside_quotes,
    split_records,
)
from vouchlens.operators.ordered import PreviousValue, RunningSum, with_running_measures
from vouchlens.operators.sizing import shuffle_partitions
from vouchlens.workspace import pin

# Sort key for a file's lines: the input split's offset, then the position within the split.
LINE_ORDER = ("split_start", "place")
# Spark stores a string in a single Java array, which limits its size.
MAX_VALUE_BYTES = 2**31 - 16

# Maximum line count and approximate byte size of a block of consecutive lines.
_BLOCK_LINES, _BLOCK_BYTES = 8192, 1 << 20
# Amount of text that each task sorts in memory.
_BYTES_PER_TASK = 16 << 20
# Placeholder for the preceding text when a block starts inside a quoted field.
_OPEN_QUOTE = '"\n'
_FRAGMENT_ORDER = (*LINE_ORDER, "piece")


def read_lines(
    spark: SparkSession, pattern: str, line_end: str | None = None
) -> DataFrame:
    """Read matching files as ``line_text`` rows, with file and :data:`LINE_ORDER` columns."""
    return spark.read.text(pattern, lineSep=line_end).selectExpr(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )


def is_first_in_task(row_id_expr: str = "monotonically_increasing_id()") -> Column:
    """Check whether a row is first in its task. The id's lower 33 bits are the row index."""
    return F.expr(f"{row_id_expr} % {1 << 33} = 0")


def read_lines_as_records(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each line as a CSV ``record``. Only valid if no line ends inside quotes."""
    return _as_records(read_lines(spark, pattern, line_end="\n"))


def read_records(
    spark: SparkSession, pattern: str, max_record_bytes: int | None = None
) -> DataFrame:
    """Read each CSV ``record`` as text, including very long and multiline records.

    Quoted fields may contain line breaks, so a line begins a record only if it starts outside
    quotes. The files are read once and shuffled once into blocks of consecutive lines. Each block
    is then split into records locally, and only records that span blocks are reassembled.

    Raises ``ValueError``, before any reassembly, if a quote is not closed properly or a record
    exceeds ``max_record_bytes``, excluding its final line terminator.
    """
    total_bytes = sum(
        get_size_bytes(spark, path) for path in find_paths(spark, pattern)
    )
    fragments = _pieces(
        pin(
            _blocks(read_lines(spark, pattern, line_end="\n"), total_bytes),
            compact=True,
        )
    )
    max_bytes = MAX_VALUE_BYTES if max_record_bytes is None else max_record_bytes
    is_complete = F.expr("NOT (continues OR stays_open OR closes_badly)") & (
        F.col("bytes") <= max_bytes
    )
    record_key = (
        "file_path",
        "begun_in",
        F.expr("if(continues OR stays_open, NULL, piece)"),
    )
    fragment_groups = pin(fragments.filter(~is_complete), compact=True).groupBy(
        *record_key
    )

    record_stats = fragment_groups.agg(
        F.min(F.struct(*_FRAGMENT_ORDER)).alias("start"),
        F.expr("every(stays_open) OR any(closes_badly) AS is_unclosed"),
        F.expr("sum(bytes + 1) - 1 - count_if(has_return AND NOT stays_open) AS bytes"),
    )
    invalid_records = record_stats.filter(
        F.col("is_unclosed") | (F.col("bytes") > max_bytes)
    )
    if first_invalid := invalid_records.orderBy("file_path", "start").first():
        raise ValueError(
            _format_oversized_record_error(first_invalid, fragments, max_bytes)
        )

    reassembled = fragment_groups.agg(_concat_lines(*LINE_ORDER).alias("line_text"))
    complete = fragments.filter(is_complete)
    return _as_records(
        complete.select("line_text").unionByName(reassembled.select("line_text"))
    )


def _concat_lines(*order: str) -> Column:
    sorted_lines = F.sort_array(F.collect_list(F.struct(*order, "line_text")))
    return F.array_join(sorted_lines["line_text"], "\n")


def _blocks(lines: DataFrame, size: int) -> DataFrame:
    """Concatenate consecutive lines into ``text`` blocks, keyed by the first line's ``place``.

    An oversized line gets its own block. ``from_outside`` and ``from_inside`` indicate whether the
    block ends inside quotes when it starts outside or inside quotes, respectively.
    """
    num_partitions = max(shuffle_partitions(lines), size // _BYTES_PER_TASK)
    partition_cols = ("stretch", "file_path", "split_start")
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    line_bytes = F.octet_length("line_text")
    blocks = (
        lines.withColumn("stretch", F.expr(f"place DIV {_BLOCK_LINES}"))
        .repartition(num_partitions, "stretch")
        .withColumn(
            "block", F.floor(F.sum(line_bytes).over(running_window) / _BLOCK_BYTES)
        )
        .groupBy(*partition_cols, "block", line_bytes >= _BLOCK_BYTES)
        .agg(F.min("place").alias("place"), _concat_lines("place").alias("text"))
    )
    prefixed_text = F.concat(F.lit(_OPEN_QUOTE), "text")
    return blocks.select(
        "file_path",
        *LINE_ORDER,
        "text",
        ends_inside_quotes("text").alias("from_outside"),
        ends_inside_quotes(prefixed_text).alias("from_inside"),
        F.size(split_records(prefixed_text)).alias("pieces_from_inside"),
    )


def _find_blocks_starting_in_quotes(blocks: DataFrame) -> DataFrame:
    """Return the ``place`` of each block that starts inside quotes.

    ``follows_up`` identifies the block where the continued record begins.

    Each block preserves, toggles or overwrites the quote state. The state can therefore be derived
    from two running measures: the last block that overwrote it and the number of toggles since.
    """
    state_offset = F.expr(
        "if(from_outside = from_inside, int(from_outside) - flips, NULL)"
    )
    starts_outside = F.expr("(coalesce(last_set, 0) + flips - flip) % 2 = 0")
    begins_record = starts_outside | (F.col("pieces_from_inside") > 1)
    block_states = with_running_measures(
        blocks.drop("text").withColumn(
            "flip", F.expr("int(from_outside AND NOT from_inside)")
        ),
        ["file_path"],
        LINE_ORDER,
        {"flips": RunningSum("flip")},
        {"last_set": PreviousValue(state_offset)},
        {"follows_up": PreviousValue(F.when(begins_record, F.col("place")))},
    )
    return block_states.filter(~starts_outside).select("place", "follows_up")


def _pieces(blocks: DataFrame) -> DataFrame:
    """Split blocks into record fragments. ``begun_in`` identifies each record's first block."""
    starts_inside = F.isnotnull("follows_up")
    text = F.when(starts_inside, F.concat(F.lit(_OPEN_QUOTE), "text")).otherwise(
        F.col("text")
    )
    ends_inside = F.when(starts_inside, F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    # The lookup has only two numbers per block, so broadcast it to avoid shuffling the text.
    fragments = (
        blocks.join(
            F.broadcast(pin(_find_blocks_starting_in_quotes(blocks))), "place", "left"
        )
        .withColumn("pieces", split_records(text))
        .withColumn("open_piece", F.when(ends_inside, F.size("pieces") - 1))
        .select("*", F.posexplode_outer("pieces").alias("piece", "reopened"))
        .withColumn("continues", starts_inside & (F.col("piece") == 0))
    )
    fragment_text = F.expr(
        f"if(continues, substr(reopened, {len(_OPEN_QUOTE) + 1}), reopened)"
    )
    return fragments.select(
        "file_path",
        *_FRAGMENT_ORDER,
        "continues",
        F.expr("if(continues, follows_up, place) AS begun_in"),
        F.expr("piece <=> open_piece AS stays_open"),
        has_misplaced_closing_quote("reopened").alias("closes_badly"),
        F.octet_length(fragment_text).alias("bytes"),
        fragment_text.endswith("\r").alias("has_return"),
        fragment_text.alias("line_text"),
    )


def _format_oversized_record_error(
    record: Row, pieces: DataFrame, max_bytes: int
) -> str:
    start = F.struct(
        *(F.lit(record.start[name]).alias(name) for name in _FRAGMENT_ORDER)
    )
    file_fragments = pieces.filter(F.col("file_path") == record.file_path)
    preceding = file_fragments.filter(F.struct(*_FRAGMENT_ORDER) < start)
    lines_before = preceding.agg(
        F.sum(F.regexp_count("line_text", F.lit("\n")) + 1)
    ).first()[0]
    location = f"line {(lines_before or 0) + 1} of {record.file_path}"
    if record.is_unclosed:
        return f"A quote in {location} does not close."
    limit_label = (
        "Spark can hold" if max_bytes == MAX_VALUE_BYTES else "max_record_bytes allows"
    )
    return f"The record in {location} has {record.bytes} bytes, and {limit_label} {max_bytes}."


def _as_records(lines: DataFrame) -> DataFrame:
    record_expr = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    return lines.withColumn("record", F.expr(record_expr))
