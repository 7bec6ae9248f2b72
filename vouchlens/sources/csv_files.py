"""Read and write CSV with headers, preserving commas, quotes, newlines and surrounding whitespace.

A CSV table is a single file or a folder of part files with identical headers. The same parsing
rules apply regardless of size:

* A record ends at an LF or CRLF outside quotes.
* Lines that are empty, contain only spaces and tabs, or repeat the header are skipped.
* An unquoted empty field is null and ``""`` is an empty string. Short records are null-padded.
* A quote opens a quoted field only at the start of the field. An unterminated quote is an error.
* Record length is limited only by Spark's maximum value size of 2 GiB.
"""

import csv
import io
from collections.abc import Callable, Collection, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vouchlens.filesystem import (
    check_safe_to_overwrite,
    count_files,
    iter_data_files,
    escape_glob,
    exists,
    read_matching_prefix,
    get_size_bytes,
)
from vouchlens.functions.csv_text import (
    BYTE_ORDER_MARK,
    FIRST_RECORD,
    to_csv_record,
    ends_inside_quotes,
    is_blank,
    split_raw_fields,
    unquoted,
)
from vouchlens.schemas import quoted, text_literal
from vouchlens.sources.text_files import (
    MAX_VALUE_BYTES,
    is_first_in_task,
    read_lines_as_records,
    read_records,
)
from vouchlens.workspace import RollingCheckpoint, get_observed_metrics, temporary_pins

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_MAX_HEADER_CHARS = 1 << 22

ColumnConverter = Callable[[list[str]], Sequence[Column]]
"""Maps the names of a file's string columns to the output column expressions."""


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the CSV table at ``path`` with ``rows``, writing part files in parallel."""
    check_safe_to_overwrite(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").partitionBy(*partition_by)
    writer.options(**_CSV_OPTIONS, partitionOverwriteMode="static").csv(path)


def write_csv_with_null_marker(
    rows: DataFrame, path: str, null_marker: str, compression: str | None = None
) -> None:
    """Like :func:`write_csv`, but write nulls as an unquoted marker and quote strings equal to it.

    Spark's built-in CSV writer cannot be configured to quote one and not the other.
    """
    check_safe_to_overwrite(rows.sparkSession, path)
    header = F.when(is_first_in_task(), _format_header(rows.columns))
    record = to_csv_record(rows.dtypes, null_marker)
    # Each task writes one part file. The coalesce merges no partitions; it stops Catalyst from
    # assigning row IDs to a local relation before its rows are distributed across tasks.
    lines = rows.coalesce(1 << 30).select(F.concat_ws("\n", header, record))
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path, compression)
    if not _find_first_nonempty_part(rows.sparkSession, path):
        write_csv(rows.limit(0), path)


def write_summary_csv(summary: DataFrame, path: str, sort_column: str) -> DataFrame:
    """Write a materialized summary, such as a profile, as a single sorted CSV file.

    Intended for summaries whose size depends on the schema rather than the data volume.
    ``sort_column`` is dropped from both the file and the returned DataFrame.
    """
    write_csv(
        summary.coalesce(1).sortWithinPartitions(sort_column).drop(sort_column), path
    )
    return summary.drop(sort_column)


def _text_columns(names: list[str]) -> list[Column]:
    return [F.col(quoted(name)) for name in names]


def read_csv(
    spark: SparkSession,
    path: str,
    null_marker: str = "",
    missing: Collection[str] = (),
    max_record_bytes: int | None = None,
) -> DataFrame:
    """Parse and checkpoint the :class:`CsvTable` at ``path``, reading all columns as strings."""
    return CsvTable(spark, path, null_marker, missing, max_record_bytes).stored()


class CsvTable:
    """Reader for the CSV table at ``path``. Raises ``FileNotFoundError`` if it does not exist.

    A field is null if it is the unquoted ``null_marker`` or any value in ``missing``, quoted or
    not. ``max_record_bytes`` is an optional limit that protects task memory, since two stray quotes
    far apart turn everything between them into one valid record. Reading raises ``ValueError`` if a
    record exceeds the limit, a quote is unterminated, or a part file has a different header.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        null_marker: str = "",
        missing: Collection[str] = (),
        max_record_bytes: int | None = None,
        convert: ColumnConverter = _text_columns,
    ) -> None:
        if not exists(spark, path):
            raise FileNotFoundError(f"There is no CSV file at {path}.")
        self._spark = spark
        self._path = path
        self._pattern = escape_glob(path)
        self._parts = count_files(spark, path)
        self._null_marker = null_marker
        self._missing = tuple(missing)
        self._max_record_bytes = max_record_bytes
        self._convert = convert
        first_part = _find_first_nonempty_part(spark, path)
        self._header = _read_header(spark, first_part) if first_part else ""
        self._names = _parse_column_names(self._header) if first_part else []
        self._is_line_by_line = True

    @property
    def size(self) -> int:
        """Total size of all part files, in bytes."""
        return get_size_bytes(self._spark, self._path)

    def stored(self) -> DataFrame:
        """Eagerly parse the table and checkpoint it for reuse."""
        checkpoint = RollingCheckpoint(compact=True)
        if self._is_line_by_line:
            df, validate = self.tentative()
            checkpointed = checkpoint.pin(df) if self._names else df
            if validate():
                return checkpointed
        self._check_headers()
        with temporary_pins():
            records = read_records(self._spark, self._pattern, self._max_record_bytes)
            return checkpoint.pin(self._rows(self._split(records)))

    def tentative(self) -> tuple[DataFrame, Callable[[], bool]]:
        """Return a lazily parsed DataFrame for a single action, and a validation callback.

        Parsing optimistically assumes one record per line, and collects metrics during the action
        to verify that assumption and the headers. If the callback returns False, recompute the
        results from :meth:`stored`. The callback blocks until the action completes, so do not call
        it without running one.
        """
        if not self._names:
            return self._spark.range(0).select(*self._convert([])), lambda: True
        limit = (
            MAX_VALUE_BYTES
            if self._max_record_bytes is None
            else self._max_record_bytes
        )
        observation = Observation()
        checks = [_count_suspect_lines(limit)]
        if self._parts > 1:
            is_part_header = F.expr("is_header AND split_start = 0") & is_first_in_task(
                "place"
            )
            parts_with_header = F.collect_set(
                F.when(is_part_header, F.xxhash64("file_path"))
            )
            checks.append(F.size(parts_with_header).alias("headed_parts"))

        def validate() -> bool:
            metrics = get_observed_metrics(observation)
            if not metrics:
                return False
            self._is_line_by_line = not metrics["doubtful_lines"]
            # The observation misses the header of any part file that is not first in its task.
            if self._is_line_by_line and metrics.get("headed_parts", 1) < self._parts:
                self._check_headers()
            return self._is_line_by_line

        lines = self._split(read_lines_as_records(self._spark, self._pattern))
        return self._rows(lines.observe(observation, *checks)), validate

    def _split(self, records: DataFrame) -> DataFrame:
        return records.withColumns(
            {
                "fields": _fields(self._null_marker),
                "is_header": _is_header(self._header),
                "is_blank": F.expr(is_blank("record")),
                "has_quote": F.expr("""contains(record, '"')"""),
            }
        )

    def _rows(self, tokenized: DataFrame) -> DataFrame:
        def build_field_expr(index: int, name: str) -> str:
            field = f"get(fields, {index})"
            has_value = (
                f"(has_quote OR {field} NOT IN ('', {text_literal(self._null_marker)}))"
            )
            if self._missing:
                has_value += f" AND {field} NOT IN ({', '.join(map(text_literal, self._missing))})"
            return f"if({has_value}, {field}, NULL) AS {quoted(name)}"

        field_exprs = (
            build_field_expr(index, name) for index, name in enumerate(self._names)
        )
        records = tokenized.filter("NOT is_header AND NOT is_blank")
        return records.selectExpr(*field_exprs).select(*self._convert(self._names))

    def _check_headers(self) -> None:
        if self._parts == 1:
            return
        lines = read_lines_as_records(self._spark, self._pattern)
        by_file = lines.filter(f"split_start = 0 AND NOT {is_blank('record')}").groupBy(
            "file_path"
        )
        matches_header = _is_header(self._header.partition("\n")[0].removesuffix("\r"))
        header_checks = by_file.agg(F.min_by(matches_header, "place").alias("is_right"))
        if mismatch := header_checks.filter("NOT is_right").first():
            raise ValueError(f"This part has another header: {mismatch.file_path}")


def _find_first_nonempty_part(spark: SparkSession, path: str) -> str | None:
    """Find the first non-empty part file by content, as empty compressed files have nonzero size."""
    parts = iter_data_files(spark, path)
    return next(
        (part for part in parts if read_matching_prefix(spark, part, "(?s).", 2)), None
    )


def _read_header(spark: SparkSession, file: str) -> str:
    header = read_matching_prefix(spark, file, FIRST_RECORD, 2 * _MAX_HEADER_CHARS)
    if len(header) >= _MAX_HEADER_CHARS:
        raise ValueError(
            f"{file} starts with millions of characters, which are no column names."
        )
    return header.removeprefix(BYTE_ORDER_MARK).removesuffix("\r")


def _is_header(header: str) -> Column:
    return F.expr(
        f"record IN ({text_literal(header)}, {text_literal(BYTE_ORDER_MARK + header)})"
    )


@cache
def _count_suspect_lines(max_record_bytes: int) -> Column:
    too_long = F.octet_length("record") > max_record_bytes
    return F.count_if(ends_inside_quotes("record") | too_long).alias("doubtful_lines")


@cache
def _fields(null_marker: str) -> Column:
    """Split a record into fields.

    In records with quotes, empty fields and unquoted null markers become null before unquoting.
    """

    def parse_field(field: Column) -> Column:
        return F.when(~field.isin("", null_marker), unquoted(field))

    values = F.transform(split_raw_fields("record"), parse_field)
    return F.when(F.col("record").contains('"'), values).otherwise(
        F.split("record", ",")
    )


def _format_header(names: Sequence[str]) -> str:
    line = io.StringIO()
    csv.writer(line).writerow(names)
    return line.getvalue().removesuffix("\r\n")


def _parse_column_names(header: str) -> list[str]:
    """Parse a header's column names, using placeholders for blank, duplicate or reserved names."""
    if "\r" in header.replace("\r\n", ""):
        raise ValueError("The lines of a CSV file must end with a line feed.")
    names = next(csv.reader([header]))
    if not names:
        raise ValueError("A CSV file must start with its header.")
    used_names = ["", "_origin", *(name.lower() for name in names)]
    return [
        name if used_names.index(name.lower()) == index + 2 else f"_unnamed_{index}"
        for index, name in enumerate(names)
    ]
