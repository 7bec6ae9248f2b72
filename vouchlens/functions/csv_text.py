"""Column expressions for parsing and serializing individual CSV records.

Spark's ``from_csv`` requires one schema for all rows, silently repairs stray quotes, and does not
track which fields were quoted. That makes it unsuitable for handling per-file headers, quarantining
malformed lines, or distinguishing a null marker from the same text in quotes.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchlens.functions.basic import ColumnOrName, as_column
from vouchlens.schemas import quoted, text_literal

BYTE_ORDER_MARK = "\ufeff"
# Strings that other systems use to represent null.
NULL_MARKERS = ("", "null", "NULL", "NA", "N/A", "NaN")

_UNQUOTED_TYPES = ("boolean", "int", "bigint", "double", "date", "timestamp_ntz")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"|[^,"]*+)'
_LENIENT_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}")?+[^,]*+'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_IN_FILE = rf'(?:{_OPEN_QUOTED_FIELD}")?+[^,\n]*+'
FIRST_RECORD = rf"{BYTE_ORDER_MARK}?+{_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+"
_UNTERMINATED_RECORD = (
    rf'\A(?:(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,\n]*+[,\n])*+{_OPEN_QUOTED_FIELD}\z'
)
_PARTIAL_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"?+)?+[^,\n]*+'
_SINGLE_LINE_QUOTED_FIELD = r'"(?:[^"\n]++|"")*+"'
_TOLERATED_FIELD = (
    rf'(?:(?:{_SINGLE_LINE_QUOTED_FIELD}|(?!"))[^,]*+|{_OPEN_QUOTED_FIELD}")'
)
_MISPLACED_CLOSING_QUOTE = rf'\A(?:{_TOLERATED_FIELD},)*+(?!{_SINGLE_LINE_QUOTED_FIELD}){_OPEN_QUOTED_FIELD}"(?!\r?\z)'


def drop_byte_order_mark(line: ColumnOrName) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add to a file."""
    return F.regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")


def ends_inside_quotes(lines: ColumnOrName) -> Column:
    """Return whether the text ends in an unclosed quoted field. Stray quotes are ignored."""
    text = as_column(lines)
    return text.contains('"') & text.rlike(_UNTERMINATED_RECORD)


def split_records(lines: ColumnOrName) -> Column:
    """Split text into records on line feeds outside quotes. The last record may be incomplete."""
    record_pattern = rf"\n({_PARTIAL_FIELD}(?:,{_PARTIAL_FIELD})*+)"
    return F.regexp_extract_all(F.concat(F.lit("\n"), lines), F.lit(record_pattern))


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields, or return null if it is malformed.

    Each field must either contain no comma or quote, or be fully quoted with inner quotes doubled.
    """
    text = as_column(line)
    return F.when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(_LINE), F.transform(split_raw_fields(text), unquoted)
    )


def has_misplaced_closing_quote(record: ColumnOrName) -> Column:
    """Return whether a multiline quoted field has its closing quote before the end of the field."""
    text = as_column(record)
    return text.contains("\n") & text.rlike(_MISPLACED_CLOSING_QUOTE)


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, preserving quotes. Only a leading quote opens a quoted field."""
    text = as_column(record)
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(f",({_LENIENT_FIELD})")
    )
    return F.when(text.contains('"'), fields).otherwise(F.split(text, ","))


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes if the field is quoted."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def is_blank(expr: str) -> str:
    """Build a SQL predicate for strings of only spaces and tabs. Most values skip the trim."""
    return rf"({expr} < '!' AND btrim({expr}, ' \t') = '')"


def to_csv_record(columns: Sequence[tuple[str, str]], null_marker: str) -> Column:
    """Serialize ``(name, type)`` columns to CSV, quoting as needed. Nulls become ``null_marker``."""

    def needs_quoting(expr: str) -> str:
        char_checks = (f"contains({expr}, {text_literal(char)})" for char in ',"\r\n')
        return " OR ".join([is_blank(expr), f"{expr} = {marker}", *char_checks])

    marker = text_literal(null_marker)
    exprs = [f"string({quoted(name)})" for name, _ in columns]
    unquoted_sql = (
        f"concat_ws(',', {', '.join(f'coalesce({expr}, {marker})' for expr in exprs)})"
    )
    quoted_field = """concat('"', replace(_field, '"', '""'), '"')"""
    quote_lambda = f"_field -> if({needs_quoting('_field')}, {quoted_field}, _field)"
    quoted_sql = f"array_join(transform(array({', '.join(exprs)}), {quote_lambda}), ',', {marker})"
    # Fast path: most records need no quoting and are serialized entirely by generated code.
    text_exprs = (
        expr for expr, (_, dtype) in zip(exprs, columns) if dtype not in _UNQUOTED_TYPES
    )
    return F.expr(
        f"if({' OR '.join(['false', *map(needs_quoting, text_exprs)])}, {quoted_sql}, {unquoted_sql})"
    )
