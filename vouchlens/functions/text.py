"""Column expressions for normalizing names, labels and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchlens.functions.basic import ColumnOrName
from vouchlens.schemas import quoted

# All code points with the Unicode White_Space property. Spark's default trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold(text: ColumnOrName) -> Column:
    """Trim and lowercase a label for comparison."""
    return F.lower(strip(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null so that they are excluded from matches and counts."""
    return F.nullif(text, F.lit(""))


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a person's name for comparison, returning null if it is blank."""
    return empty_to_null(fold(name))


def normalize_phone(phone: ColumnOrName) -> Column:
    """Lowercase a phone value for comparison, returning null if it is empty."""
    return empty_to_null(F.lower(phone))


def title_case(column: str) -> Column:
    """Capitalize each run of letters in the named column. Null becomes an empty string.

    Unlike ``initcap``, a new word starts after any non-letter: ``d'ovel-2x`` gives ``D'Ovel-2X``.
    """
    text = quoted(column)
    # ASCII fast path: initcap is exact once every word follows a space. § marks inserted spaces.
    spaced = f"regexp_replace({text}, '[^A-Za-z ](?=[A-Za-z])', '$0§ ')"
    ascii_sql = f"replace(initcap({spaced}), '§ ', '')"
    tokens = rf"regexp_extract_all({text}, r'\pL+|\PL+', 0)"
    capitalized = (
        r"if(run RLIKE r'^\pL', upper(left(run, 1)) || lower(substr(run, 2)), run)"
    )
    unicode_sql = f"concat_ws('', transform({tokens}, run -> {capitalized}))"
    return F.expr(
        f"if(octet_length({text}) = length({text}), {ascii_sql}, {unicode_sql})"
    )
