"""Load folders of raw CSV files into the ``export_lines`` table."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vouchlens.filesystem import escape_glob
from vouchlens.operators.ordered import number_rows
from vouchlens.schemas import TABLE_SCHEMAS
from vouchlens.sources.tables import Tables, tables_from_dataframes
from vouchlens.sources.text_files import LINE_ORDER, read_lines
from vouchlens.workspace import pin


def read_drop_folders(spark: SparkSession, root: str) -> Tables:
    """Read ``<root>/<drop_id>/*.csv`` as one row per line, where ``drop_id`` is numeric.

    Lines are not parsed here, so a malformed file cannot fail the read.
    """
    lines = read_lines(spark, f"{escape_glob(root)}/[0-9]*/*.csv")
    drop_id = F.element_at(F.split("file_path", "/"), -2).try_cast("bigint")
    drop_lines = (
        lines.withColumn("drop_id", drop_id)
        .filter("drop_id IS NOT NULL")
        .drop("file_path")
    )
    numbered = number_rows(drop_lines, LINE_ORDER, "line_no", ["drop_id", "file_name"])
    return tables_from_dataframes(
        spark, {"export_lines": pin(numbered.select(*TABLE_SCHEMAS["export_lines"]))}
    )
