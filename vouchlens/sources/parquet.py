"""Plain Parquet outputs."""

from pyspark.sql import DataFrame

from vouchlens.filesystem import check_safe_to_overwrite, escape_glob
from vouchlens.workspace import COMPACT_CODEC


def replace_table(rows: DataFrame, path: str, compact: bool = False) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back.

    ``compact`` enables stronger compression, which is worthwhile for large, text-heavy tables.
    """
    check_safe_to_overwrite(rows.sparkSession, path)
    rows.write.parquet(
        path, mode="overwrite", compression=COMPACT_CODEC if compact else None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
