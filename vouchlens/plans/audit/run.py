"""The end-to-end audit pipeline: read a folder of CSV tables and write three CSV outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vouchlens.operators.frames import constant_frame
from vouchlens.plans.audit.dictionary import DICTIONARY_OUTPUT, write_data_dictionary
from vouchlens.plans.audit.priority import REPORT_QUOTA
from vouchlens.plans.audit.report import REPORT_OUTPUT, referral_report
from vouchlens.plans.quality.profiles import PROFILE_OUTPUT, profile_catalog
from vouchlens.sources.csv_files import read_csv
from vouchlens.sources.csv_folder import read_csv_folder, drop_undeclared_columns
from vouchlens.workspace import resolve_output_folder


def referral_audit_run(
    spark: SparkSession,
    input_folder: str,
    output: str | None = None,
    quota: int = REPORT_QUOTA,
    missing: Sequence[str] = (),
    profile_undeclared: bool = False,
    max_record_bytes: int | None = None,
) -> DataFrame:
    """Audit a folder of seven CSV tables and write the profile, the report and the dictionary.

    Returns each output's row and column counts as read back from storage. The profile is written
    first so that it is available for debugging if the report fails. Every output is fully
    overwritten, so an interrupted run can safely be retried.

    Each file is parsed once. ``missing`` lists additional null markers, and with
    ``profile_undeclared`` the profile also covers columns outside the declared schema. Record
    size is unlimited unless ``max_record_bytes`` is set, in which case longer records are rejected.
    """
    tables = read_csv_folder(
        spark, input_folder, missing, profile_undeclared, max_record_bytes
    )
    folder = resolve_output_folder(spark, output, "audit")
    # The report reads every table again, so they are worth materializing here.
    profile_catalog(spark, tables.opened_together(), folder)
    write_data_dictionary(
        referral_report(spark, drop_undeclared_columns(tables), folder, quota), folder
    )

    output_names = (PROFILE_OUTPUT, REPORT_OUTPUT, DICTIONARY_OUTPUT)
    output_dfs = {name: read_csv(spark, f"{folder}/{name}") for name in output_names}
    return constant_frame(
        spark,
        [(name, df.count(), len(df.columns)) for name, df in output_dfs.items()],
        {"output": "string", "num_rows": "bigint", "num_columns": "int"},
    )
