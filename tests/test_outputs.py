"""Test that writers overwrite their previous output but never unrelated files."""

import pytest

from tests.support import make_df, make_tables
from vouchlens.plans.history.publish import publish_months
from vouchlens.plans.learning.classifier import train_and_score
from vouchlens.sources.csv_files import write_csv, write_csv_with_null_marker
from vouchlens.sources.parquet import replace_table
from vouchlens.sources.versioned import VersionedTable

WRITERS = {
    "csv": write_csv,
    "marked csv": lambda df, path: write_csv_with_null_marker(df, path, "null"),
    "parquet": replace_table,
}


@pytest.mark.parametrize("writer", WRITERS)
@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_unrelated_files_are_never_overwritten(spark, tmp_path, writer, target):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("mine")
    with pytest.raises(FileExistsError):
        WRITERS[writer](spark.range(3), str(tmp_path / target))
    assert unrelated_file.read_text() == "mine"


@pytest.mark.parametrize("writer", WRITERS)
def test_overwrites_partitioned_output_of_interrupted_job(spark, tmp_path, writer):
    output_dir = tmp_path / "out [1]"
    write_csv(spark.range(3).selectExpr("id", "id AS club"), str(output_dir), ["club"])
    (output_dir / "_temporary").mkdir()
    WRITERS[writer](spark.range(3), str(output_dir))
    assert list(output_dir.glob("part-*")) and not list(output_dir.glob("club=*"))


def assert_overwrite_rejected(write_fn, unrelated_file):
    unrelated_file.parent.mkdir(parents=True, exist_ok=True)
    unrelated_file.write_text("mine")
    with pytest.raises(FileExistsError):
        write_fn()
    assert unrelated_file.read_text() == "mine"


@pytest.mark.parametrize(
    "place", ["_notes.txt", "club=1/notes.txt", "club=1/day=2/notes.txt"]
)
def test_detects_unrelated_files_with_underscore_prefix_or_in_partitions(
    spark, tmp_path, place
):
    assert_overwrite_rejected(
        lambda: replace_table(spark.range(3), str(tmp_path)), tmp_path / place
    )


def test_month_partition_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    unrelated_file = tmp_path / "referral_month=2025-06" / "notes.txt"
    assert_overwrite_rejected(
        lambda: publish_months(make_tables(spark), str(tmp_path), ["2025-06"]),
        unrelated_file,
    )


def test_uncommitted_version_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), {"id": "bigint"})
    assert_overwrite_rejected(
        lambda: table.append(spark.range(3)), tmp_path / "change-0" / "notes.txt"
    )


def test_training_overwrites_saved_model_but_not_unrelated_files(spark, tmp_path):
    schema = {
        "referral_id": "string",
        "label": "boolean",
        "split": "string",
        "club": "string",
    }
    training_df = make_df(
        spark, [("r1", True, "train", "a"), ("r2", False, "train", "b")], **schema
    )

    def train():
        return train_and_score(training_df, "risk", str(tmp_path), effect_size=1.0)

    train()
    assert train().count() == 2
    assert_overwrite_rejected(train, tmp_path / "model" / "notes.txt")
