"""Row numbers, running totals and lag/lead values within groups of any size.

A standard window processes each group in one task, so it is used here only for non-skewed groups.
Hot groups are range-partitioned into ordered slices, each with its own window. The carry-over
between slices comes from a summary with one row per hot group and slice; both counts are bounded
by the number of shuffle partitions, so the summary is safe to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vouchlens.functions.basic import ColumnOrName, as_column
from vouchlens.operators.sizing import shuffle_partitions
from vouchlens.operators.skew import HotKeys, find_hot_keys
from vouchlens.schemas import quoted
from vouchlens.workspace import pin

_SLICE = "_slice"
_ROW = "_row"
_WHOLE_TABLE = "_whole_table"


class Measure(Protocol):
    """A running measure that can be computed in slices. ``name`` is the column with its value."""

    value: ColumnOrName

    def over(self, name: str, window: WindowSpec) -> Column:
        """Compute the measure over a single window."""

    def of_slice(self, name: str) -> Column:
        """Aggregate a slice into the summary used by the other slices."""

    def inherited(self, name: str, summary_window: WindowSpec) -> Column:
        """Compute a slice's carry-over from the other slices' summaries."""

    def combined(self, local_col: str, carry_col: str) -> Column:
        """Combine the slice-local value and the carry-over into the group-wide measure."""


@dataclass(frozen=True)
class RunningSum:
    """The sum of a non-nullable value up to and including the current row."""

    value: ColumnOrName

    def over(self, name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def of_slice(self, name: str) -> Column:
        return F.sum(name)

    def inherited(self, name: str, summary_window: WindowSpec) -> Column:
        return self.over(name, summary_window) - F.col(name)

    def combined(self, local_col: str, carry_col: str) -> Column:
        return F.col(local_col) + F.col(carry_col)


@dataclass(frozen=True)
class RunningChecksum:
    """The XOR of a non-nullable integer, such as a hash, up to and including the current row."""

    value: ColumnOrName

    def over(self, name: str, window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.bit_xor(name).over(running_window)

    def of_slice(self, name: str) -> Column:
        return F.bit_xor(name)

    def inherited(self, name: str, summary_window: WindowSpec) -> Column:
        return self.over(name, summary_window).bitwiseXOR(F.col(name))

    def combined(self, local_col: str, carry_col: str) -> Column:
        return F.col(local_col).bitwiseXOR(F.col(carry_col))


@dataclass(frozen=True)
class PreviousValue:
    """The nearest non-null value before the current row."""

    value: ColumnOrName

    def over(self, name: str, window: WindowSpec) -> Column:
        return F.expr(f"lag({quoted(name)}) IGNORE NULLS").over(window)

    def of_slice(self, name: str) -> Column:
        return F.max_by(name, F.when(F.isnotnull(name), F.col(_ROW)))

    def inherited(self, name: str, summary_window: WindowSpec) -> Column:
        return self.over(name, summary_window)

    def combined(self, local_col: str, carry_col: str) -> Column:
        return F.coalesce(local_col, carry_col)


@dataclass(frozen=True)
class NextValue(PreviousValue):
    """The nearest non-null value after the current row."""

    def over(self, name: str, window: WindowSpec) -> Column:
        return F.expr(f"lead({quoted(name)}) IGNORE NULLS").over(window)

    def of_slice(self, name: str) -> Column:
        return F.min_by(name, F.when(F.isnotnull(name), F.col(_ROW)))


Measures = Mapping[str, Measure]


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *passes: Measures,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running measures, sorted by ``order``, per group of ``keys`` or over the whole table.

    Each of ``passes`` maps new column names to measures and may use columns from earlier passes.
    ``order`` should be unique within a group, since tied rows stay in one slice. Null keys are
    grouped like any other value. ``df`` is read more than once, so pin it if it is expensive.
    """
    if not keys:
        return _compute_in_slices(
            df.withColumn(_WHOLE_TABLE, F.lit(0)), [_WHOLE_TABLE], order, passes
        )
    hot = find_hot_keys(df, keys) if hot is None else hot
    non_skewed = df.filter(~hot.is_hot()) if hot else df
    for measures in passes:
        non_skewed = _compute_over_window(
            non_skewed, Window.partitionBy(*keys).orderBy(*order), measures
        )
    if not hot:
        return non_skewed
    return non_skewed.unionByName(
        _compute_in_slices(df.filter(hot.is_hot()), keys, order, passes)
    )


def number_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str,
    keys: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add consecutive 1-based ``bigint`` row numbers, per group or over the whole table.

    Numbering a whole table pins it, so the result is cheap to read repeatedly.
    """
    if keys:
        return with_running_measures(
            df, keys, order, {output_col: RunningSum(F.lit(1))}, hot=hot
        )
    sliced = _slice(df, order)
    slice_stats = sorted(
        sliced.groupBy(_SLICE).agg(F.min(_ROW), F.count(_ROW)).collect()
    )
    starts = accumulate((size for _, _, size in slice_stats), initial=1)
    offsets = {
        index: start - min_id for (index, min_id, _), start in zip(slice_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    row_number = F.expr(f"{_ROW} + array({offsets_sql})[{_SLICE}]")
    return sliced.withColumn(output_col, row_number).drop(_SLICE, _ROW)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    state_cols: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Collapse consecutive rows with equal ``state_cols`` (null-safe) into one row per run.

    Rows are ordered by ``position_col``, which must be unique within a group. Besides the key and
    state columns, each run has a 1-based ``version``, ``run_start`` and ``run_end`` positions, a
    ``run_rows`` count, and ``next_start``, which is null for the last run.
    """
    current_state = F.struct(*state_cols)
    is_run_start = ~F.col("_state_before").eqNullSafe(current_state)
    versioned = with_running_measures(
        df.select(*keys, position_col, *state_cols),
        keys,
        [position_col],
        {
            "_state_before": PreviousValue(current_state),
            "_position_after": NextValue(position_col),
        },
        {"version": RunningSum(is_run_start.cast("int"))},
        hot=hot,
    )
    return versioned.groupBy(*keys, "version", *state_cols).agg(
        F.min(position_col).alias("run_start"),
        F.max(position_col).alias("run_end"),
        F.count("*").alias("run_rows"),
        F.max_by("_position_after", position_col).alias("next_start"),
    )


def _compute_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    passes: Sequence[Measures],
) -> DataFrame:
    sliced = _slice(df, [*keys, *order])
    for measures in passes:
        sliced = _compute_across_slices(sliced, keys, measures)
    return sliced.drop(_SLICE, _ROW, _WHOLE_TABLE)


def _slice(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort into evenly sized slices. Range bounds differ between runs, so the result is pinned."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return pin(
        sorted_df.withColumns(
            {_SLICE: F.spark_partition_id(), _ROW: F.monotonically_increasing_id()}
        )
    )


def _with_values(df: DataFrame, measures: Measures) -> DataFrame:
    return df.withColumns(
        {name: as_column(measure.value) for name, measure in measures.items()}
    )


def _compute_over_window(
    df: DataFrame, window: WindowSpec, measures: Measures
) -> DataFrame:
    window_exprs = {
        name: measure.over(name, window) for name, measure in measures.items()
    }
    return _with_values(df, measures).withColumns(window_exprs)


def _compute_across_slices(
    sliced: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    join_key = F.struct(*keys, _SLICE)
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carry_cols = {name: f"_inherited_{name}" for name in measures}
    carry_over = (
        _with_values(sliced, measures)
        .groupBy(*keys, _SLICE)
        .agg(
            *(measure.of_slice(name).alias(name) for name, measure in measures.items())
        )
        .withColumns(
            {
                carry_cols[name]: measures[name].inherited(name, summary_window)
                for name in measures
            }
        )
        .select(join_key.alias("_part"), *carry_cols.values())
    )
    # Hash partitioning would put several slices in some tasks and none in others.
    repartitioned = sliced.repartitionById(shuffle_partitions(sliced), _SLICE)
    return (
        _compute_over_window(
            repartitioned, Window.partitionBy(*keys, _SLICE).orderBy(_ROW), measures
        )
        .withColumn("_part", join_key)
        .join(F.broadcast(carry_over), "_part")
        .withColumns(
            {name: measures[name].combined(name, carry_cols[name]) for name in measures}
        )
        .drop("_part", *carry_cols.values())
    )
