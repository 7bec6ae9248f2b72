"""Storage-independent access to the referral program's tables."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from vouchlens.filesystem import escape_glob
from vouchlens.operators.frames import empty_frame
from vouchlens.schemas import AUDIT_FILES, TABLE_SCHEMAS, to_ddl
from vouchlens.workspace import pin_and_count


class Tables:
    """The program's tables by name, each loaded lazily on first access.

    ``scope`` lists columns, present in every table, that partition the data into independent
    programs, such as a franchise's delivery folder. The audit never joins across scopes.

    ``joined`` optionally holds the deduplicated referrals, already joined to their lookup tables.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        scope: Sequence[str] = (),
        joined: DataFrame | None = None,
    ) -> None:
        self._open_table = cache(open_table)
        self.scope = tuple(scope)
        self.joined = joined

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table as stored, including duplicate rows."""
        return self._open_table(name)

    def opened_together(self, names: Iterable[str] = AUDIT_FILES) -> "Tables":
        """Load several tables concurrently, which saves time for sources that need parsing.

        If a table fails to load, the error is raised only when a job accesses it.
        """
        with ThreadPoolExecutor() as pool:
            for name in names:
                pool.submit(self._open_table, name)
        return self

    @contextmanager
    def opening_small_lookups(self) -> Iterator[None]:
        """Load the referrals, then prefetch small lookup tables while the ``with`` block runs."""

        def open_if_small(name: str) -> None:
            if self._is_cheap_to_open(name):
                self._open_table(name)

        self._open_table("user_referrals")
        with ThreadPoolExecutor() as pool:
            for name in AUDIT_FILES:
                pool.submit(open_if_small, name)
            yield

    def pin_in_one_pass(
        self, build: Callable[["Tables"], DataFrame]
    ) -> tuple[DataFrame, int]:
        """Materialize and count the result of ``build``, scanning each table it uses once.

        Tables that need parsing are parsed in the same pass, without an intermediate copy.
        """
        return pin_and_count(build(self))

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables replaced, dropping the now stale ``joined``."""
        return Tables(
            lambda name: overrides[name] if name in overrides else self[name],
            self.scope,
        )

    def with_joined(self, joined: DataFrame) -> "Tables":
        """Return a copy with ``joined`` set. It must be derived from these tables."""
        return Tables(self._open_table, self.scope, joined)

    def referrals_where(self, condition: Column | str) -> "Tables":
        """Return a copy with the referrals filtered at the scan, before any other operation."""
        filtered = self.replacing(
            user_referrals=self["user_referrals"].filter(condition)
        )
        return (
            filtered
            if self.joined is None
            else filtered.with_joined(self.joined.filter(condition))
        )

    def referral_columns(self, *columns: Column | str) -> DataFrame:
        """Select the id and ``columns`` of each unique referral. Cheaper than :attr:`referrals`."""
        projection = (*self.scope, "referral_id", *columns)
        if self.joined is not None:
            return self.joined.select(*projection)
        return self["user_referrals"].select(*projection).distinct()

    @property
    def referrals(self) -> DataFrame:
        """Deduplicated referrals. Rows that share a referral id are exact duplicates."""
        raw_referrals = self["user_referrals"]
        if self.joined is not None:
            return self.joined.select(*raw_referrals.columns)
        return raw_referrals.dropDuplicates([*self.scope, "referral_id"])

    @property
    def payments(self) -> DataFrame:
        """Deduplicated payments. Rows that share a transaction id are exact duplicates."""
        return self["paid_transactions"].dropDuplicates([*self.scope, "transaction_id"])

    def _is_cheap_to_open(self, name: str) -> bool:
        return True


Source = Tables | str | os.PathLike
"""Batch job input: a :class:`Tables`, or a folder containing ``<table>.parquet`` for each table."""


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's ``source`` argument to a :class:`Tables` instance."""
    if isinstance(source, Tables):
        return source

    def read_table(name: str) -> DataFrame:
        path = f"{escape_glob(os.fspath(source))}/{name}.parquet"
        return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path)

    return Tables(read_table)


def tables_from_dataframes(
    spark: SparkSession, dataframes: Mapping[str, DataFrame]
) -> Tables:
    """Wrap existing DataFrames, such as catalog tables. Omitted tables are empty."""
    return Tables(lambda name: empty_frame(spark, TABLE_SCHEMAS[name])).replacing(
        **dataframes
    )
