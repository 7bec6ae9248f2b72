"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Each distinct vector is a point. The points are range-partitioned and numbered along several Hilbert
curves. A query's candidates are the points within a window of positions on any curve. Candidates
are scored block by block, and the top matches from each block are merged. Every curve needs its own
copy of the vectors, so each pass searches only a few curves and frees their copies before the next.

The required window depends on the data: narrow for clustered vectors, and a large fraction of the
table for uniform, high-dimensional ones. It is therefore calibrated by finding the exact neighbours
of a bounded sample of points and measuring their distance along the curves.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vouchlens.llm.arrays import to_list_array, concat_ranges, find_runs
from vouchlens.llm.corpus import settle
from vouchlens.llm.hilbert import Curves
from vouchlens.operators.frames import union_by_name
from vouchlens.operators.joins import lookup_join
from vouchlens.operators.ordered import number_rows

_log = logging.getLogger(__name__)

_BLOCK_POINTS = 4096
# Blocks grow with the window to limit query fan-out, up to this many vector elements.
_MAX_BLOCK_VALUES = 1 << 22
# Maximum number of scores that a task keeps in memory at once.
_SCORE_BATCH_SIZE = 1 << 20
_QUERY_BATCH_SIZE = 256
_MIN_WINDOW = 32
# Matrix product rounding varies by block, so candidates this close to the cutoff are also rescored.
_ROUNDING_TOLERANCE = 1e-12
_MATCH_SCHEMA = "query long, point long, ids array<long>, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    curves: int = 16,
    target_recall: float = 0.98,
    sample_size: int = 256,
    seed: int = 0,
    curves_at_once: int = 2,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The result has
    ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the double-precision cosine
    similarity, ranks start at 1, and ties go to the smaller id. A query never matches its own id.
    A duplicate id counts once, using its nearest vector.

    Rows are skipped if their id is null, or if their vector is null, zero, or contains a null or
    non-finite value. If no valid rows remain, the result is empty. Cosine similarity requires equal
    dimensions, so each vector length is searched separately, with curves and a window fitted on
    ``sample_size`` of its points. Query points are sampled first.

    ``curves_at_once`` trades shuffle space for fewer passes, and never changes the result.
    """
    if min(k, curves, sample_size, curves_at_once) < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "The counts must be positive, and the recall above 0 and at most 1."
        )
    dtype = _lossless_type(vectors, queries)
    vectors, queries = _filter_valid_vectors(vectors, dtype), _filter_valid_vectors(
        queries, dtype
    )
    size = F.size("vector")
    dims = (
        vectors.select(size)
        .distinct()
        .intersect(queries.select(size).distinct())
        .collect()
    )
    if not dims:
        schema = "query_id long, rank int, vec_id long, score double"
        return vectors.sparkSession.createDataFrame([], schema)
    passes = [
        range(curves)[i : i + curves_at_once] for i in range(0, curves, curves_at_once)
    ]

    def search_dimension(dim: int) -> DataFrame:
        # Fetch k + 1 neighbours, because the query's own id may be among them.
        points = _deduplicate_vectors(
            vectors.filter(size == dim), queries.filter(size == dim), k + 1
        )
        by_priority = points.orderBy(F.desc("is_query"), F.xxhash64("vector"))
        sample = by_priority.limit(sample_size).toArrow()
        count = points.count()
        indexed = _with_curve_positions(
            points, count, Curves.fit(_matrix(sample), curves, seed)
        )
        window = _calibrate_window(
            target_recall, _exact_search(points, sample, k + 1), indexed
        )
        block_size = max(_BLOCK_POINTS, min(window, _MAX_BLOCK_VALUES // dim))
        results = (
            _window_search(indexed, count, curve_ids, window, block_size, k + 1)
            for curve_ids in passes
        )
        matches = settle(_top_k(union_by_name(map(settle, results)), k + 1))
        return matches.drop("point").join(
            points.selectExpr("point AS query", "vector"), "query"
        )

    neighbours = union_by_name(search_dimension(dim) for (dim,) in dims)
    query_rows = queries.withColumnRenamed("vec_id", "query_id")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        lookup_join(
            query_rows, neighbours, ["vector"], spread_by=["query_id"], how="inner"
        )
        .select("query_id", F.explode("ids").alias("vec_id"), "score")
        .filter("vec_id != query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _lossless_type(*tables: DataFrame) -> str:
    """Return the vector type to shuffle. All-float inputs are widened only for arithmetic."""
    types = {df.select("embedding").dtypes[0][1] for df in tables}
    return "array<float>" if types == {"array<float>"} else "array<double>"


def _filter_valid_vectors(rows: DataFrame, dtype: str) -> DataFrame:
    vector = F.col("embedding").cast(dtype)
    widened = vector.cast("array<double>")
    squared_norm = F.aggregate(widened, F.lit(0.0), lambda acc, x: acc + x * x)
    valid = rows.filter(
        F.isnotnull("vec_id") & squared_norm.between(math.ulp(0), np.finfo(float).max)
    )
    return valid.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _deduplicate_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each distinct vector with its ``k`` smallest ``ids``; larger ids cannot win a tie."""
    id_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    smallest_ids = (
        vectors.distinct().withColumn("place", id_rank).filter(F.col("place") <= k)
    )
    return settle(
        smallest_ids.unionByName(queries.select("vector"), allowMissingColumns=True)
        .groupBy("vector")
        .agg(
            F.expr("sort_array(collect_list(vec_id)) AS ids"),
            F.expr("any(vec_id IS NULL) AS is_query"),
        )
        .withColumn("point", F.monotonically_increasing_id())
    )


def _with_curve_positions(points: DataFrame, count: int, curves: Curves) -> DataFrame:
    """Add zero-based ``positions``, one per curve, to each of the ``count`` points."""

    def compute_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, _BLOCK_POINTS):
            keys = curves.keys(_matrix(batch))
            key_lists = to_list_array(keys.ravel(), np.full(len(keys), keys.shape[1]))
            yield batch.drop_columns("vector").append_column("keys", key_lists)

    keyed = settle(
        points.select("point", F.xxhash64("vector").alias("tie"), "vector")
        .mapInArrow(compute_curve_keys, "point long, tie long, keys array<long>")
        .select("point", "tie", F.posexplode("keys").alias("curve", "key"))
    )
    # Row numbers continue across curves, so sorting a point's numbers puts them in curve order.
    numbered = number_rows(keyed, ["curve", "key", "tie"], "number").groupBy("point")
    row_numbers = F.sort_array(F.collect_list("number"))
    positions = F.transform(row_numbers, lambda number: (number - 1) % count).alias(
        "positions"
    )
    return settle(points.join(settle(numbered.agg(positions)), "point"))


def _exact_search(points: DataFrame, sample: pa.Table, k: int) -> DataFrame:
    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _slice_batches(batches, _BLOCK_POINTS):
            candidates = _CandidateBlock(block)
            for query_batch in _slice_batches(sample.to_batches(), _QUERY_BATCH_SIZE):
                yield candidates.nearest(
                    query_batch, k, [(slice(None), slice(0, len(block)))]
                )

    return _top_k(
        points.filter("size(ids) > 0").mapInArrow(score_all, _MATCH_SCHEMA), k
    )


def _calibrate_window(
    recall: float, ground_truth: DataFrame, indexed: DataFrame
) -> int:
    """Return a window covering a ``recall`` fraction of true neighbours on at least one curve."""
    query_positions = indexed.selectExpr(
        "point AS query", "positions AS query_positions"
    )
    curve_gaps = F.zip_with("positions", "query_positions", lambda x, y: F.abs(x - y))
    gaps = (
        ground_truth.filter("query != point")
        .join(query_positions, "query")
        .join(indexed.select("point", "positions"), "point")
        .select(F.array_min(curve_gaps).alias("gap"))
        .toArrow()["gap"]
        .to_numpy()
    )
    required_window = (
        int(np.quantile(gaps, recall, method="higher")) if len(gaps) else 0
    )
    window = max(required_window, _MIN_WINDOW)
    _log.info(
        "A window of %d finds %d of %d true neighbours.",
        window,
        sum(gaps <= window),
        len(gaps),
    )
    return window


def _window_search(
    indexed: DataFrame, count: int, curves: range, window: int, block_size: int, k: int
) -> DataFrame:
    """Find each query's ``k`` nearest points within ``window`` positions on any of ``curves``."""
    query_batch_size = max(1, _SCORE_BATCH_SIZE // min(3 * window, block_size))

    def score_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block, candidates = None, None
        for (*block, is_query), chunks in _group_consecutive_rows(
            batches, ["curve", "block", "asks"]
        ):
            if not is_query:
                current_block = block
                candidates = _CandidateBlock(pa.concat_batches(list(chunks)))
            elif block == current_block:
                candidate_pos = candidates.rows["position"].to_numpy()
                for query_batch in _slice_batches(chunks, query_batch_size):
                    slices = _candidate_slices(
                        query_batch["position"].to_numpy(), candidate_pos, window
                    )
                    yield candidates.nearest(query_batch, k, slices)

    positions = F.slice("positions", curves.start + 1, len(curves))
    exploded = indexed.select("*", F.posexplode(positions).alias("curve", "position"))
    candidate_rows = exploded.filter("size(ids) > 0").withColumns(
        {"block": F.expr(f"position DIV {block_size}"), "asks": F.lit(0)}
    )
    block_ids = F.sequence(
        F.expr(f"greatest(position - {window}, 0) DIV {block_size}"),
        F.expr(f"least(position + {window}, {count - 1}) DIV {block_size}"),
    )
    query_rows = exploded.filter("is_query").withColumns(
        {"block": F.explode(block_ids), "asks": F.lit(1)}
    )
    # Each task keeps one candidate block in memory and streams any number of queries against it.
    partitioned = (
        candidate_rows.unionByName(query_rows)
        .select("curve", "block", "asks", "position", "point", "ids", "vector")
        .repartition("curve", "block")
        .sortWithinPartitions("curve", "block", "asks", "position")
    )
    return _top_k(partitioned.mapInArrow(score_windows, _MATCH_SCHEMA), k)


def _top_k(found: DataFrame, k: int) -> DataFrame:
    merged = found.groupBy("query", "point", "ids").agg(F.max("score").alias("score"))
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "ids")
    ranked = merged.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= k).drop("place")


def _candidate_slices(
    query_pos: np.ndarray, candidate_pos: np.ndarray, window: int
) -> list[tuple[slice, slice]]:
    """Return a (query slice, candidate slice) pair for each run of nearby queries.

    Both position arrays must be sorted. Each run lies in one cell of a fixed half-window grid, so
    a query's search range is 25% wider than its window and does not depend on the other queries.
    """
    cell_size = max(window // 2, 1)
    starts, lengths = find_runs(query_pos // cell_size)
    cell_starts = query_pos[starts] // cell_size * cell_size
    lower, upper = np.searchsorted(
        candidate_pos, [cell_starts - window, cell_starts + cell_size + window]
    )
    return list(zip(map(slice, starts, starts + lengths), map(slice, lower, upper)))


class _CandidateBlock:
    """A block of candidate points with precomputed norms, reused across query batches."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.rows, self._vectors = rows, _matrix(rows)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._first_ids = pc.list_element(rows["ids"], 0).to_numpy()

    def nearest(
        self, query_batch: pa.RecordBatch, k: int, slices: list[tuple[slice, slice]]
    ) -> pa.RecordBatch:
        """Return each query's ``k`` nearest points in its candidate slice, with exact scores."""
        queries = _matrix(query_batch)
        norms = np.linalg.norm(queries, axis=1)
        offsets = np.empty(len(queries), np.int64)
        approx_scores = np.full(
            (len(queries), max(span.stop - span.start for _, span in slices)), -np.inf
        )
        for run, span in slices:
            products = (queries[run] / norms[run, None]) @ self._vectors[span].T
            approx_scores[run, : span.stop - span.start] = products / self._norms[span]
            offsets[run] = span.start
        kth = max(approx_scores.shape[1] - k, 0)
        cutoff = np.partition(approx_scores, kth)[:, [kth]] - _ROUNDING_TOLERANCE
        query_idx, candidate_idx = np.nonzero(
            (approx_scores >= cutoff) & np.isfinite(approx_scores)
        )
        candidate_idx += offsets[query_idx]

        scores = np.zeros(len(query_idx))
        for query_values, candidate_values in zip(queries.T, self._vectors.T):
            scores += query_values[query_idx] * candidate_values[candidate_idx]
        scores /= norms[query_idx] * self._norms[candidate_idx]
        order = np.lexsort((self._first_ids[candidate_idx], -scores, query_idx))
        starts, counts = find_runs(query_idx)
        top_k = order[concat_ranges(starts, np.minimum(counts, k))]
        return pa.record_batch(
            {
                "query": query_batch["point"].take(query_idx[top_k]),
                "point": self.rows["point"].take(candidate_idx[top_k]),
                "ids": self.rows["ids"].take(candidate_idx[top_k]),
                "score": scores[top_k],
            }
        )


def _matrix(points: pa.RecordBatch | pa.Table) -> np.ndarray:
    values = pc.list_flatten(points["vector"]).to_numpy()
    return values.astype(np.float64, copy=False).reshape(len(points), -1)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def _group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], columns: list[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``columns``, yielding each group's key and its batch slices."""

    def iter_runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            values = [batch[name].to_numpy() for name in columns]
            for start, length in zip(*find_runs(*values)):
                yield tuple(column[start] for column in values), batch.slice(
                    start, length
                )

    for group_key, group in groupby(iter_runs(), key=itemgetter(0)):
        yield group_key, map(itemgetter(1), group)
