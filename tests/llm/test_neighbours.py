import logging
from itertools import product

import numpy as np
import pytest

from tests.support import read_rows, sample_folder
from vouchlens.llm import neighbours
from vouchlens.llm.hilbert import hilbert_index
from vouchlens.llm.neighbours import nearest_neighbours
from vouchlens.llm.queries import embedding_neighbours


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def validate_and_compute_recall(results, vectors, query_ids):
    """Validate scores and ranks, then return recall against the exact nearest neighbours."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        similarities[query_id] = -np.inf
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row["rank"] for row in rows] == [1, 2, 3, 4, 5]
        assert [row.score for row in rows] == pytest.approx(
            [similarities[row.vec_id] for row in rows], abs=1e-13
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(-similarities, kind="stable")[:5])
        )
    assert len(results) == 5 * len(query_ids)
    return hits / len(results)


@pytest.mark.parametrize(("axes", "bits"), [(2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)), np.uint8)
    positions = hilbert_index(cells.T, bits)
    assert sorted(positions) == list(range(len(cells)))
    steps = np.diff(cells[np.argsort(positions)].astype(int), axis=0)
    assert (np.abs(steps).sum(axis=1) == 1).all()


def test_clustered_vectors_use_narrow_windows_and_ties_break_by_id(
    strained, monkeypatch, caplog
):
    monkeypatch.setattr(neighbours, "_BLOCK_POINTS", 500)
    rng = np.random.default_rng(1)
    centres = 3 + rng.normal(size=(300, 24))
    vectors = centres[rng.integers(300, size=9000)] + rng.normal(0, 0.1, (9000, 24))
    vectors[1::3] = vectors[1]
    df = table(strained, enumerate(vectors.tolist()))
    with caplog.at_level(logging.INFO, neighbours.__name__):
        results = nearest_neighbours(
            df, df.filter("vec_id % 20 = 0"), curves=4, sample_size=64
        ).collect()
    assert validate_and_compute_recall(results, vectors, range(0, 9000, 20)) >= 0.95
    assert caplog.records[-1].args[0] < 100
    assert [row.vec_id for row in sorted(results) if row.query_id == 8980] == [
        1,
        4,
        7,
        10,
        13,
    ]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [0.0, 1.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    df = df.selectExpr("*", "0 AS vector", "0 AS point", "0 AS score", "0 AS query_id")
    queries_df = table(
        spark, [valid_rows[0], (99, [0.0, -3.0]), *enumerate(invalid_vectors, 10)]
    )
    assert sorted(nearest_neighbours(df, queries_df).collect()) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 0.0),
        (99, 1, 1, 0.0),
        (99, 2, 2, 0.0),
        (99, 3, 3, 0.0),
    ]


def test_empty_candidates_or_queries_return_empty_result(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
    ):
        result_df = nearest_neighbours(vectors_df, queries_df)
        assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
        assert [dtype for _, dtype in result_df.dtypes] == [
            "bigint",
            "int",
            "bigint",
            "double",
        ]
        assert result_df.isEmpty()


def test_query_meets_recall_target_on_unstructured_vectors(spark):
    folder = sample_folder("sf0.1")
    rows = sorted(read_rows(folder, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    results = embedding_neighbours(spark, folder).collect()
    assert validate_and_compute_recall(results, vectors, range(0, len(rows), 50)) >= 0.9


def test_hilbert_ordering_meets_out_of_sample_recall_with_narrow_windows(spark, caplog):
    vectors = np.random.default_rng(3).normal(size=(6000, 8))
    df = table(spark, enumerate(vectors.tolist()))
    with caplog.at_level(logging.INFO, neighbours.__name__):
        result_df = nearest_neighbours(
            df, df.filter("vec_id % 5 = 0"), curves=6, sample_size=60
        )
    # Even if the 60 sampled queries have perfect recall, the other 1140 must reach 90%.
    assert (
        1200
        * validate_and_compute_recall(result_df.collect(), vectors, range(0, 6000, 5))
        - 60
        >= 0.9 * 1140
    )
    # An ordering independent of the vectors would need a window of about 5000 positions.
    assert caplog.records[-1].args[0] < 600


@pytest.mark.parametrize("window", [32, 500])
def test_candidate_slices_cover_window_with_bounded_overhead(window):
    candidate_positions = np.arange(4096, 8192)
    query_positions = np.sort(
        np.random.default_rng(4).integers(4096 - window, 8192 + window, 300)
    )
    is_scored = np.zeros((len(query_positions), len(candidate_positions)), bool)
    for query_slice, candidate_slice in neighbours._candidate_slices(
        query_positions, candidate_positions, window
    ):
        is_scored[query_slice, candidate_slice] = True
    assert is_scored[
        np.abs(np.subtract.outer(query_positions, candidate_positions)) <= window
    ].all()
    assert is_scored.sum(axis=1).max() <= 2.5 * window


def test_searches_vectors_of_mixed_dimensions(spark):
    rng = np.random.default_rng(5)
    vectors_8d = rng.normal(size=(120, 8))
    vectors_6d = rng.normal(size=(80, 6))
    df = table(spark, enumerate([*vectors_6d.tolist(), *vectors_8d.tolist()]))
    results = nearest_neighbours(df, df.filter("vec_id % 50 = 0"), curves=2).collect()
    assert (
        validate_and_compute_recall(
            [row for row in results if row.query_id < 80], vectors_6d, [0, 50]
        )
        >= 0.9
    )
    assert (
        sorted(row.query_id for row in results if row.vec_id >= 80)
        == [100] * 5 + [150] * 5
    )


def test_result_is_unaffected_by_pass_count_or_float32_input(spark):
    # The squares of these values overflow in single precision.
    vectors = (1e30 * np.random.default_rng(2).normal(size=(400, 8))).astype(np.float32)
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    queries_df = df.filter("vec_id % 10 = 0")
    multi_pass, single_pass = (
        sorted(
            nearest_neighbours(
                df, queries_df, curves=3, curves_at_once=n_curves
            ).collect()
        )
        for n_curves in (2, 3)
    )
    assert multi_pass == single_pass
    assert (
        validate_and_compute_recall(
            single_pass, vectors.astype(float), range(0, 400, 10)
        )
        >= 0.95
    )
