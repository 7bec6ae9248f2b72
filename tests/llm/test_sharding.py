import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    documents,
    normalize_rows,
    with_edge_case_rows,
    write_table,
)
from vouchlens.llm.queries import document_shards
from vouchlens.llm.sharding import assign_shards, jump_hash, write_shards

KEYS = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)


def reference_shard(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 40, 2**31 - 1])
def test_jump_hash_matches_scalar_reference(shards):
    keys = KEYS[:500]
    assert jump_hash(keys, shards).tolist() == [
        reference_shard(key, shards) for key in keys.tolist()
    ]


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_keys():
    before = jump_hash(KEYS, 40)
    after = jump_hash(KEYS, 41)
    assert np.bincount(before) == pytest.approx(len(KEYS) / 40, rel=0.12)
    assert set(after[before != after]) == {40}
    assert np.mean(before != after) == pytest.approx(1 / 41, rel=0.12)


def test_hot_key_stays_in_one_shard_and_files_are_sorted_by_slot(strained, tmp_path):
    rows = with_edge_case_rows(
        ["copy"] * 600 + [str(i) for i in range(900)] + ["x" * 10**6]
    )
    sharded_df = assign_shards(documents(strained, rows), 7, by="text")
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = []
    shards_by_text = defaultdict(set)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        for row in shard_rows:
            written_rows.append((row["doc_id"], row["text"]))
            shards_by_text[row["text"]].add(shard_dir.name)
    assert normalize_rows(written_rows) == normalize_rows(rows)
    assert all(len(shard_names) == 1 for shard_names in shards_by_text.values())


def test_query_returns_row_metadata_and_shards_by_doc_id_only(spark, sample, tmp_path):
    data_dir = write_table(tmp_path, "documents", doc_id=[5, 900], text=["é", None])
    small_table_rows = sorted(document_shards(spark, data_dir).collect())
    assert [row[:4] for row in small_table_rows] == [
        (5, 18, zlib.crc32("é".encode()), "key"),
        (900, 16, 0, "key"),
    ]
    sample_rows_by_id = {
        row.doc_id: row for row in document_shards(spark, sample).collect()
    }
    assert all(
        row.shard == sample_rows_by_id[row.doc_id].shard for row in small_table_rows
    )
    assert all(row.grown_shard in (row.shard, 40) for row in sample_rows_by_id.values())
    assert {row.shard for row in sample_rows_by_id.values()} == set(range(40))
