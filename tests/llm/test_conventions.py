"""Contract tests for how all document operators handle extra columns and empty input."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, random_words
from tests.support import get_physical_plan
from vouchlens.llm import corpus
from vouchlens.llm.line_dedup import drop_repeated_lines
from vouchlens.llm.near_duplicates import group_near_duplicates
from vouchlens.llm.packing import pack_documents
from vouchlens.llm.quality import evaluate_quality
from vouchlens.llm.queries import BYTE_BPE_FILE, PIECE_MODEL_FILE, tokenizer_file
from vouchlens.llm.secret_scan import find_secrets, redact_secrets
from vouchlens.llm.sentence_pieces import encode_pieces
from vouchlens.llm.sharding import assign_shards
from vouchlens.llm.substring_dedup import drop_repeated_passages
from vouchlens.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity


def toxicity(docs):
    labels_df = docs.withColumn("toxic", F.col("doc_id") % 2)
    return score_toxicity(docs, fit_toxicity(docs, labels_df, TrainingConfig(steps=2)))


OPERATORS = {
    "shards": lambda docs: assign_shards(docs, 3),
    "pieces": lambda docs: encode_pieces(docs, tokenizer_file(PIECE_MODEL_FILE)),
    "near duplicates": group_near_duplicates,
    "passages": drop_repeated_passages,
    "quality": lambda docs: evaluate_quality(docs, F.lit("host")),
    "lines": drop_repeated_lines,
    "secrets": lambda docs: redact_secrets(find_secrets(docs)),
    "toxicity": toxicity,
    "packing": lambda docs: pack_documents(docs, tokenizer_file(BYTE_BPE_FILE)),
}
INTERNAL_COLUMN_NAMES = [
    "key",
    "_key",
    "_KEY_",
    "rank",
    "_fields",
    "_findings",
    "size",
    "token",
    "host",
    "a.b `c`",
]


def run_operators_concurrently(task):
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(task, operator) for name, operator in OPERATORS.items()
        }


@pytest.fixture(scope="module")
def results(spark):
    texts = [" ".join(random_words(random.Random(seed), 70)) for seed in (1, 2, 3, 1)]
    # The last text deliberately contains invalid UTF-8.
    corrupt_df = spark.sql("SELECT 9L AS doc_id, string(X'61FF20C3') AS text")
    docs = documents(spark, [*enumerate(texts), (None, None)]).union(corrupt_df)

    def run_operator(operator):
        baseline_df = operator(docs)
        colliding_columns = INTERNAL_COLUMN_NAMES + [
            name for name in baseline_df.columns if name not in docs.columns
        ]
        collision_df = operator(
            docs.withColumns({name: F.lit("mine") for name in colliding_columns})
        )
        return [
            (df.dtypes, df.collect())
            for df in (baseline_df, collision_df, operator(docs.limit(0)))
        ]

    return run_operators_concurrently(run_operator)


@pytest.mark.parametrize("name", OPERATORS)
def test_column_collisions_do_not_affect_output_and_extra_columns_pass_through(
    results, name
):
    (dtypes, baseline_rows), (_, collision_rows), _ = results[name].result()
    values = (
        sorted(repr([row[column] for column, _ in dtypes]) for row in rows)
        for rows in (baseline_rows, collision_rows)
    )
    assert next(values) == next(values) and len(baseline_rows) == 6
    assert name == "packing" or all(
        row[column] == "mine"
        for row in collision_rows
        for column in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(results, name):
    (dtypes, _), _, empty_result = results[name].result()
    assert empty_result == (dtypes, [])


@pytest.mark.parametrize("name", ["quality", "lines", "secrets"])
def test_native_operators_use_no_python_udfs_in_any_step(spark, monkeypatch, name):
    plans, original_pin = [], corpus.pin

    def recording_pin(df, **options):
        plans.append(get_physical_plan(df))
        return original_pin(df, **options)

    monkeypatch.setattr(corpus, "pin", recording_pin)
    plans.append(
        get_physical_plan(OPERATORS[name](documents(spark, [(1, "some text")])))
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(plans))


def test_step_leaves_session_config_unchanged(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
    df = session.range(3)
    original_conf = session.conf.getAll
    assert corpus.settle(df).count() == 3
    assert session.conf.getAll == original_conf


def test_step_config_is_isolated_from_other_threads(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    conf_matches = []

    def get_batch_sizes(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts_df = session.range(0, 32, numPartitions=1).selectExpr(
        "repeat('x', 1000000) AS text"
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            corpus.settle, texts_df.mapInArrow(get_batch_sizes, "rows long")
        )
        while not future.done():
            conf_matches.append(session.conf.getAll == original_conf)
    assert conf_matches and all(conf_matches)
    assert max(row.rows for row in future.result().collect()) <= 5
