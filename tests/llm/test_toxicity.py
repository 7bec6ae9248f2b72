"""The insults in this file are made-up words."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    normalize_rows,
    random_words,
    with_edge_case_rows,
    write_table,
)
from tests.support import make_df, read_rows, sample_folder
from vouchlens.llm import queries, toxicity
from vouchlens.llm.gru import AttentiveGru
from vouchlens.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    Windows,
    fit_toxicity,
    score_toxicity,
)
from vouchlens.llm.words import Words

INSULTS = ["zorkwad", "glumpfy", "vexdolt", "kwizzma", "kwizzmo", "kwizzlu", "kwizzy"]


def make_text(rng, length, insults=()):
    words = random_words(rng, length) + list(insults)
    rng.shuffle(words)
    return " ".join(words)


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id="bigint", toxic="int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    labels = [int(doc_id % 5 == 0) for doc_id in range(400)]
    texts = [
        make_text(rng, rng.randint(20, 200), rng.choices(INSULTS, k=3 * label))
        for label in labels
    ]
    labels_df = make_labels_df(
        spark, [*enumerate(labels), (0, 1), (1, None), (None, 1), (400, 1), (999, 0)]
    )
    return fit_toxicity(
        documents(spark, enumerate([*texts, None])),
        labels_df,
        TrainingConfig(steps=100),
    )


def test_gradients_match_finite_differences_and_padding_is_ignored():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape
        for name, values in AttentiveGru.initial(3, 4, rng).weights.items()
    }
    network = AttentiveGru(
        {name: rng.normal(0, 0.7, shape) for name, shape in shapes.items()}
    )
    inputs = rng.normal(size=(6, 2, 3))
    is_word = np.arange(6)[:, None] < np.array([6, 4])
    logits, backward = network.differentiate(inputs, is_word)
    assert logits[1] == pytest.approx(
        network.logits(inputs[:4, 1:], is_word[:4, 1:])[0]
    )
    d_logits = np.array([1.0, -2.0])
    gradients, d_inputs = backward(d_logits)
    for values, gradient in [
        *((network.weights[name], gradients[name]) for name in shapes),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            numerical_gradient = (
                (network.logits(inputs, is_word) - logits) @ d_logits / 1e-6
            )
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.mark.parametrize("length", [1, 127, 128, 129, 224, 225, 1000])
def test_windows_overlap_and_cover_every_word(length):
    words = Words.split(pa.array(["", " ".join(map(str, range(length)))]))
    windows = Windows.covering(words)
    assert set(windows.texts) == {1} and set(windows.ids[windows.is_word]) == set(
        range(length)
    )
    assert (windows.ids[-1, :-1] - windows.ids[0, 1:] >= 31).all()


def reference_score(model, text):
    """Compute the model's score without batching: one window, direction and word at a time."""
    vectors = dict(
        zip(model.embeddings.keys.view(np.uint64).tolist(), model.embeddings.vectors)
    )
    weights = model.network.weights
    zero_vector = np.zeros(model.embeddings.vectors.shape[1])

    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    def embed_word(word):
        padded = b"<%s>" % word
        ngrams = [
            padded[pos : pos + n]
            for n in (3, 5, 7)
            for pos in range(len(padded) - n + 1)
        ]
        ngram_vector = sum(
            (vectors.get(int.from_bytes(ngram, "big"), 0) for ngram in ngrams),
            zero_vector,
        )
        return np.append(
            vectors.get(xxhash.xxh3_64_intdigest(word), zero_vector), ngram_vector
        )

    def iter_head_outputs(inputs, direction):
        state = np.zeros(weights["state"].shape[-1])
        for features in inputs:
            input_proj = np.split(
                weights["input"][direction] @ features
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            state_proj = np.split(weights["state"][direction] @ state, 3)
            update = sigmoid(input_proj[0] + state_proj[0])
            reset = sigmoid(input_proj[1] + state_proj[1])
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * state_proj[2]
            )
            yield weights["heads"][direction] @ state

    def score_window(inputs):
        outputs = (
            np.array(list(iter_head_outputs(inputs, 0)))
            + np.array(list(iter_head_outputs(inputs[::-1], 1)))[::-1]
        )
        return sigmoid(
            np.average(outputs[:, 1], weights=np.exp(outputs[:, 0]))
            + weights["bias"][0]
        )

    inputs = [
        embed_word(word.encode()) for word in re.findall(r"[^\W_]+", text.lower())
    ]
    starts = [*range(0, len(inputs) - 128, 96), max(len(inputs) - 128, 0)]
    return max(score_window(inputs[start : start + 128]) for start in starts)


def test_scores_match_reference_implementation(spark, model):
    rng = random.Random(16)
    cases = [(1, 0), (0, 1), (40, 1), (128, 0), (127, 2), (300, 0), (700, 1)]
    texts = [
        make_text(rng, length, INSULTS[:n_insults]) + ", Unheard!"
        for length, n_insults in cases
    ]
    for row in score_toxicity(documents(spark, enumerate(texts)), model).collect():
        assert row.toxicity == pytest.approx(reference_score(model, row.text), rel=1e-3)


def test_trains_on_all_sampled_texts_and_downweights_only_near_duplicates(
    spark, monkeypatch
):
    rng, sample_weights = random.Random(17), []
    footer = make_text(rng, 200)
    duplicate_body = make_text(rng, 200)
    bodies = [
        *(make_text(rng, 100) for _ in range(40)),
        *(f"{duplicate_body} {n}" for n in range(5)),
    ]
    labels_df = make_labels_df(spark, enumerate([0, 1] * 20 + [1, 1, 1, 1, 0]))
    monkeypatch.setattr(
        toxicity,
        "_train",
        lambda _, toxic, weights, *rest: sample_weights.extend(weights),
    )
    docs_df = documents(spark, enumerate(f"{body} {footer}" for body in bodies))
    fit_toxicity(docs_df, labels_df)
    assert sorted(sample_weights) == [0.25] * 4 + [1] * 41
    fit_toxicity(
        docs_df, labels_df, TrainingConfig(max_sample_documents=10, toxic_share=0.5)
    )
    assert len(sample_weights) == 45 + 10


def test_detects_insults_in_mixed_case_unseen_variants_and_at_end_of_long_text(
    spark, model
):
    rng = random.Random(14)
    clean_texts = [make_text(rng, 80), make_text(rng, 60_000)]
    toxic_texts = [
        make_text(rng, 80, ["ZORKWAD!!", "(Vexdolt)", "glumpfy,"]),
        make_text(rng, 80, ["kwizzop", "kwizzed", "kwizzik"]),
        f"{clean_texts[1]} {make_text(rng, 20, INSULTS[:3])}",
    ]
    rows = with_edge_case_rows([*clean_texts, *toxic_texts, "x" * 10**6])
    results = score_toxicity(documents(spark, rows), model).collect()
    assert normalize_rows((row.doc_id, row.text) for row in results) == normalize_rows(
        rows
    )
    assert all(
        0 <= row.toxicity <= 1 and (row.toxicity >= 0.3) == (row.text in toxic_texts)
        for row in results
    )
    assert all(row.toxicity == 0 for row in results if not (row.text or "").strip())


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 1)], 1.0), ([(1, 0), (2, 1)], 0.5)]
)
def test_falls_back_to_base_rate_without_examples_of_both_classes(spark, labels, score):
    docs_df = documents(spark, [(1, "some words"), (2, "?!")])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))
    )
    assert sorted(scored_df.select("doc_id", "toxicity").collect()) == [
        (1, score),
        (2, 0.0),
    ]


def test_query_excludes_held_out_labels_from_training(spark, tmp_path, monkeypatch):
    train_ids = set()

    def fake_fit_toxicity(docs, labels):
        train_ids.update(row.doc_id for row in labels.collect())
        return ToxicityModel(0.3)

    monkeypatch.setattr(queries, "fit_toxicity", fake_fit_toxicity)
    write_table(tmp_path, "labels", doc_id=list(range(40)), toxic=[1] * 40)
    data_dir = write_table(
        tmp_path, "documents", doc_id=list(range(40)), text=["word"] * 40
    )
    held_out_ids = {
        row.doc_id
        for row in queries.toxicity_scores(spark, data_dir).collect()
        if row.held_out
    }
    assert held_out_ids == {
        doc_id for doc_id in range(40) if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert train_ids == set(range(40)) - held_out_ids


def test_recall_stays_high_with_long_boilerplate_footer(spark):
    data_dir = sample_folder("sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    footer = F.lit(" " + make_text(random.Random(18), 400))
    docs_df = queries.read_table(spark, data_dir).withColumn(
        "text", F.concat("text", footer)
    )
    is_held_out = F.expr("crc32(string(doc_id)) % 4 = 2")
    toxic_df = docs_df.join(
        labels_df.filter(is_held_out & (F.col("toxic") == 1)), "doc_id"
    )
    scored_df = score_toxicity(
        toxic_df, fit_toxicity(docs_df, labels_df.filter(~is_held_out))
    )
    assert scored_df.selectExpr("avg(int(toxicity >= 0.3))").first()[0] >= 0.9


def test_query_has_high_precision_and_recall_on_held_out_documents(spark):
    data_dir = sample_folder("sf0.1")
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")
    }
    rows = [
        row
        for row in queries.toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels_by_id
    ]
    true_positives = sum(row.predicted and labels_by_id[row.doc_id] for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
    assert true_positives >= 0.9 * sum(labels_by_id[row.doc_id] for row in rows)
