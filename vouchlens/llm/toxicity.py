"""Document toxicity scoring with a bidirectional GRU.

The network scores overlapping windows that cover the whole text, and the document score is the
maximum window score. The network and its word and character embeddings are trained in NumPy on a
bounded sample of labelled documents. The sample limit also caps the model at a few megabytes, so it
is shipped with the tasks and scoring needs no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slices_by_size,
)
from vouchlens.llm.corpus import settle, valid_utf8_text
from vouchlens.llm.gru import Adagrad, Adam, AttentiveGru, PolyakAverage, sigmoid
from vouchlens.llm.shingle_sets import distinct_shingles
from vouchlens.llm.word_inputs import Embeddings, tokenize_normalized, sum_by_group
from vouchlens.llm.words import Words
from vouchlens.operators.sizing import ensure_parallelism

WINDOW_WORDS, WINDOW_STRIDE = 128, 96
_WINDOW_BATCH_SIZE = 512
_SCORING_BATCH_BYTES = 4 << 20
_SHINGLE_WORDS = 5
# Number of smallest shingles to probe per text. The first text seen with each is a match candidate.
_DUPLICATE_PROBES = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The whole sample is used, and its limits bound memory usage."""

    max_sample_documents: int = 8000
    max_sample_bytes: int = 12 << 20
    toxic_share: float = 0.25
    """Fraction of both sample limits reserved for toxic texts. The rest is for clean texts."""
    max_text_bytes: int | None = None
    """Maximum size of a sampled text. Defaults to the byte budget for its label."""
    copy_similarity: float = 0.75
    """Jaccard threshold at which same-label near-duplicates share the weight of a single text."""
    min_feature_uses: float = 4
    """Rarer words and n-grams get no embedding, since they would only memorize a document."""
    steps: int = 160
    """Over the second half of the steps, learning rates decay to zero and weights are averaged."""
    clean_per_step: int = 32
    toxic_per_step: int = 16
    windows_per_draw: int = 4
    """Number of consecutive windows sampled per text in each step, from a random offset."""
    feature_dropout: float = 0.3
    embedding_size: int = 8
    units: int = 8
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Without a network, it predicts the base rate of the labels."""

    base_rate: float
    network: AttentiveGru | None = None
    embeddings: Embeddings | None = None

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 if it has no words."""
        words = tokenize_normalized(texts)
        if self.network is None or not len(words.ids):
            return np.where(words.counts > 0, self.base_rate, 0.0)
        inputs = self.embeddings.inputs(self.embeddings.features(words.vocabulary))
        windows = Windows.covering(words)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, windows.texts, windows.logits(self.network, inputs))
        return sigmoid(max_logits)


@dataclass(frozen=True)
class Windows:
    """Sliding windows: a text index per window, plus word ids and a mask shaped (step, window)."""

    texts: np.ndarray
    ids: np.ndarray
    is_word: np.ndarray

    @classmethod
    def covering(cls, words: Words) -> "Windows":
        """Build strided windows. The last is right-aligned, so only short texts are padded."""
        max_starts = np.maximum(words.counts - WINDOW_WORDS, 0)
        counts = -(-max_starts // WINDOW_STRIDE) + (words.counts > 0)
        text_ids = parent_indices(counts)
        starts = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * WINDOW_STRIDE,
            max_starts[text_ids],
        )
        positions = words.offsets[text_ids] + starts + np.arange(WINDOW_WORDS)[:, None]
        is_word = positions < words.offsets[text_ids + 1]
        return cls(text_ids, words.ids.take(positions, mode="clip"), is_word)

    def logits(self, network: AttentiveGru, inputs: np.ndarray) -> np.ndarray:
        """Compute the logit of each window, given an input vector per vocabulary word."""
        logits = np.empty(len(self.texts))
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            logits[batch] = network.logits(
                inputs.take(self.ids[:, batch], 0), self.is_word[:, batch]
            )
        return logits


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] based only on the text. Texts without words score 0.

    Every window is scored, regardless of text length.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for batch in slices_by_size(texts, _SCORING_BATCH_BYTES):
            scores[batch] = model.scores(texts[batch])
        return pa.array(scores)

    return ensure_parallelism(docs).withColumn("toxicity", score(valid_utf8_text()))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on ``labels``, a table of ``doc_id`` and ``toxic`` (0 or 1).

    Null labels and empty texts are ignored. A text with multiple labels counts once, and is toxic
    if any label is. ``config`` controls sampling; near-duplicates are downweighted rather than
    dropped. Falls back to a base-rate model unless both classes have a text containing words.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(F.expr("max(int(toxic)) AS toxic")).dropna()
    )
    digest = F.xxhash64(valid_utf8_text()).alias("digest")
    size = F.octet_length("text").alias("size")
    labelled = settle(
        docs.select("doc_id", digest, size)
        .filter("size > 0")
        .join(doc_labels, "doc_id")
        .groupBy("digest", "size")
        .agg(F.expr("int(max(toxic) > 0) AS toxic"))
    )
    base_rate = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    sampled_labels = docs.sparkSession.createDataFrame(
        _sample_training_texts(labelled, config)
    )
    sample = (
        docs.select(digest, valid_utf8_text().alias("text"))
        .join(F.broadcast(sampled_labels), "digest")
        .distinct()
        .toArrow()
        .sort_by("digest")
    )
    texts = sample["text"].combine_chunks()
    toxic = sample["toxic"].to_numpy()
    words = tokenize_normalized(texts)
    if len(set(toxic[words.counts > 0])) < 2:
        return ToxicityModel(base_rate)
    weights = compute_duplicate_weights(texts, toxic, config.copy_similarity) * (
        words.counts > 0
    )
    return _train(words, toxic, weights, base_rate, config)


def compute_duplicate_weights(
    texts: pa.Array, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Weight each text by the inverse size of its cluster of verified same-label near-duplicates.

    At full weight, duplicates of one toxic text would make all its benign rare words appear toxic.
    """
    shingles, sizes = distinct_shingles(texts, _SHINGLE_WORDS)
    shingle_sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
    cluster_ids = np.arange(len(texts))
    first_seen: dict[tuple[int, int], int] = {}
    for index, (label, shingle_set) in enumerate(zip(labels, shingle_sets)):
        candidates = {
            first_seen.setdefault((label, probe), index)
            for probe in shingle_set[:_DUPLICATE_PROBES]
        }
        for candidate in sorted(candidates - {index}):
            overlap = len(
                np.intersect1d(shingle_set, shingle_sets[candidate], assume_unique=True)
            )
            if overlap >= threshold * (
                len(shingle_set) + len(shingle_sets[candidate]) - overlap
            ):
                cluster_ids[index] = cluster_ids[candidate]
                break
    return 1 / np.bincount(cluster_ids)[cluster_ids]


def _sample_training_texts(labelled: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample texts in hash order within the configured limits; return their ``digest`` and label."""
    samples = []
    for label, fraction in enumerate((1 - config.toxic_share, config.toxic_share)):
        byte_budget = fraction * config.max_sample_bytes
        keep_mask = []
        max_bytes = config.max_text_bytes or byte_budget
        max_docs = int(fraction * config.max_sample_documents)
        eligible = labelled.filter(
            (F.col("toxic") == label) & (F.col("size") <= max_bytes)
        )
        candidates = eligible.orderBy("digest").limit(max_docs).toArrow()
        for size in candidates["size"].to_pylist():
            keep_mask.append(size <= byte_budget)
            byte_budget -= size * keep_mask[-1]
        samples.append(candidates.filter(pa.array(keep_mask, pa.bool_())))
    return pa.concat_tables(samples).select(["digest", "toxic"])


def _train(
    words: Words,
    toxic: np.ndarray,
    weights: np.ndarray,
    base_rate: float,
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimize the log loss of each text's highest-scoring window, sampling texts by weight."""
    rng = np.random.default_rng(config.seed)
    dim = config.embedding_size
    network = AttentiveGru.initial(2 * dim, config.units, rng)
    embeddings = Embeddings.initial(words, weights, config.min_feature_uses, dim)
    network_optimizer = Adam(network.weights)
    embedding_optimizer = Adagrad(embeddings.vectors)
    average = PolyakAverage([embeddings.vectors, *network.weights.values()])
    features = embeddings.features(words.vocabulary)
    windows = Windows.covering(words)
    window_counts = np.bincount(windows.texts)
    window_offsets = lengths_to_offsets(window_counts)
    batch_sizes = (config.clean_per_step, config.toxic_per_step)
    sample_probs = [
        weights * (toxic == label) / weights[toxic == label].sum() for label in (0, 1)
    ]

    for step in range(config.steps):
        text_ids = np.concatenate(
            [rng.choice(len(p), n, p=p) for n, p in zip(batch_sizes, sample_probs)]
        )
        counts = np.minimum(window_counts[text_ids], config.windows_per_draw)
        starts = rng.integers(window_counts[text_ids] - counts + 1)
        window_ids = concat_ranges(window_offsets[text_ids] + starts, counts)
        batch_vocab, ids = np.unique(windows.ids[:, window_ids], return_inverse=True)
        batch_features = features.take(batch_vocab).thinned(config.feature_dropout, rng)
        is_word = windows.is_word[:, window_ids]

        logits, backward = network.differentiate(
            embeddings.inputs(batch_features)[ids], is_word
        )
        gradients, d_steps = backward(
            _compute_window_errors(logits, counts, toxic[text_ids])
        )
        d_inputs = sum_by_group(ids[is_word], d_steps[is_word], len(batch_vocab))
        lr_scale = min(1.0, 2 * (1 - step / config.steps))
        network_optimizer.step(gradients, lr_scale * config.learning_rate)
        embedding_optimizer.step(
            *embeddings.gradients(batch_features, d_inputs),
            lr_scale * config.embedding_rate
        )
        if lr_scale < 1:
            average.record()

    average.apply()
    # Correct for feature dropout and for oversampling toxic texts during training.
    embeddings.vectors[:] *= 1 - config.feature_dropout
    network.weights["bias"] += math.log(
        base_rate / (1 - base_rate) * batch_sizes[0] / batch_sizes[1]
    )
    return ToxicityModel(base_rate, network, embeddings)


def _compute_window_errors(
    logits: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Distribute each text's error across its windows, weighted by the softmax of their logits."""
    starts = lengths_to_offsets(counts)[:-1]
    text_ids = parent_indices(counts)
    max_logits = np.maximum.reduceat(logits, starts)
    exp_logits = np.exp(logits - max_logits[text_ids])
    errors = (
        (sigmoid(max_logits) - labels)
        / np.add.reduceat(exp_logits, starts)
        / len(labels)
    )
    return (errors[text_ids] * exp_logits).astype(np.float32)
