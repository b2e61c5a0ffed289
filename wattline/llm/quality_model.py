"""Document quality classifier: a two-layer network over pooled random-indexing word vectors.

Every word has a fixed, sparse random *index vector*. Its *word vector* is the sum of the index
vectors of its neighbours across the corpus (Kanerva et al., 2000), which requires no labels and
only one aggregation pass. Tokenization preserves case and treats runs of symbols as words, since
all-caps text and markup are strong quality signals. The network's probabilities are calibrated by
temperature scaling on held-out examples (Guo et al., 2017).

Each frequent word has its own word vector. Rare words are hashed into buckets that each have one
shared vector, which keeps the embedding table small enough to broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.corpus import MAX_EXAMPLES, sample_labelled_docs, text_or_empty
from wattline.llm.learning import Adam, sigmoid
from wattline.llm.tokens import Tokens, by_category, splitmix64
from wattline.llm.workers import (
    to_list_array,
    prepare_workers,
    slices,
    apply_text_kernel,
)
from wattline.sources.workspace import freeing_intermediates, materialize

# Defaults for the minimum relative frequency of a frequent word, and for the number of hash
# buckets shared by all other words.
FREQUENT_WORD_THRESHOLD = 5e-6
NUM_BUCKETS = 1 << 15

_EMPTY_WORD_HASHES = np.zeros(0, np.uint64)
_DIMENSIONS = 64
_NONZEROS = 4
_NUM_NUMERIC_FEATURES = 3
_POOLED_FEATURE_DIM = 2 * _DIMENSIONS + _NUM_NUMERIC_FEATURES
_WORDS_POOLED_AT_ONCE = 1 << 14

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 1500
_BATCH_SIZE = 256
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def layers(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardised inputs, hidden activations and logits."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (pooled - self.centre) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def predict(self, pooled: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return sigmoid(self.layers(pooled)[-1] / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network trained on their pooled features.

    `vectors` holds the `frequent` words in ascending hash order, followed by the hash buckets.
    """

    vectors: np.ndarray
    network: Network
    frequent: np.ndarray = field(default_factory=_EMPTY_WORD_HASHES.copy)


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    *,
    frequent_share: float = FREQUENT_WORD_THRESHOLD,
    buckets: int = NUM_BUCKETS,
) -> QualityModel:
    """Train word vectors on all texts, and a network on up to `max_examples` `quality` labels.

    Words with a relative frequency below `frequent_share` are hashed into `buckets` shared vectors;
    at 0, every word gets its own. If there are no labelled documents, every score is 0.5.
    """
    if buckets < 1:
        raise ValueError("rare and unseen words need at least one bucket")
    frequent_hashes = find_frequent_words(docs, frequent_share)
    vectors = learn_word_vectors(docs, frequent_hashes, buckets)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(
        (vectors, frequent_hashes)
    )

    def extract_features(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "pooled": to_list_array(
                pool(texts, *broadcast_vectors.value).ravel(),
                [_POOLED_FEATURE_DIM] * len(texts),
            )
        }

    examples = sample_labelled_docs(docs, labels, ["quality"], max_examples)
    sample = apply_text_kernel(examples, extract_features, "pooled array<float>").drop(
        "text"
    )
    sample = sample.toArrow().sort_by("doc_id")
    pooled = (
        pc.list_flatten(sample["pooled"]).to_numpy().reshape(-1, _POOLED_FEATURE_DIM)
    )
    return QualityModel(
        vectors, fit_network(pooled, sample["quality"].to_numpy()), frequent_hashes
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` in [0, 1] for each full text, and `predicted`, which is 1 if `score` >= 0.5.

    A null or empty text is scored as a document with no words.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        pooled = pool(
            texts, broadcast_model.value.vectors, broadcast_model.value.frequent
        )
        # Round off floating-point noise, which varies with the shape of the matrix product.
        scores = broadcast_model.value.network.predict(pooled).round(9)
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return apply_text_kernel(docs, score_batch, "score double, predicted int")


def find_frequent_words(docs: DataFrame, share: float) -> np.ndarray:
    """Return the sorted hashes of all words with a relative frequency of at least `share`."""
    partial_counts = _select_texts(docs).mapInArrow(
        _count_words, "word bigint, times bigint"
    )
    with freeing_intermediates():
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("times").alias("times")), "words"
        )
        total = counts.agg(F.sum("times")).first()[0] or 0
        frequent_words = (
            counts.filter(F.col("times") >= share * total).select("word").toArrow()
        )
    return np.sort(frequent_words["word"].to_numpy().view(np.uint64))


def learn_word_vectors(
    docs: DataFrame,
    frequent_hashes: np.ndarray = _EMPTY_WORD_HASHES,
    buckets: int = NUM_BUCKETS,
) -> np.ndarray:
    """Learn a unit vector per frequent word and per bucket; zero if it never had a neighbour.

    One half of each vector encodes left neighbours and the other half right neighbours. The sums
    are integers, so they do not depend on partitioning. A signed square root keeps the most common
    neighbours from dominating.
    """
    size = len(frequent_hashes) + buckets
    sums = F.array(*[F.sum(F.col("context")[dim]) for dim in range(_DIMENSIONS)])
    partial_sums = _select_texts(docs).mapInArrow(
        lambda batches: _sum_context_vectors(batches, frequent_hashes, size),
        "slot bigint, context array<bigint>",
    )
    indices, contexts = partial_sums.groupBy("slot").agg(sums).toArrow().columns
    vectors = np.zeros((size, _DIMENSIONS), np.float32)
    vectors[indices.to_numpy()] = (
        pc.list_flatten(contexts).to_numpy().reshape(-1, _DIMENSIONS)
    )
    vectors = np.sign(vectors) * np.sqrt(np.abs(vectors))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool(
    texts: pa.Array,
    vectors: np.ndarray,
    frequent_hashes: np.ndarray = _EMPTY_WORD_HASHES,
) -> np.ndarray:
    """Pool each text's word vectors into their mean, standard deviation and three scalar features.

    The scalar features are the norm of the mean, the mean cosine similarity of adjacent words and
    the log of the word count.
    """
    words = _tokenize(texts)
    pooled = np.zeros((len(texts), _POOLED_FEATURE_DIM), np.float32)
    indices_per_text = words.per_text(
        _get_embedding_indices(words.hashes(), frequent_hashes, len(vectors))
    )
    for row, indices in zip(pooled, indices_per_text, strict=True):
        count, (sums, squares), cosine_sum = (
            max(len(indices), 1),
            np.zeros((2, _DIMENSIONS)),
            0.0,
        )
        for start in range(0, len(indices), _WORDS_POOLED_AT_ONCE):
            overlapping = vectors.take(
                indices[start : start + _WORDS_POOLED_AT_ONCE + 1], axis=0
            )
            chunk = overlapping[:_WORDS_POOLED_AT_ONCE]
            sums += np.einsum("ij->j", chunk)
            squares += np.einsum("ij,ij->j", chunk, chunk)
            cosine_sum += np.einsum("ij,ij->", overlapping[1:], overlapping[:-1])
        mean = sums / count
        std = np.sqrt(np.maximum(squares / count - mean**2, 0))
        scalar_features = np.linalg.norm(mean), cosine_sum / count, np.log(count)
        row[:] = np.concatenate([mean, std, scalar_features])
    return pooled


def fit_network(pooled: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on 80% of the examples and calibrate the temperature on the rest."""
    rng = np.random.default_rng(seed)
    input_dim = pooled.shape[1]
    hidden_weights = rng.normal(0, 0.1 / np.sqrt(input_dim), (input_dim, _HIDDEN_UNITS))
    weights = (
        hidden_weights,
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    )
    if not len(labels):
        return Network(np.zeros(input_dim), np.ones(input_dim), weights)

    # Rescale the scalar features so that together they weigh as much as a full pooled vector.
    scale = pooled.std(axis=0) + 1e-3
    scale[-_NUM_NUMERIC_FEATURES:] *= np.sqrt(_NUM_NUMERIC_FEATURES / _DIMENSIONS)
    network = Network(pooled.mean(axis=0), scale, weights)
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    train_indices = np.flatnonzero(~is_holdout)
    output_weights = weights[2]
    optimiser = Adam(weights, rate=0.01, steps=_TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        batch = rng.choice(train_indices, _BATCH_SIZE)
        standardised, hidden, logits = network.layers(pooled[batch])
        error = (sigmoid(logits) - labels[batch]) / _BATCH_SIZE
        hidden_error = np.outer(error, output_weights) * (hidden > 0)
        optimiser.step(
            [
                standardised.T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
                hidden_error.sum(axis=0),
                hidden.T @ error + _WEIGHT_DECAY * output_weights,
                error.sum(keepdims=True),
            ]
        )
    logits = network.layers(pooled[is_holdout])[-1]
    return replace(network, temperature=fit_temperature(logits, labels[is_holdout]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Labels are smoothed as in Platt scaling, to avoid overconfidence on a small separable sample.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )

    def log_loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(1 / 16, 16, 161), key=log_loss))


def _select_texts(docs: DataFrame) -> DataFrame:
    prepare_workers(docs.sparkSession)
    return docs.select(F.make_valid_utf8(text_or_empty()).alias("text"))


def _tokenize(texts: pa.Array) -> Tokens:
    return Tokens.of(texts, by_category(words="LMN", symbols="PS"))


def _get_embedding_indices(
    hashes: np.ndarray, frequent_hashes: np.ndarray, size: int
) -> np.ndarray:
    """Map each word to one of `size` embedding rows: its own if frequent, else its bucket's."""
    vocab_index = (
        pc.index_in(hashes, pa.array(frequent_hashes)).fill_null(-1).to_numpy()
    )
    bucket = (hashes % np.uint64(size - len(frequent_hashes))).astype(np.intp)
    return np.where(vocab_index >= 0, vocab_index, len(frequent_hashes) + bucket)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the word counts of each batch."""
    for batch in batches:
        hash_chunks = [
            _tokenize(batch["text"][chunk]).hashes() for chunk in slices(batch["text"])
        ]
        hashes, counts = np.unique(
            np.concatenate([_EMPTY_WORD_HASHES, *hash_chunks]), return_counts=True
        )
        yield pa.record_batch({"word": hashes.view(np.int64), "times": counts})


def _sum_context_vectors(
    batches: Iterator[pa.RecordBatch], frequent_hashes: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    """Sum neighbouring index vectors within one partition, per frequent word and per bucket."""
    half_dim = _DIMENSIONS // 2
    contexts = np.zeros((size, _DIMENSIONS), np.int64)
    for batch in batches:
        for chunk in slices(batch["text"]):
            words = _tokenize(batch["text"][chunk])
            hashes = words.hashes()
            row_offsets = (
                _get_embedding_indices(hashes, frequent_hashes, size) * _DIMENSIONS
            )
            right_indices = np.delete(
                np.arange(len(hashes)), words.bounds[:-1][words.counts > 0]
            )
            nonzero_dims = (
                splitmix64(hashes).view(np.uint8).reshape(-1, 8)[:, :_NONZEROS]
                % half_dim
            )
            left_word_offsets = row_offsets[right_indices - 1] + half_dim
            right_word_offsets = row_offsets[right_indices]
            for i, dims in enumerate(nonzero_dims.T):
                sign = 1 if i % 2 else -1
                np.add.at(
                    contexts.ravel(), right_word_offsets + dims[right_indices - 1], sign
                )
                np.add.at(
                    contexts.ravel(), left_word_offsets + dims[right_indices], sign
                )
    nonzero_rows = np.flatnonzero(contexts.any(axis=1))
    sums = to_list_array(
        contexts[nonzero_rows].ravel(), [_DIMENSIONS] * len(nonzero_rows)
    )
    yield pa.record_batch({"slot": nonzero_rows, "context": sums})
