"""Toxicity scoring with a classifier chain: one logistic model per category, in a fixed order.

Each model takes a document's features and the probabilities of the preceding categories (Read et
al., "Classifier Chains for Multi-label Classification", 2009). Training uses out-of-fold
probabilities, so later classifiers learn how reliable those inputs are on unseen documents.

A feature (`cue`) is a word or word prefix that is significantly more frequent in some category.
Its value (`strength`) grows with its relative term frequency, since a long text contains a few
features by chance, but has a lower bound so that length cannot mask abuse. Every term that
qualifies is selected.

A group of exact or near-duplicates counts as one document in both feature selection and training.
Otherwise every ordinary word in a heavily duplicated text would appear significant.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.corpus import (
    MAX_EXAMPLES,
    find_all,
    sample_labelled_docs,
    text_or_empty,
)
from wattline.llm.learning import Adam, logit, sigmoid
from wattline.llm.minhash import near_duplicates
from wattline.llm.tokens import Tokens, by_category
from wattline.llm.workers import to_list_array, apply_text_kernel
from wattline.sources.workspace import materialize

# Keywords that assign abuse categories to documents that annotators have already labelled toxic.
CATEGORY_WORDS = {
    "profanity": "arse asshole bastard bitch bullshit crap damn fuck fucking piss shit",
    "threat": "beat burn choke destroy hurt kill murder punch shoot stab strangle",
    "contempt": "disgusting filth garbage hate parasite scum subhuman trash vermin vile worthless",
    "insult": "clown coward dumb fool idiot imbecile jerk loser moron pathetic stupid ugly",
}

_STEM_LENGTHS = (3, 5, 7)
_MIN_FEATURE_WEIGHT = 0.25
_SATURATION_DENSITY = 0.005

# A feature's G statistic must reach the critical value for p = 0.00001. The category's odds given
# the feature must also be at least twice the base odds of the most common category. Otherwise
# every word in the language of a rare category would be selected.
_MIN_ASSOCIATION_SCORE = 19.5
_MIN_LIFT = 2.0

_L1_PENALTY = 0.01
_L2_PENALTY = 0.003
_TRAINING_STEPS = 150


class _SparseFeatures(NamedTuple):
    """A sparse document-feature matrix in coordinate (COO) format.

    `share` is each document's sample weight in training: 1 / the size of its duplicate group.
    """

    document: np.ndarray
    cue: np.ndarray
    strength: np.ndarray
    share: np.ndarray | float = 1.0


@dataclass(frozen=True)
class Link:
    """A logistic model. `dense` holds the intercept, then the weights of preceding categories."""

    sparse: np.ndarray
    dense: np.ndarray

    def predict(self, hits: _SparseFeatures, earlier: np.ndarray) -> np.ndarray:
        sparse_logits = np.bincount(
            hits.document, self.sparse[hits.cue] * hits.strength, len(earlier)
        )
        return sigmoid(sparse_logits + np.einsum("ij,j->i", earlier, self.dense))


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain: sorted feature hashes (`cues`) and one classifier per category (`links`)."""

    categories: tuple[str, ...]
    cues: np.ndarray
    links: tuple[Link, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities with one row per text and one column per category."""
        features = _extract_features(texts, self.cues)
        dense_features = np.ones((len(texts), 1))
        for classifier in self.links:
            dense_features = np.column_stack(
                [dense_features, classifier.predict(features, dense_features)]
            )
        return dense_features[:, 1:]


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityChain:
    """Train a classifier chain ending in `toxic` when that is the only label available.

    Uses at most `max_examples` labelled documents and derives the preceding category labels from
    `CATEGORY_WORDS`. With per-category labels, call `fit_classifier_chain` instead.
    """
    examples = sample_labelled_docs(docs, labels, ["toxic"], max_examples)
    return fit_classifier_chain(
        with_category_labels(examples, CATEGORY_WORDS), [*CATEGORY_WORDS, "toxic"]
    )


def with_category_labels(
    examples: DataFrame, category_words: Mapping[str, str]
) -> DataFrame:
    """Add a label per category: 1 if the document is `toxic` and contains a category keyword."""
    words = find_all(F.lower(text_or_empty()), r"\p{L}+")

    def build_label(keywords: str) -> Column:
        return (
            (F.col("toxic") == 1) & F.arrays_overlap(words, F.lit(keywords.split()))
        ).cast("int")

    return examples.withColumns(
        {name: build_label(keywords) for name, keywords in category_words.items()}
    )


def fit_classifier_chain(
    examples: DataFrame, categories: Sequence[str], *, folds: int = 5
) -> ToxicityChain:
    """Fit a chain on `sample_labelled_docs` output with one label per category, in that order.

    A category without positive examples, as in an empty sample, is never predicted.
    """
    examples = examples.select("doc_id", "text", F.array(*categories).alias("labels"))
    examples = _with_duplicate_groups(materialize(examples, "examples"))
    vocabulary = _select_features(examples, len(categories))

    def vectorize(texts: pa.Array) -> dict[str, pa.Array]:
        matrix = _extract_features(texts, vocabulary)
        sizes = np.bincount(matrix.document, minlength=len(texts))
        return {
            "cue": to_list_array(matrix.cue, sizes),
            "strength": to_list_array(matrix.strength, sizes),
        }

    train_data = apply_text_kernel(
        examples, vectorize, "cue array<bigint>, strength array<double>"
    )
    train_data = train_data.drop("text").toArrow().sort_by("doc_id")
    features = _SparseFeatures(
        pc.list_parent_indices(train_data["cue"]).to_numpy(),
        *(pc.list_flatten(train_data[name]).to_numpy() for name in ("cue", "strength")),
        share=1 / train_data["copies"].to_numpy(),
    )
    labels = (
        pc.list_flatten(train_data["labels"]).to_numpy().reshape(-1, len(categories))
    )
    # Keep duplicates in the same fold to avoid leakage into the out-of-fold predictions.
    fold_ids = np.unique(train_data["group"].to_numpy(), return_inverse=True)[1] % folds
    dense_features = np.ones((len(labels), 1))
    classifiers = []
    for target in labels.T:
        classifiers.append(
            _fit_link(
                features,
                dense_features,
                target,
                np.ones(len(labels), bool),
                len(vocabulary),
            )
        )
        out_of_fold = np.zeros(len(labels))
        for fold in range(folds if len(classifiers) < len(categories) else 0):
            classifier = _fit_link(
                features, dense_features, target, fold_ids != fold, len(vocabulary)
            )
            out_of_fold[fold_ids == fold] = classifier.predict(
                features, dense_features
            )[fold_ids == fold]
        dense_features = np.column_stack([dense_features, out_of_fold])
    return ToxicityChain(tuple(categories), vocabulary, tuple(classifiers))


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Add per-category probabilities (`categories`), the last one as `score`, and a `toxic` flag.

    Texts are scored in full. A null or empty text is scored like any text with no features.
    """

    def score_batch(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        probs = list(chain.predict(texts).T)
        category_probs = pa.StructArray.from_arrays(probs, chain.categories)
        return {
            "score": probs[-1],
            "toxic": probs[-1] >= threshold,
            "categories": category_probs,
        }

    fields = ", ".join(f"`{name}`: double" for name in chain.categories)
    schema = f"score double, toxic boolean, categories struct<{fields}>"
    return apply_text_kernel(docs, score_batch, schema)


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that `score_toxicity` flags as toxic, keeping only the input columns."""
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    return (
        score_toxicity(nested_df, chain, threshold)
        .filter(~F.col("toxic"))
        .select("row.*")
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of each word and proper prefix, in order, and word counts."""
    words = Tokens.of(pc.utf8_lower(texts), by_category("LMN"))
    hashes = np.column_stack(
        [words.hashes(), *(words.hashes(n) + n for n in _STEM_LENGTHS)]
    )
    word_idx, variant_idx = np.nonzero(
        (words.ends - words.starts)[:, None] > [0, *_STEM_LENGTHS]
    )
    doc_idx = np.repeat(np.arange(len(texts)), words.counts)
    return doc_idx[word_idx], hashes[word_idx, variant_idx].view(np.int64), words.counts


def _extract_distinct_terms(texts: pa.Array) -> dict[str, pa.Array]:
    doc_idx, terms, _ = _extract_terms(texts)
    terms_per_doc = np.split(terms, np.searchsorted(doc_idx, np.arange(1, len(texts))))
    distinct_terms = list(map(pc.unique, terms_per_doc))
    return {
        "terms": to_list_array(
            pa.concat_arrays(distinct_terms), list(map(len, distinct_terms))
        )
    }


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> _SparseFeatures:
    doc_idx, terms, word_counts = _extract_terms(texts)
    term_idx = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    pairs, counts = np.unique(
        doc_idx[term_idx >= 0] * len(vocabulary) + term_idx[term_idx >= 0],
        return_counts=True,
    )
    rows, cols = np.divmod(pairs, max(len(vocabulary), 1))
    density = np.minimum(counts / word_counts[rows] / _SATURATION_DENSITY, 1)
    return _SparseFeatures(
        rows, cols, _MIN_FEATURE_WEIGHT + (1 - _MIN_FEATURE_WEIGHT) * density
    )


def _with_duplicate_groups(examples: DataFrame) -> DataFrame:
    """Add each example's `group` of exact and near-duplicates, and the group size as `copies`."""
    join_key = F.xxhash64("doc_id")
    members = near_duplicates(examples.select(join_key.alias("doc_id"), "text"))
    members = materialize(
        members.select("doc_id", "component_id").toDF("key", "group"), "members"
    )
    group_sizes = members.groupBy("group").agg(F.count("*").alias("copies"))
    groups = materialize(
        members.distinct().join(F.broadcast(group_sizes), "group"), "groups"
    )
    return examples.join(F.broadcast(groups), join_key == F.col("key")).drop("key")


def _select_features(examples: DataFrame, categories: int) -> np.ndarray:
    """Return the sorted hashes of all terms significantly associated with any category.

    A term counts once per duplicate group, with the majority labels of the members containing it.
    """

    def explode_terms(df: DataFrame) -> DataFrame:
        terms_df = apply_text_kernel(df, _extract_distinct_terms, "terms array<bigint>")
        return terms_df.select("group", F.explode("terms").alias("term"), "labels")

    labels = [F.col("labels")[i] for i in range(categories)]
    majority_labels = F.array(
        *[(F.avg(label) >= 0.5).cast("int") for label in labels]
    ).alias("labels")
    positives = [F.sum(label).alias(f"positives_{i}") for i, label in enumerate(labels)]
    n_groups, *totals = (
        examples.groupBy("group")
        .agg(majority_labels)
        .agg(F.count("*"), *positives)
        .first()
    )
    base_rates = [((total or 0) + 0.5) / (n_groups + 1) for total in totals]
    min_odds = _MIN_LIFT * max(base_rates) / (1 - max(base_rates))
    group_terms = (
        explode_terms(examples.filter("copies > 1"))
        .groupBy("group", "term")
        .agg(majority_labels)
    )
    term_counts = (
        explode_terms(examples.filter("copies = 1")).union(group_terms).groupBy("term")
    )
    term_counts = term_counts.agg(F.count("*").alias("seen"), *positives)
    doc_freq = F.col("seen")

    def g_statistic(i: int) -> Column:
        n_pos = F.col(f"positives_{i}")
        rate = base_rates[i]
        n_neg = doc_freq - n_pos + 1e-9
        log_ratio = n_pos * F.log(n_pos / doc_freq / rate) + n_neg * F.log(
            n_neg / doc_freq / (1 - rate)
        )
        return F.when(n_pos / n_neg >= min_odds, 2 * log_ratio)

    max_score = F.array_max(F.array(*map(g_statistic, range(categories))))
    selected_df = term_counts.filter(
        (doc_freq > 1) & (max_score >= _MIN_ASSOCIATION_SCORE)
    )
    return np.sort(selected_df.select("term").toArrow()["term"].to_numpy())


def _fit_link(
    hits: _SparseFeatures,
    earlier: np.ndarray,
    wanted: np.ndarray,
    used: np.ndarray,
    cue_count: int,
) -> Link:
    """Fit a logistic regression with sparse, non-negative weights on the rows marked `used`."""
    classifier = Link(np.zeros(cue_count), np.zeros(earlier.shape[1]))
    sample_weights = used * hits.share
    classifier.dense[0] = logit(
        (wanted @ sample_weights + 0.01) / (sample_weights.sum() + 1)
    )
    optimiser = Adam(
        [classifier.sparse, classifier.dense], rate=0.5, steps=_TRAINING_STEPS
    )
    for _ in range(_TRAINING_STEPS if wanted[used].any() else 0):
        error = (classifier.predict(hits, earlier) - wanted) * sample_weights
        sparse_grad = np.bincount(
            hits.cue, error[hits.document] * hits.strength, cue_count
        )
        dense_grad = error @ earlier
        dense_grad[1:] += _L1_PENALTY + _L2_PENALTY * classifier.dense[1:]
        optimiser.step(
            [sparse_grad + _L1_PENALTY + _L2_PENALTY * classifier.sparse, dense_grad]
        )
        classifier.sparse.clip(min=0, out=classifier.sparse)
        classifier.dense[1:].clip(min=0, out=classifier.dense[1:])
    return classifier
