"""Language identification with support for multilingual documents.

Each word is assumed to come from one language, with a likelihood given by its character n-grams.
Expectation-maximisation (EM) estimates a document's language proportions, and a language is
selected only if its likelihood gain exceeds a penalty. The approach follows Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.corpus import text_or_empty
from wattline.llm.tokens import Tokens, by_category
from wattline.llm.workers import (
    to_list_array,
    prepare_workers,
    slices,
    apply_text_kernel,
)

UNDETERMINED = "und"

# The model stores one float per language and bucket, so this caps its size at 128 MiB.
MOST_LANGUAGES = 512
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_ORDER = 4
_SMOOTHING = 0.1
_EM_STEPS = 10

# Floor the likelihood so a single word, such as a name or loanword, cannot rule out a language.
_MIN_LIKELIHOOD_RATIO = 1e-6


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed n-gram buckets."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def word_likelihoods(self, words: Tokens) -> np.ndarray:
        """Return a (languages, words) likelihood matrix, normalised by each word's maximum."""
        buckets, word_starts = _hash_ngrams(words)
        log_likelihoods = np.stack(
            [
                np.add.reduceat(log_probs.take(buckets).mean(axis=0), word_starts)
                for log_probs in self.log_probabilities
            ]
        )
        return np.exp(
            np.maximum(
                log_likelihoods - log_likelihoods.max(axis=0),
                float(np.log(_MIN_LIKELIHOOD_RATIO)),
            )
        )


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Train a model on n-gram counts from the full text of every document with a non-null `lang`.

    Languages whose texts contain no letters are omitted. Raises `ValueError` if `lang` has more
    than `MOST_LANGUAGES` distinct values.
    """
    lang = F.col("lang").cast("string")
    labelled = docs.filter(lang.isNotNull()).select(
        lang, F.make_valid_utf8(text_or_empty()).alias("text")
    )
    languages = sorted(
        name for (name,) in labelled.select("lang").distinct().take(MOST_LANGUAGES + 1)
    )
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"lang has more than {MOST_LANGUAGES} distinct values")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * _BUCKETS, np.int64)
        for batch in batches:
            lang_offsets = (
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy() * _BUCKETS
            )
            for chunk in slices(batch["text"]):
                words = _tokenize_words(batch["text"][chunk])
                offset_per_word = np.repeat(lang_offsets[chunk], words.counts)
                offset_per_char = np.repeat(
                    offset_per_word, words.ends - words.starts + 1
                )
                np.add.at(counts, (_hash_ngrams(words)[0] + offset_per_char).ravel(), 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    prepare_workers(docs.sparkSession)
    partial_counts = labelled.mapInArrow(count_ngrams, "cell bigint, count bigint")
    cells, totals = partial_counts.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros((len(languages), _BUCKETS), np.float32)
    counts.ravel()[cells.to_numpy()] = totals.to_numpy()
    observed = np.flatnonzero(counts.any(axis=1))
    smoothed = counts[observed] + _SMOOTHING
    return LanguageModel(
        tuple(languages[i] for i in observed),
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Add the `languages` detected in each full text, sorted by descending share of its words.

    `lang_pred` is the top language, and `score` is its share in a mixture of all languages. Each
    additional language must raise the log-likelihood by more than `penalty * log(1 + word count)`.
    Null texts, texts without letters and all texts under an empty model get `und` with score 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        names = pa.array([*broadcast_model.value.languages, UNDETERMINED])
        words = _tokenize_words(texts)
        shares, unconstrained_shares = np.zeros((2, len(names), len(texts)))
        if broadcast_model.value.languages and (has_words := words.counts > 0).any():
            mixtures = _Mixtures(
                broadcast_model.value.word_likelihoods(words), words.counts[has_words]
            )
            shares[:-1, has_words], unconstrained_shares[:-1, has_words] = (
                mixtures.select(penalty)
            )
        top_lang_idx = np.where(
            shares.any(axis=0), shares.argmax(axis=0), len(names) - 1
        )
        lang_idx, text_idx = np.nonzero(shares)
        order = np.lexsort((-shares[lang_idx, text_idx], text_idx))
        detected = pa.record_batch(
            {"lang": names.take(lang_idx), "share": shares[lang_idx, text_idx]}
        )
        return {
            "lang_pred": names.take(top_lang_idx),
            "score": unconstrained_shares[top_lang_idx, np.arange(len(texts))].clip(
                0, 1
            ),
            "languages": to_list_array(
                detected.take(order).to_struct_array(), (shares > 0).sum(axis=0)
            ),
        }

    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return apply_text_kernel(docs, predict_batch, schema)


class _Mixtures:
    """Vectorised language mixture models for a batch of texts, given each text's word count."""

    def __init__(self, likelihoods: np.ndarray, word_counts: np.ndarray):
        self._likelihoods = likelihoods
        self._counts = word_counts
        self._starts = np.cumsum(word_counts) - word_counts

    def select(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shares over its selected languages and over all languages.

        Greedy forward selection starts from the most likely single language. The others are tried
        in descending order of unconstrained share, until the gain no longer exceeds the penalty.
        """
        monolingual_loglik = np.add.reduceat(
            np.log(self._likelihoods), self._starts, axis=1, dtype=np.float64
        )
        unconstrained_shares, _ = self.fit(np.ones(monolingual_loglik.shape))
        best_loglik = monolingual_loglik.max(axis=0)
        shares = (
            np.arange(len(monolingual_loglik))[:, None]
            == monolingual_loglik.argmax(axis=0)
        ).astype(np.float64)
        ranking = np.argsort(-(unconstrained_shares + shares), axis=0, kind="stable")
        active = np.arange(len(best_loglik))
        for candidate in ranking[1:]:
            initial_shares = shares[:, active]
            initial_shares[candidate[active], np.arange(len(active))] = 0.1
            trial_shares, loglik = self._of_texts(active).fit(initial_shares)
            accepted = loglik - best_loglik[active] > penalty * np.log1p(
                self._counts[active]
            )
            active = active[accepted]
            if not active.size:
                break
            shares[:, active], best_loglik[active] = (
                trial_shares[:, accepted],
                loglik[accepted],
            )
        return shares, unconstrained_shares

    def fit(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return the shares and log-likelihoods. Shares initialised to 0 stay at 0."""
        shares = start.astype(np.float32)
        for _ in range(_EM_STEPS):
            joint = np.repeat(shares, self._counts, axis=1)
            joint *= self._likelihoods
            evidence = joint.sum(axis=0)
            joint /= evidence
            shares = np.add.reduceat(joint, self._starts, axis=1)
            shares /= shares.sum(axis=0)
            # Flush tiny shares to zero, since arithmetic on subnormal floats is very slow.
            shares[shares < 1e-12] = 0
        return shares, np.add.reduceat(np.log(evidence), self._starts, dtype=np.float64)

    def _of_texts(self, text_indexes: np.ndarray) -> "_Mixtures":
        word_mask = np.repeat(
            np.isin(np.arange(len(self._counts)), text_indexes), self._counts
        )
        return _Mixtures(
            self._likelihoods.compress(word_mask, axis=1), self._counts[text_indexes]
        )


def _tokenize_words(texts: pa.Array) -> Tokens:
    return Tokens.of(pc.utf8_lower(texts), by_category("L"))


def _hash_ngrams(words: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket per n-gram order and end position, and each word's start position.

    Positions index the letters of the words, with one separator after each word. An n-gram never
    extends back past the separator before its word.
    """
    lengths = words.ends - words.starts + 1
    ends = np.cumsum(lengths)
    code_points = words.points[
        np.arange(lengths.sum()) + np.repeat(words.ends + 1 - ends, lengths)
    ]
    code_points[ends - 1] = 0
    follows_letter = code_points[:-1] != 0
    hashes = np.empty((_MAX_NGRAM_ORDER, len(code_points)), np.uint32)
    prefix_hashes = np.zeros_like(code_points)
    for order, ngram_hashes in enumerate(hashes):
        np.multiply(
            (prefix_hashes ^ code_points) + (order << 24),
            np.uint32(0x9E3779B1),
            out=ngram_hashes,
        )
        np.multiply(
            ngram_hashes[:-1] ^ (ngram_hashes[:-1] >> 15),
            follows_letter,
            out=prefix_hashes[1:],
        )
    return (hashes >> (32 - _BUCKET_BITS)).astype(np.intp), ends - lengths
