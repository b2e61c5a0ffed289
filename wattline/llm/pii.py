"""Finding personal data by weak supervision, with built-in expressions only.

Patterns propose candidate spans, and regex, gazetteer and context labelers vote on each. One pass
over the corpus counts the combinations of votes. From those counts, expectation-maximisation
estimates how reliable each labeler is, and the resulting soft labels train a logistic classifier
of spans (Ratner et al., "Data Programming", 2016). Nobody has to label anything.

A kind has at most five labelers and six traits, so there are only some thousands of combinations
however large the corpus is.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import bind_value
from wattline.llm.arrays import find_match_spans, mark_contained
from wattline.llm.corpus import text_or_empty, with_struct_fields
from wattline.llm.learning import logit, sigmoid
from wattline.llm.pii_labelers import (
    ENTITY_TYPES,
    SPAN_FEATURES,
    EntityType,
    build_labelers,
)

_CONTEXT_CHARS = 48

# A labeler starts as if it had been right this often in so many votes, and always beats chance.
# One that only ever objects starts higher, as it looks for something specific.
_PRIOR_ACCURACY = 0.85
_OBJECTOR_ACCURACY = 0.95
_PRIOR_VOTES = 20
_ACCURACY_RANGE = 0.6, 0.99
_NO_EVIDENCE_PRIOR = 0.1
_EM_STEPS = 100
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class SpanClassifier:
    """The labelers' `accuracies`, a weight per vote, and per kind a bias and a weight per trait."""

    accuracies: dict[str, float]
    vote_weights: list[float]
    trait_weights: list[list[float]]

    def probability(self, candidate: Column) -> Column:
        """The chance that a candidate is personal data; 0 or 1 if its kind has a check."""
        by_kind = F.from_json(F.lit(str(self.trait_weights)), "array<array<double>>")
        by_vote = F.from_json(F.lit(str(self.vote_weights)), "array<double>")
        terms = F.zip_with(
            F.concat(candidate["votes"], candidate["traits"]),
            F.concat(by_vote, by_kind[candidate["rank"]]),
            lambda feature, weight: feature * weight,
        )
        log_odds = F.aggregate(terms, F.lit(0.0), lambda so_far, term: so_far + term)
        return F.coalesce(
            candidate["checked"].cast("double"), 1 / (1 + F.exp(-log_odds))
        )


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit to the candidates of all whole texts. Without any, the labelers vote as equals."""
    candidates = docs.select(F.inline(_find_candidates(text_or_empty())))
    combinations = (
        candidates.groupBy("rank", "checked", "votes", "traits").count().collect()
    )
    combinations.sort(key=repr)
    names = [labeler.name for labeler in build_labelers()]

    def column(name: str, *shape: int) -> np.ndarray:
        return np.array([row[name] for row in combinations], float).reshape(-1, *shape)

    votes = column("votes", len(names))
    counts = column("count")
    only_objects = [
        1 not in (labeler.if_true, labeler.if_false) for labeler in build_labelers()
    ]
    expected = np.where(only_objects, _OBJECTOR_ACCURACY, _PRIOR_ACCURACY)
    accuracies, soft_labels = estimate_accuracies(
        votes, counts, column("checked"), expected
    )
    of_kind = column("rank", 1, 1) == np.arange(len(ENTITY_TYPES))[:, None]
    traits = (of_kind * column("traits", 1, 1 + len(SPAN_FEATURES))).reshape(
        len(votes), len(ENTITY_TYPES) * (1 + len(SPAN_FEATURES))
    )
    # A labeler that seldom voted here keeps half of its say, for texts where it does.
    prior = np.concatenate([logit(accuracies) / 2, np.zeros(traits.shape[1])])
    weights = _fit_logistic(np.hstack([votes, traits]), soft_labels, counts, prior)
    return SpanClassifier(
        dict(zip(names, accuracies.tolist(), strict=True)),
        weights[: len(names)].tolist(),
        weights[len(names) :].reshape(len(ENTITY_TYPES), -1).tolist(),
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, known: np.ndarray, expected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each labeler's accuracy, and each combination's chance of being personal data, by EM.

    `known` is 0 or 1 where a check has settled a combination, and NaN elsewhere.
    """
    accuracies = expected
    for _ in range(_EM_STEPS):
        by_votes = np.where(
            votes.any(axis=1), sigmoid(votes @ logit(accuracies)), _NO_EVIDENCE_PRIOR
        )
        soft_labels = np.where(np.isnan(known), by_votes, known)
        right = (counts * soft_labels) @ (votes > 0) + (counts * (1 - soft_labels)) @ (
            votes < 0
        )
        cast = counts @ (votes != 0)
        accuracies = (right + expected * _PRIOR_VOTES) / (cast + _PRIOR_VOTES)
        accuracies = accuracies.clip(*_ACCURACY_RANGE)
    return accuracies, soft_labels


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add each whole text's `spans`, by kind in the order of `KINDS` and then by start.

    A span has a `kind`, a `start` and exclusive `end` in code points, and a `probability` above
    a half. Spans that passed a check are `certain` and always reported; any other is left out if
    it lies inside another span. A null or empty text has none.
    """
    return with_struct_fields(
        docs, F.struct(_find_pii_spans(text_or_empty(), classifier).alias("spans"))
    )


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace every span in `text` by its kind, as in `[EMAIL]`. Other texts stay as they are."""

    def replace(spans: Column) -> Column:
        def rebuild(characters: Column) -> Column:
            def between(start: Column, end: Column) -> Column:
                kept = F.slice(characters, start + 1, F.greatest(end - start, F.lit(0)))
                return F.array_join(kept, "")

            def piece(span: Column, at: Column) -> Column:
                following = F.coalesce(
                    F.get(spans, at + 1)["start"], F.size(characters)
                )
                mark = F.format_string("[%s]", F.upper(span["kind"]))
                return F.concat(mark, between(span["end"], following))

            head = between(F.lit(0), spans[0]["start"])
            return F.concat(head, F.array_join(F.transform(spans, piece), ""))

        rebuilt = bind_value(F.split(text_or_empty(), ""), rebuild)
        return F.when(F.size(spans) > 0, rebuilt).otherwise(F.col("text"))

    marked = mark_contained(_classify_candidates(text_or_empty(), classifier), "rank")
    outermost = F.filter(marked, lambda span: ~span["contained"])
    return docs.withColumn("text", bind_value(outermost, replace))


def _find_candidates(text: Column) -> Column:
    """Per match of any kind: its extent, the verdict of its check, its votes and its traits."""
    gates = list(dict.fromkeys(kind.gate for kind in ENTITY_TYPES))

    def of_text(bound: Column) -> Column:
        def of_kinds(is_open: Column) -> Column:
            searched = (
                F.when(is_open[gates.index(kind.gate)], bound) for kind in ENTITY_TYPES
            )
            return F.flatten(
                F.array_compact(
                    F.array(*map(_find_candidates_of_kind, ENTITY_TYPES, searched))
                )
            )

        return bind_value(F.array(*map(bound.rlike, gates)), of_kinds)

    return bind_value(text, of_text)


def _find_candidates_of_kind(kind: EntityType, text: Column) -> Column:
    def describe(span: Column) -> Column:
        votes = [
            (
                F.when(labeler.test(span), labeler.if_true).otherwise(labeler.if_false)
                if kind.name in labeler.kinds.split()
                else F.lit(0)
            )
            for labeler in build_labelers()
        ]
        checked = (
            kind.check(span["value"]) if kind.check else F.lit(None).cast("boolean")
        )
        return F.struct(
            F.lit(ENTITY_TYPES.index(kind)).alias("rank"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            checked.alias("checked"),
            F.array(*votes).alias("votes"),
            F.array(
                F.lit(1), *[trait(span).cast("int") for trait in SPAN_FEATURES]
            ).alias("traits"),
        )

    return F.transform(
        bind_value(find_match_spans(text, kind.pattern), _trim_context), describe
    )


def _trim_context(spans: Column) -> Column:
    """Shorten the text around each span. Its cue may stand inside the candidate before it."""

    def with_context(span: Column, at: Column) -> Column:
        before = F.concat_ws("", F.get(spans, at - 1)["value"], span["before"])
        near = span.withField("before", F.right(before, F.lit(_CONTEXT_CHARS)))
        return near.withField("after", F.left(span["after"], F.lit(_CONTEXT_CHARS)))

    return F.transform(spans, with_context)


def _classify_candidates(text: Column, classifier: SpanClassifier) -> Column:
    def judge(candidate: Column) -> Column:
        return F.struct(
            *[candidate[name].alias(name) for name in ("rank", "start", "end")],
            F.lit([kind.name for kind in ENTITY_TYPES])[candidate["rank"]].alias(
                "kind"
            ),
            classifier.probability(candidate).alias("probability"),
            candidate["checked"].isNotNull().alias("certain"),
        )

    return F.filter(
        F.transform(_find_candidates(text), judge),
        lambda span: span["probability"] > 0.5,
    )


def _find_pii_spans(text: Column, classifier: SpanClassifier) -> Column:
    marked = mark_contained(_classify_candidates(text, classifier), "rank")
    reported = F.filter(marked, lambda span: span["certain"] | ~span["contained"])
    return F.transform(
        F.sort_array(reported), lambda span: span.dropFields("rank", "contained")
    )


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Weighted logistic regression by Newton's method, under a unit normal around `prior`."""
    weights = np.zeros(len(prior))
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + weights - prior
        curvature = (features.T * counts * predicted * (1 - predicted)) @ features
        weights -= np.linalg.solve(curvature + np.eye(len(prior)), gradient)
    return weights
