"""License scanning with ordered signature rules, as built-in expressions inside each row.

A text is reduced to its words, so that case, punctuation and line breaks make no difference.
Each rule is a regex over those words, and runs only on texts that hold one of its keywords.
Where detections overlap, the longer and then the more important one stands.
"""

import json
from collections.abc import Sequence
from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import bind_value
from wattline.llm.arrays import find_match_spans, mark_contained
from wattline.llm.corpus import find_all, text_or_empty, with_struct_fields

# The words of a text in lower case: letters, digits and everything beyond ASCII.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The priority of each section of the rules, in percent of certainty. A denial labels nothing.
PRIORITIES = {
    "denial": 101,
    "identifier": 100,
    "wording": 95,
    "notice": 85,
    "mention": 60,
}

_RULES_SCHEMA = "array<struct<rule: int, label: string, priority: int, keywords: array<string>, regex: string>>"


class Signature(NamedTuple):
    """A regex over words and single blanks. Each of its matches has one of the `keywords`."""

    label: str | None
    priority: int
    keywords: tuple[str, ...]
    pattern: str


def load_default_signatures() -> list[Signature]:
    """The rules of `license_signatures.txt`, in their order."""
    text = (files("wattline.llm") / "license_signatures.txt").read_text(
        encoding="utf-8"
    )
    signatures, priority = [], 0
    for line in text.splitlines():
        if line.startswith("["):
            priority = PRIORITIES[line.strip("[]")]
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            name = None if label == "-" else label
            signatures.append(
                Signature(name, priority, tuple(keywords.split(",")), pattern)
            )
    return signatures


def scan_licenses(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Add each whole text's `n_words`, `detections`, sorted `licenses` and `score`.

    A detection has its `rule` number, `label` and `priority`, and a `start` and exclusive `end`
    in words from 0. It is `suppressed` if it lies inside another, the earlier rule winning on the
    same extent, or else if it overlaps one of higher priority. The others give the `licenses`, and
    the most certain of them the `score`. A null or empty text has no detection and scores 0.
    """
    table = [
        {"rule": number, **rule._asdict(), "regex": f"(?<![^ ])(?:{rule.pattern}) "}
        for number, rule in enumerate(signatures)
    ]
    rules = F.from_json(F.lit(json.dumps(table)), _RULES_SCHEMA)
    keywords = F.array_distinct(F.flatten(rules["keywords"]))

    def gated(found: Column) -> Column:
        some = F.slice(rules, 1, F.when(F.size(found) > 0, len(table)).otherwise(0))
        return F.filter(some, lambda rule: F.arrays_overlap(rule["keywords"], found))

    def scan(words: Column) -> Column:
        active = bind_value(F.array_intersect(words, keywords), gated)
        return bind_value(
            bind_value(active, _detect_licenses),
            lambda detections: _summarize_detections(words, detections),
        )

    # Full lower-casing is much quicker than that of A-Z alone, and parts words at the same places.
    return with_struct_fields(
        docs, bind_value(find_all(F.lower(text_or_empty()), _WORD_PATTERN), scan)
    )


def _detect_licenses(rules: Column) -> Column:
    def count_words(stretch: Column) -> Column:
        return F.octet_length(stretch) - F.octet_length(F.replace(stretch, F.lit(" ")))

    def apply_rules(spaced: Column) -> Column:
        def matches(rule: Column) -> Column:
            about = [rule[name].alias(name) for name in ("rule", "label", "priority")]
            return F.transform(
                find_match_spans(spaced, rule["regex"], count_words),
                lambda at: F.struct(
                    *about, at["start"].alias("start"), at["end"].alias("end")
                ),
            )

        return F.flatten(F.transform(rules, matches))

    words = find_all(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase), _WORD_PATTERN
    )
    spaced = F.when(F.size(rules) > 0, F.concat(F.array_join(words, " "), F.lit(" ")))
    marked = mark_contained(bind_value(spaced, apply_rules), "rule")
    return bind_value(
        marked, lambda detections: _suppress_overlaps(detections, F.size(rules))
    )


def _suppress_overlaps(detections: Column, rule_count: Column) -> Column:
    """A rule's matches never overlap, so fewer than `rule_count` neighbours on each side can."""

    def verdict(detection: Column, is_suppressed: Column) -> Column:
        return detection.withField("suppressed", is_suppressed).dropFields("contained")

    def by_priority(outermost: Column) -> Column:
        def judge(one: Column, at: Column) -> Column:
            near = F.slice(
                outermost, F.greatest(at + 1 - rule_count, F.lit(1)), 2 * rule_count + 1
            )
            beaten = F.exists(
                near,
                lambda other: (other["priority"] > one["priority"])
                & (
                    F.greatest(one["start"], other["start"])
                    < F.least(one["end"], other["end"])
                ),
            )
            return verdict(one, beaten)

        return F.transform(outermost, judge)

    inner = F.filter(detections, lambda one: one["contained"])
    return F.concat(
        bind_value(F.filter(detections, lambda one: ~one["contained"]), by_priority),
        F.transform(inner, lambda one: verdict(one, F.lit(True))),
    )


def _summarize_detections(words: Column, detections: Column) -> Column:
    standing = F.filter(
        detections, lambda one: ~one["suppressed"] & one["label"].isNotNull()
    )
    certainty = F.least(
        F.coalesce(F.array_max(standing["priority"]), F.lit(0)), F.lit(100)
    )
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        detections.alias("detections"),
        F.sort_array(F.array_distinct(standing["label"])).alias("licenses"),
        (certainty / 100).alias("score"),
    )
