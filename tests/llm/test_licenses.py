"""Test license rules with generated examples, handwritten overlaps and a brute-force reference."""

import random
import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.builders import collect_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, write_corpus
from wattline.llm.licenses import Signature, scan_licenses, load_default_signatures
from wattline.llm.queries import license_scan

SIGNATURES = load_default_signatures()
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

NOTICES = {
    "// SPDX-License-Identifier: MIT-0": (["mit-0"], 1.0),
    "Released under the MIT\n * License.": (["mit"], 0.85),
    "Licensed under the Apache License, Version 2.0.": (["apache-2.0"], 0.85),
    "the GNU Lesser General Public License": (["lgpl"], 0.6),
    "GPLv2 or CC BY-NC-SA 4.0": (["cc-by-nc-sa-4.0", "gpl-2.0"], 0.85),
    "This is not licensed under the MIT license.": ([], 0.0),
    "Submit licenses to the general. Tous droits réservés.": (
        ["all-rights-reserved"],
        0.6,
    ),
}


def generate_pattern_examples(pattern):
    examples = set()

    @settings(max_examples=12, database=None, derandomize=True, phases=[Phase.generate])
    @given(
        st.from_regex(
            pattern, fullmatch=True, alphabet=set(pattern) - set("()[]{}|?^+,")
        )
    )
    def collect(example):
        examples.add(example)

    collect()
    return sorted(examples)


def reference_license_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in PHRASES.items()
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    match_range = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        *match_range,
        ",".join(sorted({label for _, label in matches})),
    )


def test_keyword_prefilter_has_no_false_negatives(spark):
    cases = [
        (n, text)
        for n, rule in enumerate(SIGNATURES)
        for text in generate_pattern_examples(rule.pattern)
    ]
    scanned = scan_licenses(
        documents(spark, [f"see {text}." for _, text in cases]), SIGNATURES
    )
    assert len(SIGNATURES) > 200
    for (rule_index, text), (detections,) in zip(
        cases, collect_rows(scanned, "detections"), strict=True
    ):
        assert (rule_index, 1) in {
            (detection["rule"], detection["start"]) for detection in detections
        }, text


def test_selects_most_specific_license_match(spark):
    scanned = scan_licenses(documents(spark, NOTICES), SIGNATURES)
    assert collect_rows(scanned, "licenses", "score") == list(NOTICES.values())


def test_resolves_overlaps_by_containment_then_order_then_priority(spark):
    rules = {
        "inner": (90, "b"),
        "first": (50, "a b c"),
        "twin": (70, "a b c"),
        "weak": (40, "c d"),
    }
    rules |= {"peer": (50, "x a"), "apart": (10, "e")}
    signatures = [
        Signature(name, priority, ("a",), regex)
        for name, (priority, regex) in rules.items()
    ]
    scanned = scan_licenses(documents(spark, ["x a b c d e", "b c d e"]), signatures)
    assert collect_rows(scanned, "licenses") == [(["apart", "first", "peer"],), ([],)]


def test_base_phrase_counts_match_reference_scan(spark, tmp_path):
    rng = random.Random(1)
    words = "MIT mit license LICENSE License apache general public lesser gnu not licensé MİT 2"
    texts = [*EDGE_CASE_TEXTS, "MIT license, " * 20_000]
    for _ in range(300):
        sampled_words = rng.choices(words.split(), k=rng.randrange(60))
        texts.append(
            "".join(
                word + rng.choice([" ", " ", "-\n", "_", "\xa0"])
                for word in sampled_words
            )
        )
    result = collect_sorted_rows(
        license_scan(spark, write_corpus(tmp_path, enumerate(texts)))
    )
    for text, (_, *base_stats, labels, score) in zip(texts, result, strict=True):
        assert tuple(base_stats) == reference_license_scan(text)
        assert set(base_stats[-1].split(",")) <= {"", *labels.split(",")}
        assert 0 <= score <= 1
