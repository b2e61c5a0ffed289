"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from tests.builders import create_df, collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from wattline.llm import minhash
from wattline.llm.corpus import read_table
from wattline.llm.queries import near_duplicate_groups
from wattline.llm.shingles import SimilarityConfig
from wattline.plans import keys


def get_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_duplicate_groups(rows):
    shingle_sets = [
        (doc_id, set(map(hash, get_shingles(text)))) for doc_id, text in rows
    ]
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        if (overlap := len(left_set & right_set)) and 4 * overlap >= 3 * (
            len(left_set) + len(right_set) - overlap
        ):
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sorted(
        (n, len(shingles), roots[n], roots[n] == n) for n, shingles in shingle_sets
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng, 1, "south")
    return " ".join(words)


def test_sample_groups_match_all_pairs_reference(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    rows = collect_rows(read_table(spark, sf_dir, "documents"), "doc_id", "text")
    assert collect_sorted_rows(
        near_duplicate_groups(spark, sf_dir)
    ) == reference_duplicate_groups(rows)


@pytest.mark.parametrize("block_weight", [9_000, 500_000])
def test_groups_match_reference_for_chains_templates_and_clusters_near_threshold(
    spark, monkeypatch, block_weight
):
    monkeypatch.setattr(keys, "_MOST_BROADCAST_ROWS", block_weight // 100)
    rng = random.Random(block_weight)
    original = generate_text(rng, 120)
    template = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *chain,
        *[original] * 30,
        *EDGE_CASE_TEXTS * 2,
        *LONG_TEXTS,
        original.upper(),
    ]
    texts += [apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(120)]
    texts += [f"{template} {generate_text(rng, rng.randint(4, 30))}" for _ in range(80)]
    rng.shuffle(texts)
    result = minhash.near_duplicates(documents(spark, texts), block_weight=block_weight)
    assert collect_sorted_rows(result) == reference_duplicate_groups(enumerate(texts))


def test_large_clusters_below_threshold_skip_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(1)
    original_compare = minhash._compare
    probe_ids_per_call = []

    def spy_compare(members, *args):
        probe_ids_per_call.append(
            {
                doc_id
                for (doc_id,) in collect_rows(members.filter("is_prober"), "doc_id")
            }
        )
        return original_compare(members, *args)

    def append_words(template, prefix, n_words):
        return " ".join([template, *(f"{prefix}x{i}" for i in range(n_words))])

    template = generate_text(rng, 104)
    long_template = generate_text(rng, 204)
    texts = [append_words(template, n, 20 + n % 20) for n in range(300)]
    texts += [
        append_words(append_words(long_template, f"version{n % 2}", 40), f"copy{n}", 1)
        for n in range(200)
    ]
    monkeypatch.setattr(minhash, "_compare", spy_compare)
    result = collect_sorted_rows(minhash.near_duplicates(documents(spark, texts)))
    assert result == reference_duplicate_groups(enumerate(texts))
    assert sum(is_kept for *_, is_kept in result) == 302
    assert len(probe_ids_per_call[-1]) < 10


def test_similarity_bound_retains_both_documents_of_every_matching_pair(spark):
    rng = random.Random(1)
    members = []
    shingle_sets = []
    for doc_id in range(2000):
        pivot = doc_id // 5
        root = doc_id - (doc_id % 5 == 1)
        members.append((pivot, doc_id, root))
        for _ in range(1 + (doc_id % 7 == 0)):
            shingles = rng.sample(range(12 * pivot, 12 * pivot + 12), rng.randint(3, 9))
            shingle_sets.append((doc_id, len(shingles), shingles))
    candidates = minhash._filter_by_similarity_bound(
        create_df(spark, "pivot bigint, doc_id bigint, root bigint", members),
        spark.createDataFrame(
            shingle_sets, "doc_id bigint, n_shingles bigint, shingles array<bigint>"
        ),
        percent=75,
    )
    matched_ids = {
        doc_id
        for (left_id, _, left_set), (right_id, _, right_set) in combinations(
            shingle_sets, 2
        )
        if left_id // 5 == right_id // 5 and members[left_id][2] != members[right_id][2]
        if 4 * len({*left_set} & {*right_set}) >= 3 * len({*left_set, *right_set})
        for doc_id in (left_id, right_id)
    }
    candidate_ids = [doc_id for (doc_id,) in collect_rows(candidates, "doc_id")]
    assert set() < matched_ids <= set(candidate_ids)
    assert len(set(candidate_ids)) == len(candidate_ids) < len(members)


def test_jaccard_threshold_is_inclusive_at_75_percent(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    texts = [
        make_text(f"{n}x", size)
        for n in range(100)
        for size in (100, 75 if n % 2 else 74)
    ]
    result = collect_sorted_rows(minhash.near_duplicates(documents(spark, texts)))
    assert [doc_id for doc_id, *_, is_kept in result if not is_kept] == list(
        range(3, 200, 4)
    )


def test_duplicate_ids_merge_groups_and_null_ids_stay_ungrouped(spark):
    rows = [
        (1, "a b"),
        (5, "A  b"),
        (5, "c"),
        (3, "c"),
        (1, "a b"),
        (None, "c"),
        *[(9, None)] * 2,
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
    assert collect_sorted_rows(minhash.near_duplicates(docs).distinct()) == [
        (None, 1, None, True),
        (1, 1, 1, True),
        (3, 1, 1, False),
        (5, 1, 1, False),
        (9, 0, 9, True),
    ]
    deduplicated = minhash.drop_near_duplicates(docs)
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, "c"),
        (1, "a b"),
        (9, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(minhash.drop_near_duplicates(documents(spark, []))) == []


def test_rejects_signature_too_short_for_recall_guarantee():
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(percent=20).least_collisions(32)
