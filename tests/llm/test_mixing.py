"""Test source mixing against hand-computed targets and expected block contents."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, collect_rows, collect_sorted_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA
from wattline.llm import mixing
from wattline.llm.queries import build_standard_mix

WEIGHTS_SCHEMA = "source string, weight int"


def make_numbered_words(doc_id, count):
    return " ".join(f"{doc_id}/{i}" for i in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["small", "other", None]
    rows = [
        (n, make_numbered_words(n, rng.randrange(60)), None, sources[n % 9])
        for n in range(300)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


@pytest.fixture(scope="module")
def mix(spark, docs):
    packing = mixing.pack_documents(docs, mixing.word_count())
    weights = create_df(
        spark, WEIGHTS_SCHEMA, [("hot", 3), ("small", 9), (None, 1), ("absent", 5)]
    )
    targets = mixing.allocate_token_targets(
        packing.sources, weights, volume=0.9, max_epochs=2
    )
    return mixing.plan_mix(packing, targets, block_length=8, shard_blocks=6)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 100, "é": 700, None: 190}
    rows = [
        (n, make_numbered_words(n, sizes[source]), None, source)
        for n, source in enumerate(sizes)
    ]
    rows += [(7, None, None, "a"), (8, " ", None, "é")]
    assert collect_sorted_rows(
        build_standard_mix(create_df(spark, DOCUMENTS_SCHEMA, rows)).usage()
    ) == [
        (0, 10, 10, 20, 20, "B"),
        (1, 100, 100, 200, 200, "a"),
        (2, 700, 700, 900, 900, "é"),
        (3, 190, 190, 380, 380, None),
        (7, 0, 100, 200, 0, "a"),
        (8, 0, 700, 900, 0, "é"),
    ]


def test_sources_meet_targets_without_exceeding_max_epochs(mix):
    usage = mix.usage().toPandas().fillna({"source": "null"})
    by_source = usage.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "sum"}
    )
    assert (usage["taken"] <= 2 * usage["size"]).all()
    assert np.allclose(by_source["taken"], by_source["target"], atol=0.5)
    assert by_source["target"].sum() == pytest.approx(0.9 * usage["size"].sum())
    assert by_source["target"]["hot"] == pytest.approx(3 * by_source["target"]["null"])
    assert by_source["target"]["small"] == 2 * by_source["size"]["small"]
    assert by_source["taken"]["other"] == 0


def test_blocks_and_documents_contain_exactly_the_sampled_words(docs, mix):
    blocks = collect_sorted_rows(mix.blocks(docs, F.split("text", " ")))
    word_counts = Counter(word for *_, tokens in blocks for word in tokens)
    words_per_doc = Counter(int(word.split("/")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(dict(collect_rows(mix.usage(), "doc_id", "taken")))
    assert sum(len(tokens) != 8 for *_, tokens in blocks) <= 5
    texts = collect_rows(mix.documents(docs), "text")
    assert Counter(word for (text,) in texts for word in text.split()) == word_counts

    hot_source_counts = [
        count for word, count in word_counts.items() if int(word.split("/")[0]) % 9 < 6
    ]
    assert set(hot_source_counts) == {1}
    shard_sizes = Counter(shard for shard, *_ in blocks)
    assert [block[:2] for block in blocks] == [
        (s, n) for s in shard_sizes for n in range(shard_sizes[s])
    ]
    assert set(shard_sizes.values()) <= {5, 6, 7}


def test_mix_is_independent_of_partitioning_and_counts_duplicate_rows(docs):
    with_duplicates = docs.union(docs.limit(20)).union(
        docs.limit(9).withColumn("doc_id", F.lit(None))
    )
    first, second = (
        build_standard_mix(with_duplicates.repartition(n_partitions))
        for n_partitions in (1, 5)
    )
    usage = collect_sorted_rows(first.usage())
    assert usage == collect_sorted_rows(second.usage())
    assert len(usage) == 329
    texts = collect_rows(first.documents(with_duplicates), "text")
    assert sum(len(text.split()) for (text,) in texts) == sum(row[4] for row in usage)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_permute_returns_valid_permutation_for_each_key(size):
    permutations = [
        mixing.permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or permutations[0] != permutations[1]
