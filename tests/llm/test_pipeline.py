"""Test the pipeline on known cases, and every query on edge-case and empty corpora.

The toxic word and email address are synthetic.
"""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tests.builders import collect_sorted_rows, write_parquet
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    write_corpus,
)
from wattline.llm import bpe, queries, winnowing
from wattline.llm.corpus import DOCUMENT_COLUMNS, read_table
from wattline.llm.quality_rules import with_quality_metrics
from wattline.sources.workspace import materialize

PER_DOCUMENT_QUERIES = [
    queries.bpe_round_trip,
    queries.source_mix,
    queries.language_predictions,
    queries.toxicity_scores,
    queries.license_scan,
    queries.quality_verdicts,
    queries.personal_data_spans,
    queries.near_duplicate_groups,
    queries.quality_scores,
]

CONFLICTING_COLUMN_NAMES = "_ Score kept toxic quality size spans n_words held_out root count row token_ids a.b"


def run_all_queries(spark, corpus_dir):
    with ThreadPoolExecutor(4) as pool:
        jobs = [*PER_DOCUMENT_QUERIES, corpus_pipeline.run]
        return list(
            pool.map(lambda query: collect_sorted_rows(query(spark, corpus_dir)), jobs)
        )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    texts = [generate_text(rng, 60) + " zapzap" * (n % 10 == 0) for n in range(200)]
    texts += [
        texts[1],
        f"{texts[2]} more",
        texts[0].removesuffix(" zapzap"),
        "to me@mail.example",
    ]
    rows = [
        (n, text, "north", f"source {n % 2}", len(text)) for n, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(
        tmp_path, rows, [(n, 1, int(n % 10 == 0)) for n in range(150)]
    )

    docs = read_table(spark, corpus_dir, "documents")
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(DOCUMENT_COLUMNS)
        docs = materialize(stage(spark, docs, corpus_dir), name)
        outputs.append(collect_sorted_rows(docs))
    non_toxic, deduplicated, redacted, mixed, _ = outputs
    assert non_toxic == [row for row in rows if "zapzap" not in row[1]]
    assert deduplicated == [row for row in non_toxic if row[0] not in (200, 201)]
    assert redacted == [
        *deduplicated[:-1],
        (203, "to [EMAIL]", "north", "source 1", 10),
    ]

    def count_words(stage_rows, source_prefix):
        return sum(
            len(row[1].split())
            for row in stage_rows
            if row[3].startswith(source_prefix)
        )

    assert count_words(mixed, "source 0") == 2 * count_words(redacted, "source 0")
    assert count_words(mixed, "source") == pytest.approx(
        1.5 * count_words(redacted, "source"), abs=1
    )
    decoded = bpe.Tokenizer(spark, bpe.read_ranks()).decode(docs)
    assert (
        collect_sorted_rows(decoded, "doc_id", "decoded", "lang", "source", "n_chars")
        == mixed
    )


def test_queries_handle_edge_case_rows_and_ignore_extra_columns(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS]
    langs = [None, "north"]
    sources = [None, "", "a"]
    rows = [(n, text, langs[n % 2], sources[n % 3]) for n, text in enumerate(texts)]
    rows += [
        *rows[:5],
        (None, "no id"),
        (None,),
        (3, "an id used twice"),
        (-(2**63), "lowest id"),
    ]
    labels = [
        (3, 1, 0),
        (3, 0, 1),
        (4, None, None),
        (None, 1, 1),
        (5, 1, 0),
        (999, 0, 1),
    ]
    baseline_dir = write_corpus(tmp_path / "plain", rows, labels)
    extra_columns_dir = write_corpus(tmp_path / "wide", rows, labels)
    schema = ", ".join(
        [
            DOCUMENTS_SCHEMA,
            *(f"{name} string" for name in CONFLICTING_COLUMN_NAMES.split()),
        ]
    )
    write_parquet(tmp_path / "wide/documents.parquet", schema, rows)

    results = run_all_queries(spark, baseline_dir)
    assert [len(result) for result in results[:-1]] == [len(rows)] * len(
        PER_DOCUMENT_QUERIES
    )
    assert all(lossless for *_, lossless in results[-1])
    assert run_all_queries(spark, extra_columns_dir) == results


@pytest.mark.parametrize("rows", [[], [(None,), (1, "")]])
def test_queries_handle_corpora_with_no_words(spark, tmp_path, rows):
    *results, tokens = run_all_queries(spark, write_corpus(tmp_path, rows))
    assert [len(result) for result in results] == [len(rows)] * len(
        PER_DOCUMENT_QUERIES
    )
    assert tokens == []


def test_native_operator_plans_have_no_python_udfs_or_shuffles(spark, tmp_path, capsys):
    corpus_dir = write_corpus(tmp_path, [(1, "text")])
    docs = documents(spark, ["text"]).coalesce(1)
    queries.license_scan(spark, corpus_dir).explain()
    queries.personal_data_spans(spark, corpus_dir).explain()
    with_quality_metrics(docs).explain()
    winnowing.with_fingerprints(docs).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
