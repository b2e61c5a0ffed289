"""Small corpora for the text processing tests. All text and PII here is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.builders import create_df, write_parquet

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

SYLLABLES = {
    "north": "ka ri to mu sen ha lo vik da nor",
    "south": "bé que zo ña illa que dor gu ja pe",
    "east": "жи ра ко ну ле ма ст ов ди ть",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "word",
    "Two Words",
    "no\N{NO-BREAK SPACE}break\x85next\x1cfile\N{LINE SEPARATOR}line",
    "nul\x00inside, \N{BYTE ORDER MARK}mark and 'quotes' $1 \\",
    "\N{KELVIN SIGN}elvin İstanbul ΟΔΟΣ straße é\N{COMBINING ACUTE ACCENT}",
    "\U0001f50c\U0001f469\N{ZERO WIDTH JOINER}\U0001f52c 电表读数 ไฟฟ้า",
    "123 456 !!! ???",
    "line\nline\n\n \n \nline\r\nline",
]

LONG_TEXTS = ["a" * 200_000, "7" * 100_000, "again and " * 20_000, "1.2 3-" * 20_000]


def generate_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    """Generate random words in a synthetic language."""
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_low_quality_text(
    rng: random.Random, n_words: int, defect_type: int
) -> str:
    """Generate text with one of four quality defects."""
    words = generate_text(rng, n_words).split()
    variants = [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " ".join(word for word in words[: n_words // 4] for _ in range(4)),
    ]
    return variants[defect_type % len(variants)]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def write_corpus(
    corpus_dir: Path, docs: Iterable[Sequence], labels: Iterable[Sequence] = ()
) -> str:
    write_parquet(corpus_dir / "documents.parquet", DOCUMENTS_SCHEMA, docs)
    write_parquet(corpus_dir / "labels.parquet", LABELS_SCHEMA, labels)
    return str(corpus_dir)
