"""Parse raw timing CSV files, stored as text in a table, into typed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import evaluate_once, map_literal_values
from wattline.policies import LAYOUTS, TIMING_FILE_PREFIXES
from wattline.schemas import TIMING_LINE
from wattline.sources.csv_files import QUOTE_OPTIONS

# Maps each recognized file name to its phase and layout.
_PHASE_AND_LAYOUT_BY_FILE = {
    f"{prefix}{layout.name}.csv": (phase, layout.label)
    for phase, prefix in TIMING_FILE_PREFIXES.items()
    for layout in LAYOUTS
}

# Spark's CSV parser accepts stray quotes and malformed numbers, so validate lines before parsing.
_NAME_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_TIME_PATTERN = r"(?:[0-9]++(?:\.[0-9]++)?)?"
_VALID_LINE_PATTERN = rf'\A(?:{_NAME_PATTERN}),(?:{_TIME_PATTERN}|"{_TIME_PATTERN}")\z'

_CSV_OPTIONS = {**QUOTE_OPTIONS, "lineSep": "\n"}


def parse_timing_files(files_df: DataFrame) -> DataFrame:
    """Parse recognized files into records with source position, raw `line` and, if valid, fields.

    The header and empty lines are skipped but still count toward `line_no`.
    """
    phase_by_file = {
        name: phase for name, (phase, _) in _PHASE_AND_LAYOUT_BY_FILE.items()
    }
    layout_by_file = {
        name: layout for name, (_, layout) in _PHASE_AND_LAYOUT_BY_FILE.items()
    }
    lines_df = (
        files_df.filter(F.col("file_name").isin(*_PHASE_AND_LAYOUT_BY_FILE))
        .select(
            "file_id",
            "run_id",
            map_literal_values("file_name", phase_by_file).alias("phase"),
            map_literal_values("file_name", layout_by_file).alias("layout"),
            F.posexplode(F.split("file_text", r"\r?\n")).alias("index", "line"),
        )
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        .withColumn("is_valid", F.col("line").rlike(_VALID_LINE_PATTERN))
    )
    fields = F.from_csv(
        F.when(F.col("is_valid"), F.col("line")), TIMING_LINE, _CSV_OPTIONS
    )
    return lines_df.withColumn("fields", evaluate_once(fields)).select(
        "file_id",
        (F.col("index") + 1).alias("line_no"),
        "run_id",
        "phase",
        "layout",
        "is_valid",
        "fields.*",
        "line",
    )


def skipped_files(files_df: DataFrame) -> DataFrame:
    """Return the files for which `parse_timing_files` produces no records, with the reason."""
    has_record = F.coalesce(F.col("file_text").rlike(r"\n(?!\r?\n|\z)"), F.lit(False))
    reason = F.when(
        ~F.col("file_name").isin(*_PHASE_AND_LAYOUT_BY_FILE), "unknown name"
    ).when(~has_record, "empty")
    return files_df.select(
        "file_id", "run_id", "file_name", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())
