"""Helpers for building small test tables and collecting DataFrames as Python values."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wattline import schemas
from wattline.sources.tables import KeyedTable

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, padding rows that are shorter than the schema with nulls."""
    fields = dict(field.split() for field in schema.split(", "))
    records = [dict(zip(fields, row, strict=False)) for row in rows]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def write_parquet(path: Path, schema: str, rows: Iterable[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)
    return str(path)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def readings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Readings from (meter_id, ts, power, voltage, amperage, frequency, energy)."""
    return create_df(spark, schemas.READINGS, rows)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        collect_rows(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def make_payload(
    meter_id: object, timestamp: object, power: object = 100.0, **overrides: object
) -> bytes:
    """Serialize a reading in the JSON format that publishers send."""
    if isinstance(timestamp, datetime):
        timestamp = timestamp.isoformat()
    defaults = {
        "power": power,
        "voltage": 230.0,
        "current": 0.43,
        "frequency": 50.0,
        "energy": 1.5,
    }
    return json.dumps(
        {"meter_id": meter_id, "timestamp": timestamp, **defaults, **overrides}
    ).encode()


def list_data_files(table: KeyedTable) -> set[Path]:
    """Return the Parquet data files of a table on the local file system."""
    return set(Path(table.path).glob("chunk=*/*.parquet"))


def read_csv_lines(directory: Path | str) -> list[str]:
    """Return the header, then the records of a directory's CSV files in filename order."""
    files = [
        path.read_text().splitlines() for path in sorted(Path(directory).glob("*.csv"))
    ]
    return files[0][:1] + [line for lines in files for line in lines[1:]]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
