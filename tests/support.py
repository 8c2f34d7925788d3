"""Helpers for building small test tables and comparing Spark results with reference SQL."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerwatch.model import DAY, MONEY, OPEN_END, SCHEMAS, TIME

INPUT_TABLES = [name for name in SCHEMAS if name != "rep_fraud"]
OPEN_END_ISO = OPEN_END.isoformat()
HEADER = "id;time;amount;card;type;result;terminal"

_PARSERS_BY_TYPE = {
    DAY: date.fromisoformat,
    TIME: datetime.fromisoformat,
    MONEY: Decimal,
}


def sample_dir(scale: str) -> str:
    """Return the sample dataset directory for a scale factor such as 'sf0.001'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def typed_rows(table_name: str, rows: Iterable[Sequence]) -> list[tuple]:
    """Parse the date, timestamp and decimal values in each row using the table's schema."""
    parsers = [_PARSERS_BY_TYPE.get(field.dataType) for field in SCHEMAS[table_name]]

    def parse_value(parser, value):
        return parser(str(value)) if parser and value is not None else value

    return [
        tuple(parse_value(*pair) for pair in zip(parsers, row, strict=True))
        for row in rows
    ]


def make_payment(
    trans_id: str | None,
    time: str | None,
    card: str | None = "K",
    amount: object = 10,
    result: str | None = "SUCCESS",
    terminal: str | None = "A",
) -> tuple:
    """Build a payment row. The date defaults to 2024-03-01 if `time` omits it."""
    timestamp = f"2024-03-01 {time}" if time and "-" not in time else time
    return trans_id, timestamp, card, "PAYMENT", amount, result, terminal


def make_open_version(*values, effective_from: str = "2020-01-01") -> tuple:
    """Build an open-ended SCD2 row with the given key and attributes."""
    return *values, effective_from, OPEN_END_ISO, 0


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    records = [
        dict(zip(SCHEMAS[table_name].names, row))
        for row in typed_rows(table_name, rows)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_table(
    actual: DataFrame, table_name: str, expected: Iterable[Sequence]
) -> None:
    assert_rows(actual, typed_rows(table_name, expected))


def _row_counts(rows: Iterable[Sequence]) -> Counter:
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = _row_counts(to_rows(actual))
    expected_counts = _row_counts(expected)
    missing = list((expected_counts - actual_counts).items())
    extra = list((actual_counts - expected_counts).items())
    assert not (
        missing or extra
    ), f"{len(missing)} missing, such as {missing[:3]}; {len(extra)} surplus: {extra[:3]}"


def assert_matches_sql(actual: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query's result in DuckDB."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, to_rows(expected))
