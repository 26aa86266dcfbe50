"""Shared test helpers."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.operators.skew import HEAVY_SETTING
from clickmill.sources.schemas import SHOP_TOPIC, TABLES
from clickmill.sources.topic import StoredTopic

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Force the large-data code paths on small inputs: nothing is broadcast and most keys are treated as skewed.
LARGE_DATA_SETTINGS = {HEAVY_SETTING: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: list[tuple], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)
    return str(path)


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all ten input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet(folder / f"{name}.parquet", rows_by_table.pop(name, []), schema)
    assert not rows_by_table, f"no such tables: {list(rows_by_table)}"
    return str(folder)


def ms(timestamp: str) -> int:
    """Convert an ISO timestamp in UTC to epoch milliseconds."""
    return (datetime.fromisoformat(timestamp).replace(tzinfo=UTC) - EPOCH) // timedelta(
        milliseconds=1
    )


def make_message(
    offset: int, partition: int = 0, appended_ms: int = 0, **fields
) -> tuple:
    """Build a topic row whose value is ``fields`` serialized as a JSON object."""
    return (
        offset,
        partition,
        EPOCH + timedelta(milliseconds=appended_ms),
        json.dumps(fields).encode(),
    )


class AppendableTopic(StoredTopic):
    """A stored topic that tests can append messages to."""

    def send(self, *messages: tuple) -> None:
        folder = Path(self.path)
        write_parquet(
            folder / f"{len(list(folder.glob('*')))}.parquet",
            list(messages),
            SHOP_TOPIC,
        )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted so that the order is deterministic."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_data_lines(folder: Path | str) -> list[str]:
    """Read the lines of all part files under ``folder``."""
    return [
        line
        for file in sorted(Path(folder).rglob("part-*"))
        for line in file.read_text().splitlines()
    ]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map each file under ``folder`` to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def computed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed, written or collected inside the block."""
    plans, df_class = [], type(spark.range(0))

    def spy_on(action):
        def wrapper(df, *args):
            plans.append(physical_plan(df))
            return action(df, *args)

        return wrapper

    spies = {
        "checkpoint": spy_on(df_class.checkpoint),
        "collect": spy_on(df_class.collect),
    }
    with patch.multiple(df_class, write=property(spy_on(df_class.write.fget)), **spies):
        yield plans


def run_sql(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against a folder of tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected), strict=True):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted


def assert_matches_sql(df: DataFrame, sql: str, tables: str) -> int:
    """Assert that the columns and rows match DuckDB's result, and return the row count."""
    columns, expected = run_sql(sql, tables)
    assert df.columns == columns
    assert_same_rows(collect_sorted(df), expected)
    return len(expected)
