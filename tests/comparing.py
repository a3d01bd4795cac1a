"""Helpers for comparing a job's output with its DuckDB reference query."""

from __future__ import annotations

from contextlib import suppress
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def get_latest_table_paths(data_dir: str | Path) -> dict[str, Path]:
    """Map table names to paths, with later completed releases overriding earlier versions."""
    releases = sorted(
        marker.parent for marker in Path(data_dir).glob("releases/*/_SUCCESS")
    )
    search_dirs = [Path(data_dir), *releases]
    return {
        path.stem: path
        for directory in search_dirs
        for path in directory.glob("*.parquet")
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in get_latest_table_paths(data_dir).values():
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order, with a float tolerance of 1e-9."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert actual.schema == expected.schema
    pd.testing.assert_frame_equal(
        actual.to_pandas(), expected.to_pandas(), rtol=0, atol=1e-9
    )


def entries(results: DataFrame) -> list:
    """Collect search results as (id, similar_id, rank), sorted by id and rank."""
    return sorted(
        results.select("id", "similar_id", "rank").collect(), key=lambda row: row[::2]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a query and return the total number of shuffle records written."""

    def sum_shuffle_records(plan) -> int:
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        records = metric.get().value() if metric.isDefined() else 0
        return records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the on-disk size in bytes of each shuffle file in a local session."""
    local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    sizes = {}
    for path in (
        path for root in local_dirs for path in Path(str(root)).glob("*/shuffle*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


def _normalize_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
