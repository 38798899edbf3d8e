"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgelake.schemas import TEXT, schema
from pledgelake.sources.tables import INPUT_SCHEMAS, create_local_df


def make_df(
    spark: SparkSession, df_schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    rows = list(rows)
    unknown_columns = {name for row in rows for name in row} - set(df_schema.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return create_local_df(
        spark, [[row.get(name) for name in df_schema.names] for row in rows], df_schema
    )


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> list:
    """Apply a column function to each string and return the results in input order."""
    df = create_local_df(spark, [(text,) for text in texts], schema(text=TEXT))
    return [value for (value,) in df.select(function(F.col("text"))).collect()]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort row tuples, nulls first."""
    return sorted(rows, key=_sort_key)


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sort_rows(map(tuple, rows.select(*(columns or rows.columns)).collect()))


def plan_of(rows: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan that ``rows.explain(mode)`` prints."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), mode
    )


def shuffled_rows(rows: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    rows.toArrow()
    return count_shuffle_records(rows._jdf.queryExecution().executedPlan())


def fail_first_attempt(rows):
    """Pass rows through unchanged, forcing a retry by failing each task's first attempt after it emits all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    return rows.mapInArrow(yield_then_fail, rows.schema)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert _describe_columns(actual) == _describe_columns(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def _describe_columns(table: pa.Table) -> list[tuple[str, str]]:
    def describe_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "wall time"
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, describe_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list:
    def value_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0,) if value is None else (1, value)

    return [value_key(value) for value in row]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
