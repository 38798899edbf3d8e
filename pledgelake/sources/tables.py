"""Read input tables from a data directory and build small DataFrames from values on the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pledgelake import schemas

INPUT_SCHEMAS = {
    "source_contracts": schemas.SOURCE_CONTRACT,
    "loan_forms": schemas.LOAN_FORM,
    "contract_files": schemas.CONTRACT_FILE,
    "feed_responses": schemas.FEED_RESPONSE,
    "feed_rows": schemas.FEED_ROW,
    "feed_target": schemas.FEED_CONTRACT,
    "sync_requests": schemas.SYNC_REQUEST,
    "color_palette": schemas.COLOR_PALETTE,
    "year_codes": schemas.YEAR_CODE,
    "mapping_documents": schemas.MAPPING_DOCUMENT,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_inputs(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[DataFrame, ...]:
    """Read several input tables, in the order given."""
    return tuple(read_input(spark, data_dir, name) for name in names)


def read_mart_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Read the pricing mart's input tables: source contracts, color palette and year codes."""
    return read_inputs(
        spark, data_dir, "source_contracts", "color_palette", "year_codes"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow embeds them in the query plan, so no Python worker starts."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
