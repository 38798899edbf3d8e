"""Land report service responses as JSON files and read their rows back in order.

Each file holds multiple responses, each stored verbatim in an envelope with its ID and fetch timestamp. Envelopes are
delimited by the ASCII record separator, as in RFC 7464, because a response may span multiple lines. Reading from files
also affects the result: only Spark's file reader preserves the original formatting of numbers, whereas ``from_json``
turns ``1.50`` into ``1.5``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from pledgelake.schemas import BIGINT, FEED_KEYS, TEXT, schema
from pledgelake.sources.files import FileFormat
from pledgelake.sources.strict_json import (
    CORRUPT_RECORD_COLUMN,
    STRICT_JSON_OPTIONS,
    has_object_array_at,
    is_json,
)
from pledgelake.sources.whole_files import scan_files

_SEPARATOR = "\x1e"
_WRITE_FORMAT = FileFormat("text", write_options={"lineSep": _SEPARATOR})
_READ_FORMAT = FileFormat(
    "json",
    read_options={
        **STRICT_JSON_OPTIONS,
        "lineSep": _SEPARATOR,
        "recursiveFileLookup": True,
    },
)

_FEED_FIELDS = schema(**dict.fromkeys(FEED_KEYS.values(), TEXT))


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read client-saved responses, one per file, for landing. The ID comes from the file name, e.g. ``reply_17.json``."""
    return scan_files(spark, folder).select(
        F.col("file_id").alias("response_id"),
        F.col("saved_at").alias("fetched_at"),
        F.col("content").alias("body"),
    )


def land_responses(
    responses: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write rows of ``response_id``, ``fetched_at`` and ``body`` as JSON files, including rows with malformed bodies.

    A well-formed body is embedded as raw JSON under ``reply``. Any other body is escaped as a string under
    ``malformed``, so a body can never override its envelope's ID and timestamp or contain the record separator.
    """
    body = F.coalesce("body", F.lit("null"))
    raw_payload = F.concat(F.lit('{"reply":'), body, F.lit("}"))
    escaped_payload = F.to_json(F.struct(body.alias("malformed")))
    envelope = F.concat(
        F.format_string(
            '{"response_id":%s,"fetched_micros":%s,',
            "response_id",
            F.unix_micros("fetched_at"),
        ),
        F.substr(
            F.when(is_json(body), raw_payload).otherwise(escaped_payload), F.lit(2)
        ),
    )
    _WRITE_FORMAT.write(
        responses.select(*partition_by, envelope.alias("envelope")),
        folder,
        partition_by,
    )


def scan_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per landed response: ``response_id``, ``fetched_at``, and either ``rows`` or ``fault``."""
    return _rename_feed_fields(
        _unwrap_envelopes(
            _READ_FORMAT.scan(spark, folder, _build_envelope_schema(_FEED_FIELDS))
        )
    )


def stream_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed responses as a stream, with the same schema as ``scan_responses``."""
    return _rename_feed_fields(
        _unwrap_envelopes(
            _READ_FORMAT.stream(spark, folder, _build_envelope_schema(_FEED_FIELDS))
        )
    )


def scan_raw_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``scan_responses``, but read each element of ``rows`` as a map of all the fields the service sent."""
    return _unwrap_envelopes(
        _READ_FORMAT.scan(spark, folder, _build_envelope_schema(MapType(TEXT, TEXT)))
    )


def explode_response_rows(responses: DataFrame) -> DataFrame:
    """Explode valid responses into feed rows, each with its ``position`` and the feed columns as raw strings."""
    exploded_df = responses.select(
        "response_id", "fetched_at", F.posexplode("rows").alias("position", "row")
    )
    return exploded_df.select("response_id", "fetched_at", "position", "row.*")


def get_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return invalid responses with their ``fault``: "malformed" (invalid JSON) or "no_row_list" (no array of objects)."""
    return responses.filter(F.isnotnull("fault")).select(
        "response_id", "fetched_at", "fault"
    )


def _build_envelope_schema(row_type: DataType) -> StructType:
    response_schema = schema(query_result=schema(data=schema(rows=ArrayType(row_type))))
    return schema(
        response_id=BIGINT,
        fetched_micros=BIGINT,
        reply=response_schema,
        malformed=TEXT,
        **{CORRUPT_RECORD_COLUMN: TEXT}
    )


def _rename_feed_fields(responses: DataFrame) -> DataFrame:
    return responses.withColumn(
        "rows", F.col("rows").cast(ArrayType(schema(**dict.fromkeys(FEED_KEYS, TEXT))))
    )


def _unwrap_envelopes(envelopes: DataFrame) -> DataFrame:
    path = ("reply", "query_result", "data", "rows")
    rows = F.col(".".join(path))
    has_rows = F.when(
        F.isnull(CORRUPT_RECORD_COLUMN), F.forall(rows, F.isnotnull)
    ).otherwise(has_object_array_at(F.col(CORRUPT_RECORD_COLUMN), *path))
    return envelopes.select(
        "response_id",
        F.timestamp_micros("fetched_micros").alias("fetched_at"),
        F.when(has_rows, rows).alias("rows"),
        F.when(has_rows, None)
        .when(F.isnull("malformed"), "no_row_list")
        .otherwise("malformed")
        .alias("fault"),
    )
