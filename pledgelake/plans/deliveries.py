"""Ingestion of contract CSV files: strict and lenient loads, and file audits."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgelake.functions.text import snake_case
from pledgelake.operators.filters import extract_priced
from pledgelake.operators.joins import attach
from pledgelake.plans.bronze import BRONZE
from pledgelake.plans.lookups import PALETTE, YEAR_CODES
from pledgelake.plans.mart import MART
from pledgelake.schemas import BIGINT, INT, SOURCE_CONTRACT, TEXT, schema
from pledgelake.sources.csv_records import parse_header, is_bad_record, parse_records
from pledgelake.sources.scratch import cached
from pledgelake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

SOURCE = Table("source.contracts", SOURCE_CONTRACT)
LENIENT_SOURCE = Table("source.coerced_contracts")
REJECTED_FILES = Table(
    "quarantine.contract_files",
    schema(file_id=BIGINT, file_path=TEXT, bad_records=BIGINT, first_bad_record=INT),
)
MALFORMED_RECORDS = Table("quarantine.contract_records")


def parse_contract_records(files: DataFrame) -> DataFrame:
    """Parse CSV files with the source contract schema, keeping the raw text only for malformed records."""
    return parse_records(files, SOURCE_CONTRACT).withColumn(
        "record", F.when(F.col("misshapen"), F.col("record"))
    )


def rejected_files(records: DataFrame) -> DataFrame:
    """Return the files that contain bad records, with the bad record count and the position of the first one."""
    bad_records_by_file = records.filter(is_bad_record()).groupBy(
        "file_id", "file_path"
    )
    return bad_records_by_file.agg(
        F.count("*").alias("bad_records"),
        F.min("record_number").alias("first_bad_record"),
    )


def accepted_records(records: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the records from files that were not rejected."""
    return records.join(rejected, "file_path", "left_anti")


def bootstrap(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Initialize the three layers, load the source and bronze tables from scanned CSVs, and return the source table.

    A file with any bad record is rejected entirely and recorded in the quarantine layer.
    """
    for table in (BRONZE, PALETTE, YEAR_CODES, MART):
        warehouse.ensure(table)
    with cached(parse_contract_records(files)) as records:
        rejected = warehouse.replace(REJECTED_FILES, rejected_files(records))
        source = warehouse.replace(
            SOURCE, accepted_records(records, rejected).select(*SOURCE_CONTRACT.names)
        )
    if rejected_count := rejected.count():
        log.warning(
            "rejected %d contract files; see %s", rejected_count, REJECTED_FILES.name
        )
    warehouse.replace(BRONZE, extract_priced(source))
    return source


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the records that can't be split into the contract columns, with their raw text."""
    return records.filter("misshapen").select("file_id", "record_number", "record")


def load_leniently(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return all well-formed records, coercing invalid fields to null. Malformed records are quarantined."""
    with cached(parse_contract_records(files)) as records:
        warehouse.replace(MALFORMED_RECORDS, malformed_records(records))
        well_formed = records.filter(~F.col("misshapen")).select(
            "file_id", *SOURCE_CONTRACT.names, "coerced_fields"
        )
        return warehouse.replace(LENIENT_SOURCE, well_formed)


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's total and bad record counts and whether a strict load accepts it.

    For a duplicate file, ``copy_of`` is the first file with identical content.
    """
    checksums = files.select("file_id", F.sha2("content", 256).alias("digest"))
    originals = checksums.groupBy("digest").agg(F.min("file_id").alias("original"))
    counts = (
        parse_contract_records(files.select("file_id", "content"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_bad_record()).alias("bad_records"),
        )
    )
    audited = attach(checksums, originals, ["digest"]).join(counts, "file_id", "left")
    return audited.fillna(0, ["records", "bad_records"]).select(
        "file_id",
        "records",
        "bad_records",
        (F.col("bad_records") == 0).alias("accepted"),
        F.nullif("original", "file_id").alias("copy_of"),
    )


def audit_headers(files: DataFrame) -> DataFrame:
    """Report each header field's snake-case name, whether it is a duplicate, and whether it is expected there."""
    fields = files.select(
        "file_id",
        F.posexplode(parse_header(F.col("content"))).alias("place", "raw_name"),
    )
    normalized = fields.fillna("", ["raw_name"]).withColumn(
        "clean_name", snake_case("raw_name")
    )
    return normalized.select(
        "file_id",
        (F.col("place") + 1).alias("position"),
        "raw_name",
        "clean_name",
        (F.count("*").over(Window.partitionBy("file_id", "clean_name")) > 1).alias(
            "collides"
        ),
        F.equal_null(
            F.get(F.lit(SOURCE_CONTRACT.names), "place"), F.col("clean_name")
        ).alias("expected"),
    )
