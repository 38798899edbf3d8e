"""Load the colour palette and year code lookups into the silver layer from tables, CSV seeds or JSON documents."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelake.schemas import COLOR_PALETTE, YEAR_CODE
from pledgelake.session import run_concurrently
from pledgelake.sources.files import CSV_WITH_HEADER
from pledgelake.sources.lookup_documents import (
    flatten_latest_dictionary,
    parse_dictionaries,
)
from pledgelake.sources.scratch import materialize
from pledgelake.sources.warehouse import Table, Warehouse
from pledgelake.sources.whole_files import scan_files

log = logging.getLogger(__name__)

PALETTE = Table("silver.color_palette", COLOR_PALETTE)
YEAR_CODES = Table("silver.year_codes", YEAR_CODE)
LOOKUP_BY_KIND = {"palette": PALETTE, "year_codes": YEAR_CODES}


def lookup_from_documents(documents: DataFrame, kind: str) -> DataFrame:
    """Return lookup rows from the latest valid JSON document of the given ``kind`` ("palette" or "year_codes")."""
    schema = LOOKUP_BY_KIND[kind].schema
    dictionaries = parse_dictionaries(
        documents.filter(F.col("kind") == kind), schema[-1].dataType
    )
    return materialize(flatten_latest_dictionary(dictionaries, schema))


def lookups_from_documents(documents: DataFrame) -> list[DataFrame]:
    """Return the palette and year code lookups, each read from its latest valid JSON document."""
    readers = [
        partial(lookup_from_documents, documents, kind) for kind in LOOKUP_BY_KIND
    ]
    return run_concurrently(documents.sparkSession, *readers)


def load_seed(warehouse: Warehouse, table: Table, paths: str | list[str]) -> DataFrame:
    """Overwrite a lookup table from CSV files with a header row, and return it."""
    return warehouse.replace(
        table, CSV_WITH_HEADER.scan(warehouse.spark, paths, table.schema)
    )


def convert_documents(warehouse: Warehouse, kind: str, input_dir: str) -> DataFrame:
    """Flatten the latest valid JSON file in ``input_dir`` into a CSV seed, load it and return the lookup table.

    The highest-numbered file is the latest. Invalid files are listed in ``reports.skipped_<kind>_documents``.
    """
    table = LOOKUP_BY_KIND[kind]
    documents = scan_files(warehouse.spark, input_dir).withColumnsRenamed(
        {"file_id": "document_id", "content": "body"}
    )
    dictionaries = parse_dictionaries(documents, table.schema[-1].dataType)
    report = Table(f"reports.skipped_{kind}_documents")
    skipped_count = warehouse.replace(
        report, dictionaries.filter(F.isnull("dictionary")).select("document_id")
    ).count()
    if skipped_count:
        log.warning(
            "skipped %d invalid %s documents; see %s", skipped_count, kind, report.name
        )
    seed = Table(f"exports.{kind}_seed", table.schema, format="csv")
    warehouse.replace(seed, flatten_latest_dictionary(dictionaries, table.schema))
    return load_seed(warehouse, table, warehouse.paths(seed))
