"""Command-line interface: ``python -m pledgelake <command> ...``. A rejected load or build exits with status 1."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pledgelake.models import pricing
from pledgelake.models.price_model import PriceModel
from pledgelake.operators.checks import ChecksFailed
from pledgelake.operators.filters import is_priced, lookup_by_key
from pledgelake.plans import deliveries, feed, lookups
from pledgelake.plans.bronze import load_bronze_in_database
from pledgelake.plans.daily_build import (
    BuildStep,
    check_report,
    register_silver_views,
    run_daily_build,
)
from pledgelake.plans.mart import MART
from pledgelake.plans.reconciliation import compare_tables
from pledgelake.queries.catalog import all_queries
from pledgelake.session import create_session
from pledgelake.sources.database import Database
from pledgelake.sources.feed_responses import (
    land_responses,
    read_saved_responses,
    scan_responses,
)
from pledgelake.sources.scratch import materialize, create_scratch_dir
from pledgelake.sources.tables import read_input
from pledgelake.sources.warehouse import FORMATS, TableNotFoundError, Table, Warehouse
from pledgelake.sources.whole_files import scan_files
from pledgelake.streaming.feed import LIVE_CONTRACTS
from pledgelake.streaming.forms import LATEST_FORMS

log = logging.getLogger(__name__)

# Maps each table that streams append revisions to, by name, to the function that selects its latest rows.
_LATEST_ROW_READERS = {
    revisions.table.name: revisions.latest
    for revisions in (LIVE_CONTRACTS, LATEST_FORMS)
}


def _list_queries(_: argparse.Namespace) -> None:
    """List all queries with their descriptions."""
    print(
        "\n".join(
            f"{name:28}{inspect.getdoc(query).splitlines()[0]}"
            for name, query in all_queries().items()
        )
    )


def _run_query(args: argparse.Namespace) -> None:
    """Run a query on a directory of input tables."""
    query = all_queries()[args.query]
    writes_tables = "warehouse_dir" in inspect.signature(query).parameters
    options = {"warehouse_dir": args.warehouse} if writes_tables else {}
    _output_result(query(_create_spark_session(args), args.data, **options), args)


def _daily_build(args: argparse.Namespace) -> None:
    """Build and publish the mart from the source contracts, enforcing data quality checks."""
    spark = _create_spark_session(args)
    warehouse = Warehouse(spark, args.warehouse)
    palette = _read_input(args, warehouse, "color_palette", lookups.PALETTE)
    year_codes = _read_input(args, warehouse, "year_codes", lookups.YEAR_CODES)
    if args.database:
        # Snapshot the source so that the checks and the load see the same rows even if the database changes.
        contracts = materialize(
            args.database.scan(spark, args.table, split_by="form_id").filter(
                is_priced()
            )
        )
    else:
        contracts = _read_input(args, warehouse, "source_contracts", deliveries.SOURCE)
    try:
        run_daily_build(
            contracts, palette, year_codes, warehouse, args.run_id, args.stop_after
        )
    except ChecksFailed as error:
        check_report(warehouse, error).show(truncate=False)
        raise


def _copy_bronze(args: argparse.Namespace) -> None:
    """Reload a bronze table in the target database from the priced contracts in the source database."""
    load_bronze_in_database(
        _create_spark_session(args),
        args.source,
        args.source_table,
        args.target,
        args.target_table,
    )


def _load_lookup(args: argparse.Namespace) -> None:
    """Overwrite a lookup table from CSV files with headers, or from the latest valid numbered JSON document."""
    warehouse = Warehouse(_create_spark_session(args), args.warehouse)
    if args.json:
        loaded_df = lookups.convert_documents(warehouse, args.kind, args.files)
    else:
        loaded_df = lookups.load_seed(
            warehouse, lookups.LOOKUP_BY_KIND[args.kind], args.files
        )
    log.info("loaded %d entries", loaded_df.count())


def _load_csv(args: argparse.Namespace) -> None:
    """Load a directory of delivered contract CSV files."""
    spark = _create_spark_session(args)
    loader = deliveries.load_leniently if args.lenient else deliveries.bootstrap
    loaded_df = loader(scan_files(spark, args.files), Warehouse(spark, args.warehouse))
    log.info("loaded %d records", loaded_df.count())


def _ingest_feed(args: argparse.Namespace) -> None:
    """Upsert a directory of saved JSON responses into the feed table, ordered by numeric file name suffix."""
    spark = _create_spark_session(args)
    landing_path = f"{create_scratch_dir(spark, 'landing')}/responses"
    land_responses(read_saved_responses(spark, args.files), landing_path)
    feed.ingest_responses(
        scan_responses(spark, landing_path), Warehouse(spark, args.warehouse)
    )


def _train(args: argparse.Namespace) -> None:
    """Train the price model on the published mart, and publish it."""
    warehouse = Warehouse(_create_spark_session(args), args.warehouse)
    PriceModel.train(
        pricing.build_examples(warehouse.read(MART.name)),
        warehouse,
        pricing.CURRENT_MODEL,
    )


def _suggest(args: argparse.Namespace) -> None:
    """Use the published model to predict and store a price for every active form that has none yet."""
    warehouse = Warehouse(_create_spark_session(args), args.warehouse)
    model = PriceModel.load(warehouse, pricing.CURRENT_MODEL)
    contracts = _read_input(args, warehouse, "source_contracts", deliveries.SOURCE)
    items = pricing.get_unpriced_items(
        contracts, warehouse.read(lookups.PALETTE), warehouse.read(lookups.YEAR_CODES)
    )
    log.info(
        "suggested %d prices", pricing.suggest_prices(items, model, warehouse).count()
    )


def _diff_tables(args: argparse.Namespace) -> None:
    """Compare two warehouse tables cell by cell and save the differences to the warehouse."""
    compare_tables(
        Warehouse(_create_spark_session(args), args.warehouse),
        args.new,
        args.old,
        args.key,
    )


def _compact(args: argparse.Namespace) -> None:
    """Compact a table's streaming appends into a single load, and list the directories it no longer references."""
    warehouse = Warehouse(_create_spark_session(args), args.warehouse)
    warehouse.compact(args.table, _LATEST_ROW_READERS.get(args.table))
    print(*warehouse.unused_paths(args.table), sep="\n")


def _show_forms(args: argparse.Namespace) -> None:
    """Show the rows of the wide forms table for the given form ids."""
    forms = read_input(_create_spark_session(args), args.data, "loan_forms")
    lookup_by_key(forms, "form_id", *args.form_ids).show(truncate=False, vertical=True)


def _run_sql(args: argparse.Namespace) -> None:
    """Run Spark SQL against a warehouse. Each table or view layer.name is registered as layer_name."""
    warehouse = Warehouse(_create_spark_session(args), args.warehouse)
    for name in warehouse.names():
        table_df = warehouse.read(name)
        warehouse.expose(
            name,
            (
                _LATEST_ROW_READERS[name](table_df)
                if name in _LATEST_ROW_READERS
                else table_df
            ),
        )
    register_silver_views(warehouse)
    _output_result(warehouse.spark.sql(args.statement), args)


def _create_spark_session(args: argparse.Namespace) -> SparkSession:
    return create_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )


def _read_input(
    args: argparse.Namespace, warehouse: Warehouse, name: str, fallback_table: Table
) -> DataFrame:
    """Read an input table from the data directory if one is given, otherwise from the warehouse."""
    return (
        read_input(warehouse.spark, args.data, name)
        if args.data
        else warehouse.read(fallback_table.name)
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        FORMATS[args.format].write(result, args.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pledgelake")
    parser.add_argument("--master", help="Spark master URL")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        action: Callable,
        data: bool = False,
        warehouse: bool = False,
        output: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if data:
            subparser.add_argument(
                "--data", required=True, help="folder of input tables"
            )
        if warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="folder of the stored tables"
            )
        if output:
            subparser.add_argument(
                "--output",
                help="new folder for the result; without it the first rows are shown",
            )
            subparser.add_argument("--format", choices=FORMATS, default="parquet")
        return subparser

    add_command("list", _list_queries)

    run = add_command("run", _run_query, data=True, output=True)
    run.add_argument("query", choices=all_queries(), metavar="query")
    run.add_argument(
        "--warehouse", help="where to keep the tables that the query stores"
    )

    build = add_command("daily-build", _daily_build, warehouse=True)
    build.add_argument(
        "--data",
        help="folder of input tables; without it, those loaded into the warehouse are used",
    )
    build.add_argument(
        "--database",
        type=Database.from_file,
        help="JSON file that names a database with the contracts",
    )
    build.add_argument(
        "--table", default="source_contracts", help="their table in that database"
    )
    build.add_argument(
        "--run-id",
        help="give the same id again to resume a run, for example the run's date",
    )
    build.add_argument(
        "--stop-after",
        type=BuildStep,
        metavar="|".join(step.value for step in BuildStep),
    )

    copy = add_command("copy-bronze", _copy_bronze)
    for side in ("source", "target"):
        copy.add_argument(
            side,
            type=Database.from_file,
            help=f"JSON file that names the {side} database",
        )
        copy.add_argument(f"{side}_table")

    lookup = add_command("load-lookup", _load_lookup, warehouse=True)
    lookup.add_argument("kind", choices=lookups.LOOKUP_BY_KIND)
    lookup.add_argument("files", help="a file, or a folder of them")
    lookup.add_argument(
        "--json", action="store_true", help="the files are two-level JSON dictionaries"
    )

    load = add_command("load-csv", _load_csv, warehouse=True)
    load.add_argument("files", help="folder of CSV files")
    load.add_argument(
        "--lenient",
        action="store_true",
        help="turn bad fields into null instead of rejecting files",
    )

    add_command("ingest-feed", _ingest_feed, warehouse=True).add_argument(
        "files", help="folder of JSON files"
    )

    add_command("train", _train, warehouse=True)
    add_command("suggest", _suggest, warehouse=True).add_argument(
        "--data", help="as for daily-build"
    )

    diff = add_command("diff", _diff_tables, warehouse=True)
    diff.add_argument("new", metavar="layer.new")
    diff.add_argument("old", metavar="layer.old")
    diff.add_argument("--key", default="form_id")

    add_command("compact", _compact, warehouse=True).add_argument(
        "table", metavar="layer.name"
    )
    add_command("form", _show_forms, data=True).add_argument(
        "form_ids", type=int, nargs="+"
    )
    add_command("sql", _run_sql, warehouse=True, output=True).add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.action(args)
    except (ChecksFailed, TableNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
