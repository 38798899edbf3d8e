"""Run one corpus query: ``python -m pledgelake.llm QUERY --data DATA [--output OUT]``."""

import argparse
import inspect
from collections.abc import Sequence

from pledgelake.llm import queries
from pledgelake.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Write the query's result as Parquet, or show its first rows."""
    registry = dict(
        inspect.getmembers(
            queries,
            lambda member: getattr(member, "__module__", None) == queries.__name__,
        )
    )
    summaries = "\n".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in registry.items()
    )
    parser = argparse.ArgumentParser(
        __package__, epilog=summaries, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("query", choices=registry, metavar="QUERY")
    parser.add_argument(
        "--data", required=True, help="the folder with documents, labels and pages"
    )
    parser.add_argument("--output", help="a new folder for the result")
    args = parser.parse_args(argv)

    result = registry[args.query](create_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
