"""Run a corpus query on a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from starloom import catalog
from starloom.llm import queries
from starloom.session import build_session
from starloom.sources.tables import TableFolder

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if catalog.has_parameter(function, "source_dir")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m starloom.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {catalog.get_query_summary(query)}"
            for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "source",
        help="folder with documents.parquet, embeddings.parquet or pages.parquet",
    )
    parser.add_argument(
        "output",
        help="folder for result.parquet and for any shards that the query writes",
    )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    query = QUERIES[args.name]
    query_kwargs = (
        {"target": f"{args.output}/shards"}
        if catalog.has_parameter(query, "target")
        else {}
    )
    TableFolder(spark, args.output).replace(
        "result", query(spark, args.source, **query_kwargs)
    )


if __name__ == "__main__":
    main()
