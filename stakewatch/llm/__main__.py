"""Run a built-in corpus query: ``python -m stakewatch.llm QUERY CORPUS_FOLDER OUTPUT_FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from stakewatch.llm import queries
from stakewatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the query and write its result as Parquet."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="stakewatch.llm", description="Run a corpus query."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("corpus", help="folder of the input Parquet tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
