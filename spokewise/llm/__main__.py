"""Run a single corpus operator on a corpus directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spokewise.llm import queries
from spokewise.session import build_session

_QUERIES = (
    queries.html_extraction,
    queries.language_id,
    queries.quality_classifier,
    queries.line_dedup,
    queries.simhash_dedup,
    queries.pii_sanitisation,
    queries.source_mix,
    queries.sequence_packing,
    queries.embedding_dedup,
    queries.top_k_search,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spokewise.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(query.__name__, help=doc, description=doc)
        subparser.add_argument(
            "corpus", help="the folder that holds <table>.parquet for each table"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    result = options.query(
        SparkSession.getActiveSession() or build_session(), options.corpus
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
