"""Runs one of the corpus queries on a data folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleetmeter.llm import queries
from fleetmeter.session import build_session
from fleetmeter.sinks.output import Output

QUERIES = (
    queries.warc_round_trip,
    queries.page_main_texts,
    queries.language_predictions,
    queries.lattice_likelihoods,
    queries.exact_copy_groups,
    queries.ngram_jaccard_classes,
    queries.repeated_passages,
    queries.embedding_near_duplicates,
    queries.whitened_components,
    queries.importance_draw,
    queries.source_mixture,
    queries.packed_sequences,
    queries.token_store_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m fleetmeter.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="the folder of documents, pages and embeddings",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder below which the result is written",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(
        SparkSession.getActiveSession() or build_session(), args.data_dir
    )
    Output(args.output).table(args.query.__name__, result)


if __name__ == "__main__":
    main()
