"""Run one corpus operator over a data folder and write its result as Parquet."""

import argparse

from mastermill.llm import queries
from mastermill.session import build_session

QUERIES = (
    queries.warc_round_trip,
    queries.html_main_text,
    queries.language_id,
    queries.quality_rules,
    queries.near_dedup,
    queries.substring_dedup,
    queries.pii_surrogates,
    queries.bpe_round_trip,
    queries.best_fit_packing,
    queries.neighbour_search,
)


def main() -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m mastermill.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir", help="holds documents, pages or embeddings as NAME.parquet"
    )
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args()
    queries_by_name[args.query](build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
