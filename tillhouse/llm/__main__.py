"""Run one corpus query over a folder of tables, and store or show its result."""

import argparse
from collections.abc import Sequence

from tillhouse.llm.queries import QUERIES
from tillhouse.session import build_local_session, build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(query.__name__, help=query.__doc__)
        command.add_argument(
            "--data-dir",
            required=True,
            help="the folder of documents.parquet and embeddings.parquet",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new folder, as Parquet",
        )
        command.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine, with that many cores",
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = build_local_session(args.local) if args.local else build_session()
    result = args.query(spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(truncate=40)


if __name__ == "__main__":
    main()
