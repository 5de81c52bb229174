"""The command line: the full run, each of its stages alone, the incremental loads and the ready-made queries.

Bad data ends a command with exit code 1 and a one-line reason, so that a scheduler can chain them.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillhouse import registry
from tillhouse.errors import DataError
from tillhouse.ingest import exports, landing, lines
from tillhouse.layout import Lakehouse
from tillhouse.plans import nightly, rollback
from tillhouse.plans.medallion import CsvExtract, run_medallion
from tillhouse.quality import gate
from tillhouse.quality.checks import KnownNames
from tillhouse.schemas import SALE_SCHEMA, SOURCE_TABLES
from tillhouse.session import build_local_session, build_session
from tillhouse.silver import transform
from tillhouse.sources.datasets import read_dataset, read_committed_batches
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.streaming.ingest import ingest_landing_folder
from tillhouse.streaming.sinks import StreamTarget
from tillhouse.warehouse import dictionary, load, model_tests, star

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.command(args)
    except DataError as error:
        logger.error("%s", error)
        return 1
    return 0


def _run(args: argparse.Namespace) -> None:
    """Run every stage from the CSV extract to the model tests."""
    lake = _create_lakehouse(args)
    result = run_medallion(
        lake,
        CsvExtract(args.csv, args.multiline),
        _load_reference_names(lake.spark, args),
        args.run_id,
    )
    for step in result.step_names:
        print(
            f"{step:<22}{result.status(step):<9}{result.row_counts.get(step, '')}".rstrip()
        )
    result.raise_for_failure()


def _ingest(args: argparse.Namespace) -> None:
    """Replace Bronze with the content of CSV files."""
    lake = _create_lakehouse(args)
    match args.on_fault:
        case "stop":
            exports.ingest_extract(lake.spark, args.csv, lake.bronze, args.multiline)
        case "refuse-export":
            exports.ingest_exports(
                lake.spark, args.csv, lake.bronze, lake.refused_exports
            )
        case "quarantine-line":
            numbered = landing.read_numbered_lines(lake.spark, args.csv)
            lines.ingest_by_header(numbered, lake.bronze, lake.quarantined_lines)


def _gate(args: argparse.Namespace) -> None:
    """Check Bronze, and fail if any check does."""
    lake = _create_lakehouse(args)
    gate.enforce(
        _read_bronze(lake), _load_reference_names(lake.spark, args), lake.gate_report
    )


def _transform(args: argparse.Namespace) -> None:
    """Replace both Silver datasets from Bronze."""
    lake = _create_lakehouse(args)
    transform.write_silver(_read_bronze(lake), lake.silver_clean, lake.silver_totals)


def _load(args: argparse.Namespace) -> None:
    """Replace both warehouse tables from Silver."""
    lake = _create_lakehouse(args)
    load.load_warehouse(lake.warehouse, lake.silver_clean, lake.silver_totals)


def _models(args: argparse.Namespace) -> None:
    """Rebuild the star schema from the warehouse, then test it."""
    lake = _create_lakehouse(args)
    star.build_models(lake.warehouse, lake.models)
    tests = model_tests.MODEL_TESTS + (
        model_tests.INTEGRITY_TESTS if args.integrity else ()
    )
    model_tests.enforce_tests(lake.models, lake.test_report, tests)


def _catalog(args: argparse.Namespace) -> None:
    """List the columns of a stored warehouse with their types, counts and descriptions."""
    lake = _create_lakehouse(args)
    dictionary.build_data_dictionary(lake.warehouse, lake.models).show(
        1000, truncate=False
    )


def _nightly(args: argparse.Namespace) -> None:
    """Take the new deliveries that pass the gate to Silver, the totals and the star, then test it."""
    spark = _create_session(args)
    nightly.run_nightly(
        _read_bronze_batches(spark, args),
        _load_reference_names(spark, args),
        args.root,
        args.run_no,
        args.retry_held,
    )
    nightly.read_run_history(spark, args.root).filter(
        col("run_no") == args.run_no
    ).show()
    model_tests.require_passed(
        nightly.read_model_test_report(spark, args.root, args.run_no)
    )


def _withdraw(args: argparse.Namespace) -> None:
    """Take deliveries that nightly runs have published back out, restoring the sales that they had replaced."""
    spark = _create_session(args)
    batch_ids = create_local_dataframe(spark, zip(args.batch_ids), "batch_id bigint")
    rollback.withdraw_deliveries(
        batch_ids,
        nightly.get_published_rows(_read_bronze_batches(spark, args), args.root),
        args.root,
    )


def _watch(args: argparse.Namespace) -> None:
    """Append the CSV exports that have newly landed to a Bronze table, quarantining their broken lines."""
    target = StreamTarget(_create_session(args), args.root, args.interval)
    ingest_landing_folder(args.landing, target).finish().orderBy(desc("file_id")).show()


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of source tables."""
    query = registry.get_all_queries()[args.name]
    options = {
        name: value
        for name in ("output_dir", "cutoff", "as_of")
        if (value := getattr(args, name))
    }
    for name in options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no --{name.replace('_', '-')}.")
    result = query(_create_session(args), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
        result = read_dataset(result.sparkSession, args.save)
    result.show(truncate=40)


def _list(args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for area in registry.AREAS:
        print(area)
        for name, query in registry.get_area_queries(area).items():
            print(f"  {name:<30}{inspect.getdoc(query).splitlines()[0]}")


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_local_session(args.local) if args.local else build_session()


def _create_lakehouse(args: argparse.Namespace) -> Lakehouse:
    lake = Lakehouse.under(_create_session(args), args.root, args.namespace)
    return replace(lake, bronze=args.bronze) if args.bronze else lake


def _read_bronze(lake: Lakehouse) -> DataFrame:
    return read_committed_batches(lake.spark, lake.bronze, SALE_SCHEMA) or read_dataset(
        lake.spark, lake.bronze, SALE_SCHEMA
    )


def _read_bronze_batches(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    schema = SOURCE_TABLES["bronze_sales"]
    return read_committed_batches(spark, args.bronze, schema) or spark.read.schema(
        schema
    ).parquet(args.bronze)


def _load_reference_names(spark: SparkSession, args: argparse.Namespace) -> KnownNames:
    defaults = KnownNames.listed(spark)

    def names(column: str, path: str | None) -> DataFrame:
        return (
            spark.read.parquet(path).select(column).distinct()
            if path
            else defaults.of(column)
        )

    return KnownNames(
        names("city", args.known_cities), names("product", args.known_products)
    )


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, tuned for that many cores",
    )

    places = argparse.ArgumentParser(add_help=False, parents=[session])
    places.add_argument(
        "--root", required=True, help="path or URI below which all layers are stored"
    )
    places.add_argument(
        "--bronze", help="location of Bronze, if not <root>/bronze/sales"
    )
    places.add_argument(
        "--namespace",
        default="retail",
        help="database of the loaded tables (default: %(default)s)",
    )

    growing = argparse.ArgumentParser(add_help=False, parents=[session])
    growing.add_argument(
        "--bronze",
        required=True,
        help="Parquet table of all deliveries, with their batch_id",
    )
    growing.add_argument(
        "--root", required=True, help="path or URI of the growing tables"
    )

    csv = argparse.ArgumentParser(add_help=False)
    csv.add_argument("--csv", required=True, help="a CSV file, or a folder of them")
    csv.add_argument(
        "--multiline", action="store_true", help="allow line breaks in quoted text"
    )

    names = argparse.ArgumentParser(add_help=False)
    names.add_argument(
        "--known-cities", metavar="PARQUET", help="accepted cities, in a column 'city'"
    )
    names.add_argument(
        "--known-products",
        metavar="PARQUET",
        help="accepted products, in a column 'product'",
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail sales lakehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"), parents=parents, help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add(_run, places, csv, names).add_argument(
        "--run-id", help="give a stopped run's id again to resume it"
    )
    add(_ingest, places, csv).add_argument(
        "--on-fault",
        choices=["stop", "refuse-export", "quarantine-line"],
        default="stop",
        help="what a malformed record costs; quarantine-line also maps columns by header name (default: %(default)s)",
    )
    add(_gate, places, names)
    add(_transform, places)
    add(_load, places)
    add(_models, places).add_argument(
        "--integrity", action="store_true", help="also test dates and foreign keys"
    )
    add(_catalog, places)
    incremental = add(_nightly, growing, names)
    incremental.add_argument(
        "--run-no",
        required=True,
        type=int,
        help="a number that is used again does nothing",
    )
    incremental.add_argument(
        "--retry-held", action="store_true", help="also judge the held deliveries again"
    )
    add(_withdraw, growing).add_argument(
        "batch_ids", type=int, nargs="+", metavar="BATCH_ID"
    )
    watch = add(_watch, session)
    watch.add_argument(
        "--landing", required=True, help="the folder in which exports appear"
    )
    watch.add_argument(
        "--root", required=True, help="path or URI of the job's tables and progress"
    )
    watch.add_argument(
        "--interval", help="keep running and look this often, such as '5 minutes'"
    )
    query = add(_query, session)
    query.add_argument("name", choices=registry.get_all_queries(), metavar="NAME")
    query.add_argument(
        "--data-dir", required=True, help="the folder that holds <table>.parquet"
    )
    query.add_argument(
        "--output-dir",
        help="where a job that stores tables keeps them; a stream resumes from there",
    )
    query.add_argument(
        "--cutoff",
        metavar="YYYY-MM-DD",
        help="the first day that a model must not learn from",
    )
    query.add_argument(
        "--as-of",
        metavar="YYYY-MM-DD",
        help="the last day on which a delivery is expected",
    )
    query.add_argument(
        "--save",
        metavar="PATH",
        help="also write the whole result to this new folder, as Parquet",
    )
    add(_list)
    return parser
