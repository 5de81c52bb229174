"""End-to-end tests for the medallion pipeline and CLI, using synthetic CSV files."""

import re
from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import HEADER
from tillhouse import registry
from tillhouse.cli import main
from tillhouse.errors import QualityGateError
from tillhouse.layout import Lakehouse
from tillhouse.plans.medallion import CsvExtract, read_run_report, run_medallion
from tillhouse.quality.checks import KnownNames
from tillhouse.sources.datasets import finished_at
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.warehouse import load, star

VALID_LINES = [
    "1,10,Laptop,Medan,900.50,2,2026-01-01",
    "2,NA,Mouse,Bandung,9.99,4,2026-01-02",
    "3,11,Mouse,Medan,9.99,,",
]
EXPECTED_FACTS = [
    (1, 10, 2, 1, 1, 900.5, 2, 1801.0, "medium"),
    (2, None, 1, 2, 2, 9.99, 4, 39.96, "bulk"),
]


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse.under(spark, str(tmp_path / "lake"))


def extract(directory: Path, *lines: str) -> CsvExtract:
    (directory / "sales.csv").write_text("\n".join([HEADER, *lines]))
    return CsvExtract(str(directory / "sales.csv"))


def write_two_exports(directory: Path) -> str:
    """Write two CSV exports, the second with a deliberately malformed line, and return the landing path."""
    (directory / "landing").mkdir()
    (directory / "landing" / "sales_1.csv").write_text(
        "\n".join([HEADER, VALID_LINES[0]])
    )
    (directory / "landing" / "sales_2.csv").write_text(
        "\n".join([HEADER, VALID_LINES[1], "3,11,Mouse"])
    )
    return str(directory / "landing")


def published(lake: Lakehouse) -> list[int | None]:
    """Return the write timestamps of tables downstream of the quality gate."""
    table_paths = [
        lake.warehouse.folder(load.CLEAN_TABLE),
        lake.models.folder(star.FACT_TABLE),
    ]
    return [
        finished_at(lake.spark, path)
        for path in (lake.silver_clean, lake.silver_totals, *table_paths)
    ]


def test_run_is_idempotent_and_failed_gate_leaves_downstream_tables_unchanged(
    spark, lake, tmp_path
):
    known = KnownNames.listed(spark)
    for _ in range(2):
        run_medallion(lake, extract(tmp_path, *VALID_LINES), known).raise_for_failure()
        assert [row[3] for row in collect_sorted_rows(read_run_report(lake))] == [
            3,
            3,
            *[2] * 10,
        ]
        assert collect_sorted_rows(lake.models.table(star.FACT_TABLE)) == EXPECTED_FACTS

    timestamps_before = published(lake)
    with pytest.raises(QualityGateError, match="unique order_id"):
        run_medallion(
            lake, extract(tmp_path, *VALID_LINES, VALID_LINES[0]), known
        ).raise_for_failure()
    assert [row[2] for row in collect_sorted_rows(read_run_report(lake))] == [
        "ok",
        "failed",
        *["skipped"] * 10,
    ]
    assert published(lake) == timestamps_before


@pytest.mark.parametrize(
    "line, failing_step",
    [
        ("4,1,Mouse", "bronze"),
        ("4,1,Mouse,Medan,1.5,1,2026-02-30", "staging"),
        ("4,1,Mouse,,1.5,1,2026-01-01", "tests"),
    ],
)
def test_run_stops_at_step_that_detects_invalid_data(
    spark, lake, tmp_path, line, failing_step
):
    result = run_medallion(
        lake, extract(tmp_path, *VALID_LINES, line), KnownNames.listed(spark)
    )
    failed_index = result.step_names.index(failing_step)
    assert list(map(result.status, result.step_names)) == [
        *["ok"] * failed_index,
        "failed",
        *["skipped"] * (11 - failed_index),
    ]


def test_restart_skips_completed_steps_and_reruns_partially_written_step(
    spark, lake, tmp_path, stop_at
):
    source = extract(tmp_path, *VALID_LINES)
    known = KnownNames.listed(spark)
    with stop_at(star, "store_facts"):
        run_medallion(lake, source, known, run_id="night")
    silver_written_at = published(lake)[:2]
    for file in (tmp_path / "lake" / "warehouse" / load.CLEAN_TABLE).iterdir():
        (
            file.write_bytes(b"deliberately corrupted")
            if file.suffix == ".parquet"
            else file.unlink()
        )

    run_medallion(lake, source, known, run_id="night").raise_for_failure()
    assert published(lake)[:2] == silver_written_at
    assert collect_sorted_rows(lake.models.table(star.FACT_TABLE)) == EXPECTED_FACTS


def test_stage_commands_require_upstream_output(spark, tmp_path, capsys):
    location_args = ["--root", str(tmp_path / "lake"), "--namespace", "stages"]
    assert main(["load", *location_args]) == 1
    assert (
        main(["ingest", "--csv", extract(tmp_path, *VALID_LINES).path, *location_args])
        == 0
    )
    assert [
        main([stage, *location_args])
        for stage in ("gate", "transform", "load", "models")
    ] == [0] * 4
    assert (
        collect_sorted_rows(spark.table("stages_models.fact_sales")) == EXPECTED_FACTS
    )
    assert main(["catalog", *location_args]) == 0
    assert "The price of one unit." in capsys.readouterr().out


def test_commands_exit_with_code_one_on_invalid_data(
    spark, empty_dir, tmp_path, capsys
):
    options = [
        "--root",
        str(tmp_path / "lake"),
        "--known-cities",
        f"{empty_dir}/known_cities.parquet",
    ]
    assert main(["run", "--csv", extract(tmp_path, *VALID_LINES).path, *options]) == 1
    assert "gate failed" in " ".join(capsys.readouterr().out.split())
    assert main(["gate", *options]) == 1


@pytest.mark.parametrize("options", [[], ["--multiline"]])
def test_unclosed_quote_fails_run_and_leaves_bronze_unchanged(
    spark, lake, tmp_path, options
):
    root_args = ["--root", str(tmp_path / "lake")]
    assert (
        main(["ingest", "--csv", extract(tmp_path, *VALID_LINES).path, *root_args]) == 0
    )
    written_at = finished_at(spark, lake.bronze)
    malformed_extract = extract(
        tmp_path, VALID_LINES[0], '2,2,Mouse,Medan,1.5,,"2025-01-01', *VALID_LINES[1:]
    )
    assert main(["run", "--csv", malformed_extract.path, *root_args, *options]) == 1
    assert finished_at(spark, lake.bronze) == written_at


def test_run_handles_extreme_prices(spark, lake, tmp_path):
    source = extract(
        tmp_path,
        "1,1,Laptop,Medan,1e19,2,2026-01-01",
        "2,1,Mouse,Medan,1e300,2,2026-01-01",
    )
    run_medallion(lake, source, KnownNames.listed(spark)).raise_for_failure()
    assert collect_sorted_rows(
        lake.models.table(star.FACT_TABLE).select("total_value")
    ) == [(2e19,), (2e300,)]
    assert collect_sorted_rows(lake.models.table("dim_product")) == [
        (1, "Laptop", 1e19),
        (2, "Mouse", 1e300),
    ]
    assert [
        row[2:4] for row in collect_sorted_rows(lake.warehouse.table(load.TOTALS_TABLE))
    ] == [(2e19, 1e19), (2e300, 1e300)]


@pytest.mark.parametrize(
    "on_fault, order_ids", [("refuse-export", [1]), ("quarantine-line", [1, 2])]
)
def test_on_fault_option_rejects_export_or_quarantines_line(
    spark, lake, tmp_path, on_fault, order_ids
):
    landing_dir = write_two_exports(tmp_path)
    assert (
        main(
            [
                "ingest",
                "--csv",
                landing_dir,
                "--root",
                str(tmp_path / "lake"),
                "--on-fault",
                on_fault,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(lake.bronze).select("order_id")
    ) == list(zip(order_ids))


def test_watch_command_loads_each_export_once_across_reruns(spark, tmp_path):
    landing_dir = write_two_exports(tmp_path)
    assert [
        main(["watch", "--landing", landing_dir, "--root", str(tmp_path / "lake")])
        for _ in range(2)
    ] == [0, 0]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "lake" / "bronze")).select("order_id")
    ) == [(1,), (2,)]


def test_duplicate_lookup_keys_do_not_inflate_row_count(spark, lake, tmp_path):
    cities_path = str(tmp_path / "cities")
    create_local_dataframe(
        spark, zip(["Medan", "Medan", "Bandung"]), "city string"
    ).write.parquet(cities_path)
    assert (
        main(
            [
                "ingest",
                "--csv",
                extract(tmp_path, *VALID_LINES).path,
                "--root",
                str(tmp_path / "lake"),
            ]
        )
        == 0
    )
    assert (
        main(["gate", "--root", str(tmp_path / "lake"), "--known-cities", cities_path])
        == 0
    )
    assert spark.read.parquet(lake.gate_report).first().element_count == len(
        VALID_LINES
    )


def test_queries_can_be_listed_and_run(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert set(registry.get_all_queries()) <= set(capsys.readouterr().out.split())
    result_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "delivery_lateness",
                "--data-dir",
                awkward_dir,
                "--save",
                result_path,
            ]
        )
        == 0
    )
    assert "p99_lag" in spark.read.parquet(result_path).columns
