"""Test ingestion from files on disk, using synthetic CSV data with some deliberately malformed records."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.compare import sort_rows, collect_sorted_rows
from tests.made_up import HEADER, EDGE_CASE_LINES, VALID_LINES, create_source_df, sale
from tillhouse.errors import MalformedExtractError
from tillhouse.functions.csv_fields import NULL_MARKERS
from tillhouse.ingest import exports, history, landing, lines
from tillhouse.session import map_concurrently, temporary_settings
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.versioned import VersionedStore
from tillhouse.streaming.ingest import ingest_landing_folder
from tillhouse.streaming.sinks import StreamTarget

VALID_SALES = [
    (1, 2, "Cable", "Avon", 1.5, 1, "2025-01-01"),
    (-(2**63), 7, 'Dock 12"', "Brévan, Upper", -50.0, 3, "not a date"),
    (4, None, None, None, 5.0, None, '"'),
    (5, None, " padded ", "back\\slash", 1000.0, 0, " NA"),
    (None, 6, 'a\\","b', "#city", None, None, None),
]
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.files.openCostInBytes": "1",
}


def write_csv(path: Path, *csv_lines: str, line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in csv_lines).encode())
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ingest_extract_casts_types_and_preserves_values(spark, tmp_path, line_end):
    null_lines = [",".join([marker] * 7) for marker in NULL_MARKERS]
    csv_path = write_csv(
        tmp_path / "sales.csv", HEADER, *VALID_LINES, "", *null_lines, line_end=line_end
    )
    assert exports.ingest_extract(spark, csv_path, str(tmp_path / "bronze")) == len(
        VALID_LINES + null_lines
    )
    assert collect_sorted_rows(
        read_dataset(spark, str(tmp_path / "bronze"))
    ) == sort_rows(VALID_SALES + [[None] * 7] * len(null_lines))


def test_multiline_mode_parses_quoted_newlines_across_splits(spark, tmp_path):
    products = ["two\nlines", f'\r\n\n{VALID_LINES[0]}\n""', "one line"] * 30
    records = (
        f'{order_id},2,"{product}",Avon,1.5,1,2025-01-01'
        for order_id, product in enumerate(products)
    )
    csv_path = write_csv(tmp_path / "sales.csv", HEADER, *records, line_end="\r\n")
    bronze_path = str(tmp_path / "bronze")
    with pytest.raises(MalformedExtractError):
        exports.ingest_extract(spark, csv_path, bronze_path)
    with temporary_settings(spark, SMALL_SPLITS_CONF):
        exports.ingest_extract(spark, csv_path, bronze_path, multiline=True)
    expected = [
        (order_id, product.replace('""', '"'))
        for order_id, product in enumerate(products)
    ]
    assert (
        collect_sorted_rows(
            read_dataset(spark, bronze_path).select("order_id", "product")
        )
        == expected
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_large_file_is_split_across_tasks(spark, tmp_path, multiline):
    csv_path = write_csv(tmp_path / "sales.csv", HEADER, *VALID_LINES * 40)
    bronze_path = str(tmp_path / "bronze")
    with temporary_settings(spark, SMALL_SPLITS_CONF):
        assert exports.ingest_extract(spark, csv_path, bronze_path, multiline) == 200
    assert len(read_dataset(spark, bronze_path).inputFiles()) > 4


def test_all_ingestion_modes_detect_the_same_malformed_files(spark, tmp_path):
    extra_edge_cases = [
        '2,2,a,b,1.5,,"2025-01-01',
        '1,2,"carriage\rreturn",b,1.5,1,x',
        "," * 1_200_000,
    ]
    files = [
        [HEADER, VALID_LINES[0], line or ""]
        for line in EDGE_CASE_LINES + extra_edge_cases
    ]
    files += [
        [header, VALID_LINES[0]]
        for header in (HEADER.upper(), f"\ufeff{HEADER}", f'"{HEADER}"', "")
    ]
    landing_dir = tmp_path / "landing"
    paths = [
        write_csv(landing_dir / f"sales_{file_id}.csv", *csv_lines)
        for file_id, csv_lines in enumerate(files)
    ]
    line_rows = (
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for file_id, csv_lines in enumerate(files)
        for line_no, line in enumerate(csv_lines)
    )
    malformed_ids = {
        row.file_id
        for row in lines.malformed_lines(
            create_source_df(spark, line_rows, "sales_csv_lines")
        ).collect()
    }
    assert len(malformed_ids) == len(files) - 5

    def is_rejected(file_id: int) -> bool:
        try:
            exports.ingest_extract(
                spark,
                paths[file_id],
                str(tmp_path / f"bronze_{file_id}"),
                multiline=file_id % 2 == 0,
            )
        except MalformedExtractError:
            return True
        return False

    assert map_concurrently(spark, is_rejected, range(len(files))) == [
        file_id in malformed_ids for file_id in range(len(files))
    ]
    loaded_df = exports.ingest_exports(
        spark, str(landing_dir), str(tmp_path / "bronze"), str(tmp_path / "refused")
    )
    assert {row.file_id for row in loaded_df.collect()} == set(
        range(len(files))
    ) - malformed_ids
    stream_result_df = ingest_landing_folder(
        str(landing_dir), StreamTarget(spark, str(tmp_path / "stream"))
    ).finish()
    assert [row[2] for row in collect_sorted_rows(stream_result_df)] == [
        int(file_id in malformed_ids) for file_id in range(len(files))
    ]
    malformed_df = lines.malformed_lines(
        landing.read_numbered_lines(spark, str(landing_dir))
    )
    assert {
        row[0]
        for row in malformed_df.select(landing.export_id(col("file_id"))).collect()
    } == malformed_ids


def test_malformed_extract_leaves_bronze_unchanged(spark, tmp_path):
    bronze_path = str(tmp_path / "bronze")
    exports.ingest_extract(
        spark, write_csv(tmp_path / "good.csv", HEADER, VALID_LINES[0]), bronze_path
    )
    malformed_lines = [
        "1,2,a",
        "1,2,a,b,1.5,1,x,extra",
        "x,2,a,b,1.5,1,x",
        "1,2,a,b,1.5,2.0,x",
        '1,2,"a"x,b,1.5,1,x',
    ]
    files = [[HEADER, VALID_LINES[0], line] for line in malformed_lines]
    files.append([HEADER.replace("product,city", "city,product"), VALID_LINES[0]])
    for file_id, csv_lines in enumerate(files):
        with pytest.raises(MalformedExtractError):
            exports.ingest_extract(
                spark, write_csv(tmp_path / f"{file_id}.csv", *csv_lines), bronze_path
            )
    assert collect_sorted_rows(read_dataset(spark, bronze_path)) == VALID_SALES[:1]


def test_each_export_is_fully_loaded_or_rejected(any_spark, tmp_path, caplog):
    landing_dir = tmp_path / "landing zone"
    write_csv(landing_dir / "sales_1.csv", HEADER, *VALID_LINES * 20)
    write_csv(landing_dir / "sales_2.csv", HEADER, *VALID_LINES * 20, "1,2,3")
    write_csv(landing_dir / "sales_3.csv", *VALID_LINES)
    write_csv(landing_dir / "sales_4.csv", HEADER)
    write_csv(landing_dir / "sales_5" / "a.csv", HEADER, VALID_LINES[0])
    write_csv(landing_dir / "sales_5" / "b.csv", HEADER, HEADER)
    (landing_dir / "2025 sales+6.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{VALID_LINES[0]}".encode())
    )

    with temporary_settings(any_spark, SMALL_SPLITS_CONF):
        bronze_df = exports.ingest_exports(
            any_spark,
            str(landing_dir),
            str(tmp_path / "bronze"),
            str(tmp_path / "refused"),
        )
    assert collect_sorted_rows(bronze_df) == sort_rows(
        [*((1, *row) for row in VALID_SALES * 20), (6, *VALID_SALES[0])]
    )
    rejected_exports = collect_sorted_rows(
        read_dataset(any_spark, str(tmp_path / "refused"))
    )
    assert rejected_exports == [
        ("sales_2.csv", False, 1),
        ("sales_3.csv", True, 0),
        ("sales_5", False, 1),
    ]
    assert all(export in caplog.text for export, *_ in rejected_exports)


def test_line_numbers_are_preserved_across_splits(spark, tmp_path):
    csv_lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 600)]
    with temporary_settings(spark, SMALL_SPLITS_CONF):
        lines_df = landing.read_numbered_lines(
            spark, write_csv(tmp_path / "long.csv", *csv_lines)
        )
    assert collect_sorted_rows(lines_df.drop("file_id")) == list(
        enumerate(csv_lines, start=1)
    )


def test_ingest_by_header_quarantines_only_malformed_lines(spark, tmp_path):
    write_csv(
        tmp_path / "in" / "a.csv",
        " Quantity ,till,ORDER_ID",
        "2,x,7",
        "2.5,x,8",
        "2,x",
        '2,"x,9',
    )
    write_csv(tmp_path / "in" / "b.csv", "product", "Cable")
    lines_df = landing.read_numbered_lines(spark, str(tmp_path / "in"))
    bronze_df = lines.ingest_by_header(
        lines_df, str(tmp_path / "bronze"), str(tmp_path / "quarantine")
    )
    assert collect_sorted_rows(bronze_df.drop("file_id")) == [
        (7, None, None, None, None, 2, None)
    ]
    assert collect_sorted_rows(
        read_dataset(spark, str(tmp_path / "quarantine")).drop("file_id")
    ) == [
        (2, "bad_header", "Cable"),
        (3, "bad_number", "2.5,x,8"),
        (4, "field_count", "2,x"),
        (5, "bad_quoting", '2,"x,9'),
    ]


def test_append_batches_is_idempotent_across_reruns_and_failures(
    spark, tmp_path, stop_at
):
    root = str(tmp_path)
    first_batch = [sale(batch_id=1), sale(batch_id=1)]
    all_batches_df = create_source_df(
        spark, [*first_batch, sale(batch_id=2, order_id=None)]
    )
    history.append_batches(create_source_df(spark, first_batch), root, run_no=1)
    with stop_at(VersionedStore, "commit"):
        history.append_batches(all_batches_df, root, run_no=2)
    assert history.read_history(spark, root).count() == 2

    history.append_batches(all_batches_df, root, run_no=3)
    history.append_batches(all_batches_df, root, run_no=4)
    assert collect_sorted_rows(
        history.read_history(spark, root)
    ) == collect_sorted_rows(all_batches_df)
    assert collect_sorted_rows(history.loaded_batches(spark, root)) == [
        (1, 1, 2, 1),
        (2, 3, 1, 0),
    ]
