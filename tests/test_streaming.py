"""Test that streaming results are independent of input order, micro-batch boundaries and restarts."""

import random
import shutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from tests import made_up
from tests.compare import assert_same_result, collect_sorted_rows, run_statement
from tests.made_up import HEADER, VALID_LINES, sale
from tillhouse import registry
from tillhouse.sources.tables import stream_table
from tillhouse.sources.versioned import VersionedStore
from tillhouse.streaming import changes, ingest, queries
from tillhouse.streaming.sinks import StreamTarget

STREAMING_QUERIES = registry.get_area_queries("streaming")
NUM_INPUT_BATCHES = 3


def delete_last_checkpoint_commits(output_dir: Path) -> None:
    """Simulate a crash between writing the last micro-batch and committing it to the checkpoint."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently on batches of shuffled synthetic rows, simulating a crash between batches."""

    def run_and_verify(name: str, work_dir: Path) -> None:
        tables = made_up.generate_edge_case_tables()
        streaming_tables = {
            table: tables.pop(table) for table in ("bronze_sales", "sales_changes")
        }
        data_dir = made_up.write_tables(work_dir / "data", **tables)
        for rows in streaming_tables.values():
            random.Random(1).shuffle(rows)
        for batch_index in range(NUM_INPUT_BATCHES):
            for table, rows in streaming_tables.items():
                made_up.append_source_file(
                    work_dir / "data", table, rows[batch_index::NUM_INPUT_BATCHES]
                )
            delete_last_checkpoint_commits(work_dir / "output")
            result = STREAMING_QUERIES[name](spark, data_dir, str(work_dir / "output"))
        assert_same_result(
            result, run_statement(data_dir, registry.load_reference_sql()[name])
        )

    selected_tests = [
        item
        for item in request.session.items
        if "interrupted_runs" in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_and_verify, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


def test_late_sales_are_routed_to_side_output(spark, tmp_path):
    on_time_ts = datetime(2025, 1, 19, 23, 59, 59)
    late_ts = datetime(2025, 1, 20)
    bronze = [
        sale(ingested_at=on_time_ts),
        sale(order_id=2, quantity=2, ingested_at=late_ts),
    ]
    data_dir = made_up.write_tables(tmp_path / "data", bronze_sales=bronze)
    weekly_revenue = queries.stream_weekly_city_revenue(
        spark, data_dir, str(tmp_path / "output")
    )
    assert collect_sorted_rows(weekly_revenue.drop("city", "week_start")) == [
        (1, 10.0, 1, 20.0)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "output" / "late_sales")).select("order_id")
    ) == [(2,)]


def test_running_stream_applies_changes_incrementally(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path / "data", sales_changes=[made_up.change(2, "delete", hour=5)]
    )
    target = StreamTarget(spark, str(tmp_path / "output"), interval="100 milliseconds")
    job = changes.upsert_orders(stream_table(spark, data_dir, "sales_changes"), target)
    [query] = job.queries
    try:
        for change_id, hour, expected in [(1, 4, []), (3, 6, [(3,)])]:
            made_up.append_source_file(
                tmp_path / "data",
                "sales_changes",
                [made_up.change(change_id, "update", hour)],
            )
            query.processAllAvailable()
            assert collect_sorted_rows(job.result().select("change_id")) == expected
    finally:
        query.stop()


def test_small_batch_appends_delta_and_compaction_rewrites_only_affected_partition(
    large_spark, tmp_path
):
    data_dir = made_up.write_tables(tmp_path / "data")
    target = StreamTarget(large_spark, str(tmp_path / "output"))
    batches = [
        [made_up.change(i, "insert", 5, order_id=i) for i in range(1000)],
        [made_up.change(1000, "delete", 6, order_id=0)],
        [
            made_up.change(1001, "update", 4, order_id=0),
            made_up.change(1002, "update", 7, order_id=1),
        ],
        [made_up.change(1003, "update", 4, order_id=2)],
    ]
    partitions, results = [], []
    for batch in batches:
        made_up.append_source_file(tmp_path / "data", "sales_changes", batch)
        job = changes.upsert_orders(
            stream_table(large_spark, data_dir, "sales_changes"), target, max_deltas=2
        )
        results.append(
            collect_sorted_rows(job.finish().select("order_id", "change_id"))
        )
        partitions.append(
            VersionedStore(large_spark, target.folder("orders")).parts("orders")
        )
    assert results[2] == results[3] == [(1, 1002), *((i, i) for i in range(2, 1000))]
    assert (
        len(partitions[1]) > 3
        and partitions[1] == partitions[2]
        and len(partitions[2].items() - partitions[3].items()) == 1
    )


def test_order_change_match_prunes_event_partitions_outside_time_range(spark, tmp_path):
    bronze = [sale(ingested_at=datetime(2024, 1, 1)), sale()]
    data_dir = made_up.write_tables(tmp_path / "data", bronze_sales=bronze)
    output_dir = tmp_path / "output"
    queries.stream_order_change_match(spark, data_dir, str(output_dir))
    for file in min((output_dir / "events").glob("slot=*")).rglob("*.parquet"):
        file.write_bytes(b"deliberately corrupted, so that reading it would fail")
    made_up.append_source_file(
        tmp_path / "data",
        "sales_changes",
        [made_up.change(1, "update", hour=171, quantity=4)],
    )
    assert collect_sorted_rows(
        queries.stream_order_change_match(spark, data_dir, str(output_dir)).select(
            "quantity_delta"
        )
    ) == [(3,)]


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target = StreamTarget(spark, str(tmp_path / "output"))
    landing_dir.mkdir()
    (landing_dir / "sales_1.csv").write_text(
        "\n".join([HEADER, VALID_LINES[0], "", "broken,on purpose", VALID_LINES[1]])
    )
    (landing_dir / "sales_2.csv").write_text(HEADER)
    assert collect_sorted_rows(
        ingest.ingest_landing_folder(str(landing_dir), target).finish()
    ) == [(1, 2, 1, 4)]

    delete_last_checkpoint_commits(tmp_path / "output")
    shutil.rmtree(tmp_path / "output" / "quarantine")
    (landing_dir / "sales_3.csv").write_text(
        "\n".join([HEADER.upper(), VALID_LINES[0]])
    )
    assert collect_sorted_rows(
        ingest.ingest_landing_folder(str(landing_dir), target).finish()
    ) == [(1, 2, 1, 4), (3, 0, 1, 0)]
    quarantined = target.read("quarantine", ingest.QUARANTINE_SCHEMA).drop("file")
    assert collect_sorted_rows(quarantined) == [
        (1, "field_count", "broken,on purpose"),
        (3, "bad_header", VALID_LINES[0]),
    ]
