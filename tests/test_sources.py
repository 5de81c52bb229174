"""Test that the storage layer detects incomplete writes and prevents accidental overwrites."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import xxhash64

from tests.compare import collect_sorted_rows
from tillhouse.errors import IncompleteOutputError
from tillhouse.layout import Lakehouse
from tillhouse.session import temporary_settings
from tillhouse.sources.catalog import Namespace
from tillhouse.sources.datasets import read_dataset, write_and_read_back, write_dataset
from tillhouse.sources.ranged import RangePartitionedTable
from tillhouse.sources.scratch import ScratchTables, materialize, scratch_path
from tillhouse.sources.sizes import repartition_small_scan
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.versioned import VersionedStore


def test_incomplete_dataset_fails_on_read_but_can_be_overwritten(spark, tmp_path):
    write_dataset(spark.range(3), str(tmp_path))
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(IncompleteOutputError):
        read_dataset(spark, str(tmp_path))
    assert collect_sorted_rows(write_and_read_back(spark.range(1), str(tmp_path))) == [
        (0,)
    ]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_dataset(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_lakehouse_rejects_overlapping_paths(spark, tmp_path):
    lake = Lakehouse.under(spark, str(tmp_path))
    with pytest.raises(ValueError, match="overlap"):
        replace(lake, bronze=f"{lake.silver_clean}/input")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(urlparse(file).path).is_relative_to(checkpoint_dir) for file in files
    )


def test_scratch_cleanup_deletes_only_owned_tables(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    external_df = materialize(spark.range(1))
    with ScratchTables() as scratch:
        old_df = scratch.materialize(external_df)
        new_df = scratch.materialize(external_df)
        scratch.keep_only(new_df)
        assert list(map(exists_on_disk, [external_df, old_df, new_df])) == [
            True,
            False,
            True,
        ]
    assert list(map(exists_on_disk, [external_df, new_df])) == [True, False]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock(conf={})
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session)


def test_repartitions_only_scans_with_too_few_partitions(spark, tmp_path):
    incompressible_df = spark.range(100_000).select("id", xxhash64("id").alias("noise"))
    with temporary_settings(spark, {"spark.sql.files.openCostInBytes": "4m"}):
        single_file_df = write_and_read_back(
            incompressible_df.coalesce(1), str(tmp_path / "one")
        )
        repartitioned_df = repartition_small_scan(single_file_df, "id")
        assert repartitioned_df.rdd.getNumPartitions() > 2
        assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(
            single_file_df
        )
        multi_file_df = write_and_read_back(incompressible_df, str(tmp_path / "many"))
        assert repartition_small_scan(multi_file_df, "id") is multi_file_df


def test_namespace_recovers_table_missing_from_catalog(spark, tmp_path):
    namespace = Namespace.private(spark, "test", str(tmp_path))
    namespace.replace_table("numbers", spark.range(2))
    spark.sql(f"DROP TABLE {namespace.qualified('numbers')}")
    assert collect_sorted_rows(namespace.table("numbers")) == [(0,), (1,)]


def test_namespace_rejects_sql_injection_in_name(spark, tmp_path):
    with pytest.raises(ValueError):
        Namespace(spark, "a`; DROP TABLE b", str(tmp_path))


def test_versioned_writes_commit_atomically(spark, tmp_path):
    writer = VersionedStore(spark, str(tmp_path))
    writer.write("left", spark.range(1))
    writer.commit()
    writer.write("left", spark.range(2))
    writer.write("right", spark.range(3))

    old_snapshot = VersionedStore(spark, str(tmp_path))
    assert (old_snapshot.read("left").count(), old_snapshot.parts("right")) == (1, {})
    writer.commit()
    new_snapshot = VersionedStore(spark, str(tmp_path))
    assert [
        df.count()
        for df in (
            old_snapshot.read("left"),
            new_snapshot.read("left"),
            new_snapshot.read("right"),
        )
    ] == [1, 2, 3]
    assert new_snapshot.unused_folders() == list(old_snapshot.parts("left").values())


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = VersionedStore(spark, str(tmp_path))
    second_writer = VersionedStore(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_range_partitions_split_as_table_grows(large_spark, tmp_path):
    store = VersionedStore(large_spark, str(tmp_path))
    edge_case_ids = [(None,), (-(2**63),), (2**63 - 1,)]
    initial_df = create_local_dataframe(large_spark, edge_case_ids, "id bigint")
    table = RangePartitionedTable(store, "numbers", "id", initial_df.schema)
    table.overwrite(initial_df)
    assert len(store.parts("numbers")) == 2
    table.replace(large_spark.range(2000), large_spark.range(2000))
    assert 6 < len(store.parts("numbers")) < 20
    assert collect_sorted_rows(table.read()) == [
        *edge_case_ids[:2],
        *zip(range(2000)),
        edge_case_ids[2],
    ]
    assert collect_sorted_rows(table.rows_with(large_spark.range(1990, 2010))) == list(
        zip(range(1990, 2000))
    )
