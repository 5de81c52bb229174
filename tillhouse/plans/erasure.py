"""Process customer erasure requests in Silver and the star schema.

Versioned tables would retain erased sales in older files, so these tables are updated in place. Sales and facts
are co-partitioned, with one file per partition, sorted by customer. A run first stages the retained sales of the
affected partitions, records this in the journal, and only then overwrites both layers from the staged data; a restart
repeats the overwrite. Every run replaces the staged data, so it contains no erased sales either. Partitions are
rewritten without a shuffle, unless the requests or a dimension are too large to broadcast.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, spark_partition_id
from pyspark.sql.types import StructType

from tillhouse.functions.dates import try_parse_date
from tillhouse.functions.sales import order_size, total_value
from tillhouse.operators.skew import is_broadcast, lookup_join, filter_by_ids
from tillhouse.schemas import (
    CLEAN_SALE_SCHEMA,
    FACT_SCHEMA,
    SALE_COLUMNS,
    SOURCE_TABLES,
)
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.silver import totals
from tillhouse.sources.datasets import (
    COMPACT_PARQUET_OPTIONS,
    read_dataset,
    write_and_read_back,
    without_partition_sort,
    write_dataset,
)
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import ScratchTables
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.versioned import Journal
from tillhouse.warehouse.dimensions import (
    STAR_DIMENSIONS,
    Dimension,
    with_average_prices,
)
from tillhouse.warehouse.incremental import SUMS_TABLE
from tillhouse.warehouse.load import CLEAN_TABLE, TOTALS_TABLE
from tillhouse.warehouse.star import FACT_TABLE, fact_rows, join_dimensions

logger = logging.getLogger(__name__)

LEDGER_TABLE = "erasures"

_PARTITIONED_SCHEMAS = {CLEAN_TABLE: CLEAN_SALE_SCHEMA, FACT_TABLE: FACT_SCHEMA}
_COUNT_COLUMNS = {CLEAN_TABLE: "silver_rows", FACT_TABLE: "fact_rows"}
_CHANGED_PARTITIONS = f"{CLEAN_TABLE}_parts"
_SORT_COLUMNS = ("part", "customer_id", "order_id")
_STAGING_DIRS_GLOB = "{.spark-staging-*,_temporary}"
_UNPARTITIONED_TABLES = (SUMS_TABLE, TOTALS_TABLE, "dim_product", LEDGER_TABLE)
_LEDGER_SCHEMA = (
    StructType([*SOURCE_TABLES["erasure_requests"]])
    .add("silver_rows", "long")
    .add("fact_rows", "long")
)


@dataclass(frozen=True)
class ErasableLayers:
    """Silver, its totals and the star schema as datasets under ``root``, with a ledger of completed erasures."""

    spark: SparkSession
    root: str

    def build(self, clean_df: DataFrame, rows_per_file: int = 2_000_000) -> None:
        """Rebuild all layers from clean sales. This resets the ledger, so all requests become pending again."""
        num_files = max(
            self.spark.sparkContext.defaultParallelism,
            clean_df.count() // rows_per_file,
        )
        partitioned_df = clean_df.select(*SALE_COLUMNS).repartitionByRange(
            num_files, "customer_id", "order_id"
        )
        sorted_df = partitioned_df.withColumn(
            "part", spark_partition_id()
        ).sortWithinPartitions(*_SORT_COLUMNS)
        # These columns are cheaper to recompute than to shuffle.
        derived_columns = {"total_value": total_value(), "order_size": order_size()}
        self._note_prepared(False)
        _write_partitions(
            sorted_df.withColumns(derived_columns), self._path(CLEAN_TABLE)
        )
        typed_sales = self.read(CLEAN_TABLE).withColumn(
            "order_date", try_parse_date("order_date")
        )
        run_concurrently(
            self.spark,
            partial(self._store_star, typed_sales),
            partial(self._store_totals, typed_sales),
        )
        write_dataset(
            create_local_dataframe(self.spark, [], _LEDGER_SCHEMA),
            self._path(LEDGER_TABLE),
        )

    def erase(self, requests: DataFrame) -> None:
        """Complete any interrupted run, then delete all sales of customers with pending ``requests``."""
        if Journal(self.spark, self._path("journal")).entries.get("prepared"):
            self._publish()
        with ScratchTables() as scratch:
            pending_df = scratch.materialize(
                requests.join(self.read(LEDGER_TABLE), "request_id", "anti")
            )
            if not pending_df.isEmpty():
                self._prepare(
                    pending_df,
                    scratch.materialize(
                        pending_df.select("customer_id").dropna().distinct()
                    ),
                )
                self._publish()
        for folder in self.abandoned_folders():
            logger.warning(
                "A killed write left %s behind. It may still hold erased sales; please remove it.",
                folder,
            )

    def abandoned_folders(self) -> list[str]:
        """List Spark staging directories left by killed writes. Readers ignore them and erasure does not purge them."""
        table_dirs = (
            Location(self.spark, self._path(table)) for table in _PARTITIONED_SCHEMAS
        )
        return [
            (table_dir / name).uri()
            for table_dir in table_dirs
            for name in table_dir.names(_STAGING_DIRS_GLOB)
        ]

    def read(self, table: str) -> DataFrame:
        """Read the current contents of ``table``."""
        return self._read(self._path(table), table)

    def sales_by_layer(self) -> DataFrame:
        """Return the union of the sales in both layers, with ``layer`` set to ``silver`` or ``star``."""
        silver_df = self.read(CLEAN_TABLE).withColumns(
            {"layer": lit("silver"), "order_date": try_parse_date("order_date")}
        )
        star_df = join_dimensions(self.read(FACT_TABLE), self.read).withColumn(
            "layer", lit("star")
        )
        output_columns = [
            "layer",
            *(name for name in CLEAN_SALE_SCHEMA.names if name != "order_size"),
        ]
        return silver_df.select(*output_columns).union(star_df.select(*output_columns))

    def _store_star(self, typed_sales: DataFrame) -> None:
        def write_dimension(dimension: Dimension) -> None:
            write_dataset(dimension.build(typed_sales), self._path(dimension.table))

        map_concurrently(self.spark, write_dimension, STAR_DIMENSIONS)
        _write_partitions(
            _build_partitioned_facts(typed_sales, self.read), self._path(FACT_TABLE)
        )

    def _store_totals(self, typed_sales: DataFrame) -> None:
        sums = write_and_read_back(
            totals.compute_incremental_sums(typed_sales), self._path(SUMS_TABLE)
        )
        write_dataset(totals.finalise_incremental_sums(sums), self._path(TOTALS_TABLE))

    def _prepare(self, requests: DataFrame, customer_ids: DataFrame) -> None:
        erased_by_table = {
            table: filter_by_ids(self.read(table), customer_ids)
            for table in _PARTITIONED_SCHEMAS
        }
        run_concurrently(
            self.spark,
            partial(self._prepare_parts, erased_by_table[CLEAN_TABLE], customer_ids),
            partial(self._prepare_totals, erased_by_table[CLEAN_TABLE]),
            partial(self._prepare_ledger, requests, erased_by_table),
        )
        self._note_prepared(True)

    def _prepare_parts(self, erased_df: DataFrame, customer_ids: DataFrame) -> None:
        partition_ids = write_and_read_back(
            erased_df.select("part").distinct(), self._draft(_CHANGED_PARTITIONS)
        )
        retained_df = lookup_join(
            filter_by_ids(self.read(CLEAN_TABLE), partition_ids),
            customer_ids,
            "customer_id",
            "anti",
        )
        partitioned_df = (
            retained_df
            if is_broadcast(customer_ids)
            else _restore_partitioning(retained_df)
        )
        _write_partitions(
            partitioned_df.select(*erased_df.columns), self._draft(CLEAN_TABLE)
        )

    def _prepare_totals(self, erased_df: DataFrame) -> None:
        sums = write_and_read_back(
            totals.update_incremental_sums(
                self.read(SUMS_TABLE), erased_df.limit(0), erased_df
            ),
            self._draft(SUMS_TABLE),
        )
        write_dataset(totals.finalise_incremental_sums(sums), self._draft(TOTALS_TABLE))
        write_dataset(
            with_average_prices(self.read("dim_product"), sums),
            self._draft("dim_product"),
        )

    def _prepare_ledger(
        self, requests: DataFrame, erased_by_table: dict[str, DataFrame]
    ) -> None:
        for table, count_column in _COUNT_COLUMNS.items():
            erased_counts = (
                erased_by_table[table]
                .groupBy("customer_id")
                .agg(count("*").alias(count_column))
            )
            requests = requests.join(erased_counts, "customer_id", "left")
        ledger_df = self.read(LEDGER_TABLE).unionByName(
            requests.fillna(0, list(_COUNT_COLUMNS.values()))
        )
        write_dataset(ledger_df, self._draft(LEDGER_TABLE))

    def _publish(self) -> None:
        def read_dimension(table: str) -> DataFrame:
            return (
                self._read_draft(table)
                if table in _UNPARTITIONED_TABLES
                else self.read(table)
            )

        def publish_table(table: str) -> None:
            if table == FACT_TABLE:
                typed_sales = self._read_draft(CLEAN_TABLE).withColumn(
                    "order_date", try_parse_date("order_date")
                )
                self._overwrite_parts(
                    table, _build_partitioned_facts(typed_sales, read_dimension)
                )
            elif table == CLEAN_TABLE:
                self._overwrite_parts(table, self._read_draft(table))
            else:
                write_dataset(self._read_draft(table), self._path(table))

        map_concurrently(
            self.spark, publish_table, [*_PARTITIONED_SCHEMAS, *_UNPARTITIONED_TABLES]
        )
        self._note_prepared(False)

    def _overwrite_parts(self, table: str, retained_df: DataFrame) -> None:
        writer = retained_df.write.options(
            partitionOverwriteMode="dynamic", **COMPACT_PARQUET_OPTIONS
        )
        with without_partition_sort(self.spark):
            writer.parquet(self._path(table), "overwrite", "part")
        nonempty_partitions = self._read_draft(CLEAN_TABLE).select("part").distinct()
        empty_partitions = self._read_draft(_CHANGED_PARTITIONS).join(
            nonempty_partitions, "part", "anti"
        )
        for (partition_id,) in empty_partitions.toLocalIterator():
            write_dataset(
                retained_df.drop("part").limit(0),
                self._path(f"{table}/part={partition_id}"),
            )

    def _note_prepared(self, is_prepared: bool) -> None:
        journal = Journal(self.spark, self._path("journal"))
        journal.entries = {"prepared": is_prepared}
        journal.save()

    def _read_draft(self, table: str) -> DataFrame:
        return self._read(self._draft(table), table)

    def _read(self, path: str, table: str) -> DataFrame:
        schema = (
            StructType([*_PARTITIONED_SCHEMAS[table]]).add("part", "integer")
            if table in _PARTITIONED_SCHEMAS
            else None
        )
        return read_dataset(self.spark, path, schema)

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _draft(self, name: str) -> str:
        return f"{self.root}/prepared/{name}"


def _build_partitioned_facts(
    typed_sales: DataFrame, read_dimension: Callable[[str], DataFrame]
) -> DataFrame:
    """Build fact rows from stored sales, preserving their partitioning and sort order."""
    dimensions = {
        dimension.table: read_dimension(dimension.table)
        for dimension in STAR_DIMENSIONS
    }
    facts = fact_rows(typed_sales, dimensions.get, also=["part"])
    return (
        facts
        if all(map(is_broadcast, dimensions.values()))
        else _restore_partitioning(facts)
    )


def _restore_partitioning(df: DataFrame) -> DataFrame:
    """Restore the partitioning and sort order after a shuffle join."""
    return df.repartition("part").sortWithinPartitions(*_SORT_COLUMNS)


def _write_partitions(df: DataFrame, path: str) -> None:
    with without_partition_sort(df.sparkSession):
        write_dataset(df, path, ["part"], **COMPACT_PARQUET_OPTIONS)
