"""The incremental pipeline, which processes only new batches when the history is too large for a full refresh.

Each batch goes through the quality gate separately. Passing batches are written to Silver, the totals and the star
schema in one atomic commit, so the layers are always consistent and an interrupted run changes nothing.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tillhouse.errors import MissingBatchIdError
from tillhouse.functions.money import Money
from tillhouse.functions.sales import is_sale
from tillhouse.ingest.history import find_new_batch_ids
from tillhouse.operators.skew import filter_by_ids
from tillhouse.quality.checks import KnownNames
from tillhouse.quality.gate import batch_report
from tillhouse.schemas import SOURCE_TABLES
from tillhouse.sources.scratch import ScratchTables
from tillhouse.sources.versioned import VersionedStore
from tillhouse.warehouse import model_tests
from tillhouse.warehouse.current import CurrentOrders, get_latest_sales
from tillhouse.warehouse.incremental import SUMS_TABLE
from tillhouse.warehouse.star import FACT_TABLE

logger = logging.getLogger(__name__)

VERDICTS_TABLE = "delivery_verdicts"

_RUNS_TABLE = "runs"
_TESTS_TABLE = "model_tests"


def run_nightly(
    bronze_df: DataFrame,
    known_names: KnownNames,
    root: str,
    run_no: int,
    retry_held: bool = False,
) -> None:
    """Publish new Bronze batches that pass the quality gate to ``root``, unless ``run_no`` is already committed.

    A failing batch is quarantined. Set ``retry_held`` to revalidate quarantined batches after fixing their rows or
    the known names. Orders are deduplicated by keeping the last sale ingested. An unparseable date gets a null key.
    The model tests run on the dimensions and on the stored facts of all orders affected by the run; see
    :func:`read_model_test_report`. Raises ``MissingBatchIdError`` if any row has a null ``batch_id``.
    """
    store = VersionedStore(bronze_df.sparkSession, root)
    run_no_col = lit(run_no).cast("long").alias("run_no")
    if str(run_no) in store.parts(_RUNS_TABLE):
        return
    checked_batches = store.read_or_empty(
        VERDICTS_TABLE, "batch_id bigint, passed boolean"
    )
    pending_ids = find_new_batch_ids(
        bronze_df, checked_batches.filter("passed") if retry_held else checked_batches
    )
    if not pending_ids.filter(col("batch_id").isNull()).isEmpty():
        raise MissingBatchIdError(
            "Bronze has rows without a batch_id, so its deliveries cannot be told apart."
        )
    gate_results = store.append(
        VERDICTS_TABLE,
        batch_report(filter_by_ids(bronze_df, pending_ids), known_names).select(
            "*", run_no_col
        ),
    )

    valid_sales = filter_by_ids(
        bronze_df, gate_results.filter("passed").select("batch_id")
    ).filter(is_sale())
    with ScratchTables() as scratch:
        order_counts = _publish(
            valid_sales.select(*SOURCE_TABLES["bronze_sales"].names),
            store,
            run_no,
            scratch,
        )
    published_count, quarantined_count = gate_results.agg(
        count_if("passed"), count_if(~col("passed"))
    ).first()
    counts = {
        "published_batches": published_count,
        "held_batches": quarantined_count,
        **order_counts,
    }
    count_columns = (
        lit(count).cast("long").alias(name) for name, count in counts.items()
    )
    revenue = Money.of("revenue").sum().double().alias("total_revenue")
    store.write(
        _RUNS_TABLE,
        store.read(SUMS_TABLE).agg(run_no_col, *count_columns, revenue),
        part=str(run_no),
    )
    store.commit()
    logger.info("Committed run %d to %s", run_no, root)


def _publish(
    valid_sales: DataFrame, store: VersionedStore, run_no: int, scratch: ScratchTables
) -> dict[str, int]:
    """Upsert sales into the layers, run the model tests, and return the counts of new and resent orders."""
    orders = CurrentOrders(store)
    order_ids = scratch.materialize(valid_sales.select("order_id").distinct())
    existing_sales = scratch.materialize(
        orders.sales.rows_with(order_ids).select(*valid_sales.columns)
    )
    orders.replace(
        existing_sales.select("order_id"),
        scratch.materialize(get_latest_sales(valid_sales.unionByName(existing_sales))),
    )

    facts = orders.facts.rows_with(order_ids)
    test_results = model_tests.evaluate(
        facts.sparkSession,
        lambda name: facts if name == FACT_TABLE else store.read(name),
    )
    store.write(
        _TESTS_TABLE,
        test_results.withColumn("run_no", lit(run_no).cast("long")),
        part=str(run_no),
    )
    resent_count = existing_sales.count()
    return {
        "new_orders": order_ids.count() - resent_count,
        "resent_orders": resent_count,
    }


def get_published_rows(bronze_df: DataFrame, root: str) -> DataFrame:
    """Return the Bronze rows of batches that passed the quality gate."""
    gate_results = VersionedStore(bronze_df.sparkSession, root).read(VERDICTS_TABLE)
    return filter_by_ids(bronze_df, gate_results.filter("passed").select("batch_id"))


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Read the totals by city and product for all published sales."""
    return CurrentOrders(VersionedStore(spark, root)).totals()


def read_model_test_report(spark: SparkSession, root: str, run_no: int) -> DataFrame:
    """Read the model test results for one run."""
    return VersionedStore(spark, root).read(_TESTS_TABLE, [str(run_no)]).drop("run_no")


def read_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Read each run's batch and order counts, total published revenue after the run, and failed test count."""
    store = VersionedStore(spark, root)
    failure_counts = (
        store.read(_TESTS_TABLE)
        .groupBy("run_no")
        .agg(count_if(~col("passed")).alias("failed_tests"))
    )
    return store.read(_RUNS_TABLE).join(failure_counts, "run_no")
