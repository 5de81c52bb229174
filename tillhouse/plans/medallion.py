"""The full-refresh pipeline: ingestion, quality gate, Silver, warehouse load, star schema and model tests.

Every step overwrites its output and reads only completed input, so the pipeline is safe to rerun
whatever state a previous run left. A checkpoint journal lets a restart skip completed steps.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.errors import DataError
from tillhouse.ingest.exports import ingest_extract
from tillhouse.layout import Lakehouse
from tillhouse.quality import gate
from tillhouse.quality.checks import KnownNames
from tillhouse.schemas import SALE_SCHEMA
from tillhouse.session import map_concurrently
from tillhouse.silver import transform
from tillhouse.sources.datasets import finished_at, read_dataset, write_and_read_back
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.versioned import Journal
from tillhouse.warehouse import load, model_tests, staging, star
from tillhouse.warehouse.dimensions import STAR_DIMENSIONS, Dimension

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvExtract:
    """CSV files to ingest. ``multiline`` allows line breaks in quoted fields."""

    path: str
    multiline: bool = False


@dataclass(frozen=True)
class Step:
    """A pipeline step. ``action`` returns a row count, and ``output`` is the path of the dataset it writes, if any."""

    name: str
    action: Callable[[], int]
    output: str | None = None


@dataclass
class RunResult:
    """The outcome of each step. Steps with neither a row count nor an error were skipped."""

    step_names: Sequence[str]
    row_counts: dict[str, int] = field(default_factory=dict)
    errors: dict[str, DataError] = field(default_factory=dict)

    def status(self, step_name: str) -> str:
        return (
            "ok"
            if step_name in self.row_counts
            else "failed" if step_name in self.errors else "skipped"
        )

    def raise_for_failure(self) -> None:
        """Raise the error that halted the run, if any."""
        for error in self.errors.values():
            raise error


def run_medallion(
    lake: Lakehouse,
    source: CsvExtract | DataFrame,
    known_names: KnownNames,
    run_id: str | None = None,
    last_step: str = "tests",
) -> RunResult:
    """Run the pipeline through ``last_step``, starting each stage only if the previous ones succeeded.

    ``source`` is the CSV to ingest, or Bronze rows that are already stored. A ``DataError`` stops the
    run and is reported in the result; any other error is raised. To resume a run, pass the same
    ``run_id`` and the same input. The result is also persisted: see :func:`read_run_report`.
    """
    stages = _build_stages(lake, source, known_names)
    result = RunResult([step.name for stage in stages for step in stage])
    if last_step not in result.step_names:
        raise ValueError(
            f"Unknown step {last_step!r}; choose from {', '.join(result.step_names)}."
        )

    checkpoint = _RunCheckpoint(lake, run_id or uuid.uuid4().hex)
    for stage in stages:
        outcomes = map_concurrently(lake.spark, checkpoint.finish, stage)
        for step, outcome in zip(stage, outcomes, strict=True):
            (result.errors if isinstance(outcome, DataError) else result.row_counts)[
                step.name
            ] = outcome
        checkpoint.save()
        if result.errors or last_step in result.row_counts:
            break

    report_rows = (
        (step_no, name, result.status(name), result.row_counts.get(name))
        for step_no, name in enumerate(result.step_names, start=1)
    )
    schema = "step_no bigint, step_name string, status string, row_count bigint"
    write_and_read_back(
        create_local_dataframe(lake.spark, report_rows, schema).coalesce(1),
        lake.run_report,
    )
    return result


def read_run_report(lake: Lakehouse) -> DataFrame:
    """Read the ``status`` (``ok``, ``failed`` or ``skipped``) and ``row_count`` of each step in the latest run."""
    return read_dataset(lake.spark, lake.run_report)


class _RunCheckpoint:
    """Tracks the completed steps of a run across attempts.

    A step's checkpoint is valid as long as its output has not been overwritten and no upstream step
    had to rewrite its own output.
    """

    def __init__(self, lake: Lakehouse, run_id: str):
        self._spark = lake.spark
        self._journal = Journal(lake.spark, lake.run_journal)
        is_same_run = self._journal.entries.get("run_id") == run_id
        self._earlier = self._journal.entries["steps"] if is_same_run else {}
        self._finished: dict[str, dict] = {}
        self._journal.entries = {"run_id": run_id, "steps": self._finished}
        self._wrote_anew = False

    def finish(self, step: Step) -> int | DataError:
        """Run ``step`` unless it has a valid checkpoint, and return its row count or the ``DataError`` it raised."""
        record = self._earlier.get(step.name)
        if record and record["finished_at"] == finished_at(self._spark, step.output):
            logger.info("Step %s is done already", step.name)
            self._finished[step.name] = record
            return record["row_count"]
        self._wrote_anew |= step.output is not None
        try:
            row_count = step.action()
        except DataError as error:
            logger.error("Step %s failed: %s", step.name, error)
            return error
        if step.output:
            self._finished[step.name] = {
                "row_count": row_count,
                "finished_at": finished_at(self._spark, step.output),
            }
        return row_count

    def save(self) -> None:
        """After a stage, invalidate downstream checkpoints and save the journal if any step with an output has run."""
        if self._wrote_anew:
            self._earlier = {}
            self._journal.save()


def _build_stages(
    lake: Lakehouse, source: CsvExtract | DataFrame, known_names: KnownNames
) -> list[list[Step]]:
    """Build the stages in execution order. Steps within a stage are independent of each other."""
    spark = lake.spark
    warehouse = lake.warehouse
    models = lake.models
    is_csv = isinstance(source, CsvExtract)

    def read_bronze() -> DataFrame:
        return read_dataset(spark, lake.bronze, SALE_SCHEMA) if is_csv else source

    def ingest() -> int:
        return (
            ingest_extract(spark, source.path, lake.bronze, source.multiline)
            if is_csv
            else source.count()
        )

    def write_totals() -> int:
        return transform.write_totals(spark, lake.silver_clean, lake.silver_totals)

    def build_load_step(name: str, table: str, dataset_path: str) -> Step:
        return Step(
            name,
            partial(load.load_table, warehouse, table, dataset_path),
            warehouse.folder(table),
        )

    def write_dimension(dimension: Dimension) -> int:
        return star.write_dimension(
            staging.read_staged_sales(models), models, dimension
        ).count()

    def write_facts() -> int:
        return star.store_facts(staging.read_staged_sales(models), models).count()

    def run_model_tests() -> int:
        model_tests.enforce_tests(models, lake.test_report)
        return models.table(star.FACT_TABLE).count()

    return [
        [Step("bronze", ingest, lake.bronze if is_csv else None)],
        [
            Step(
                "gate",
                lambda: gate.enforce(read_bronze(), known_names, lake.gate_report),
                lake.gate_report,
            )
        ],
        [
            Step(
                "silver_clean",
                lambda: transform.write_clean(read_bronze(), lake.silver_clean),
                lake.silver_clean,
            )
        ],
        [Step("silver_aggregated", write_totals, lake.silver_totals)],
        [build_load_step("warehouse_clean", load.CLEAN_TABLE, lake.silver_clean)],
        [
            build_load_step(
                "warehouse_aggregated", load.TOTALS_TABLE, lake.silver_totals
            )
        ],
        [Step("staging", partial(staging.publish_staging, warehouse, models))],
        [
            Step(dim.table, partial(write_dimension, dim), models.folder(dim.table))
            for dim in STAR_DIMENSIONS
        ],
        [Step("fact_sales", write_facts, models.folder(star.FACT_TABLE))],
        [Step("tests", run_model_tests)],
    ]
