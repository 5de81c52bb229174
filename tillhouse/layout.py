"""Storage locations of the lakehouse layers."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.sources.catalog import Namespace
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import scratch_path


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` as an absolute URI, defaulting to a new application-scoped scratch directory."""
    return Location(spark, output_dir).uri() if output_dir else scratch_path(spark)


@dataclass(frozen=True)
class Lakehouse:
    """Storage locations for a full pipeline run. Each may be any path or URI accessible to Spark."""

    spark: SparkSession
    bronze: str
    silver_clean: str
    silver_totals: str
    warehouse: Namespace
    models: Namespace
    reports: str

    def __post_init__(self):
        """Reject overlapping locations, since overwriting one would destroy the other while it is being read."""
        paths = [self.bronze, self.silver_clean, self.silver_totals, self.reports]
        paths += [self.warehouse.location, self.models.location]
        uris = sorted(
            Location(self.spark, path).uri().rstrip("/") + "/" for path in paths
        )
        for uri, next_uri in zip(uris, uris[1:]):
            if next_uri.startswith(uri):
                raise ValueError(f"The locations {uri} and {next_uri} overlap.")

    @classmethod
    def under(
        cls, spark: SparkSession, root: str | None, namespace: str | None = None
    ) -> "Lakehouse":
        """Build the standard layout under ``root``.

        Warehouse tables are registered in the catalog under ``namespace`` and models under ``<namespace>_models``.
        If ``namespace`` is omitted, both get generated names specific to ``root``.
        """
        root = resolve_output_root(spark, root)
        warehouse = f"{root}/warehouse"
        models = f"{root}/models"
        if namespace:
            namespaces = Namespace(spark, namespace, warehouse), Namespace(
                spark, f"{namespace}_models", models
            )
        else:
            namespaces = Namespace.private(
                spark, "retail", warehouse
            ), Namespace.private(spark, "models", models)
        silver_paths = f"{root}/silver/sales_clean", f"{root}/silver/sales_aggregated"
        return cls(
            spark, f"{root}/bronze/sales", *silver_paths, *namespaces, f"{root}/reports"
        )

    @property
    def refused_exports(self) -> str:
        return f"{self.reports}/refused_exports"

    @property
    def quarantined_lines(self) -> str:
        return f"{self.reports}/quarantined_lines"

    @property
    def gate_report(self) -> str:
        return f"{self.reports}/quality_gate"

    @property
    def test_report(self) -> str:
        return f"{self.reports}/model_tests"

    @property
    def run_report(self) -> str:
        return f"{self.reports}/run"

    @property
    def run_journal(self) -> str:
        return f"{self.reports}/journal"
