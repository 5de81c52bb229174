"""Named tables and views in the session catalog."""

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import IncompleteOutputError
from tillhouse.sources.datasets import require_committed, require_safe_to_overwrite
from tillhouse.sources.files import Location
from tillhouse.sources.versioned import Journal

_DESCRIPTION_FILE = "_description.txt"


@dataclass(frozen=True)
class RelationDescription:
    """Catalog comments for a table or view and, optionally, its ``columns``."""

    text: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Namespace:
    """A catalog database whose tables are stored in ``<location>/<table>``.

    The files are the source of truth. With a non-persistent catalog, such as Spark's default, tables, views
    and descriptions are re-registered on first use, so stages can run as separate applications.
    """

    spark: SparkSession
    name: str
    location: str

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.name):
            raise ValueError(f"{self.name!r} is not a valid namespace name.")

    @classmethod
    def private(cls, spark: SparkSession, prefix: str, location: str) -> "Namespace":
        """Return a namespace named by a hash of its location, so jobs in different directories never share tables."""
        return cls(
            spark,
            f"{prefix}_{hashlib.sha256(location.encode()).hexdigest()[:12]}",
            location,
        )

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION :folder",
            {"folder": self.location},
        )

    def qualified(self, table: str) -> str:
        """Return the quoted, qualified SQL name of ``table``."""
        return f"`{self.name}`.`{table}`"

    def folder(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.location}/{table}"

    def replace_table(
        self,
        table: str,
        df: DataFrame,
        description: RelationDescription = RelationDescription(),
    ) -> DataFrame:
        """Overwrite the data, schema and description of ``table`` and return the stored table."""
        self.create()
        require_safe_to_overwrite(self.spark, self.folder(table))
        column_metadata = {
            name: {"comment": text} for name, text in description.columns.items()
        }
        commented_df = df.select(
            *(
                df[name].alias(name, metadata=column_metadata.get(name))
                for name in df.columns
            )
        )
        commented_df.write.saveAsTable(
            self.qualified(table), "parquet", "overwrite", path=self.folder(table)
        )
        if description.text:
            self._description_file(table).create_with_text(description.text)
            self._comment_on(table, description.text)
        return self.spark.table(self.qualified(table))

    def replace_view(
        self,
        view: str,
        columns: Sequence[str],
        source: "Namespace",
        table: str,
        description: RelationDescription,
    ) -> None:
        """Create or replace a view of SQL expressions over a table. Only the definition is stored, not the data."""
        definition = Journal(self.spark, self.folder(view))
        definition.entries = {
            "columns": columns,
            "source": [source.name, source.location],
            "table": table,
        }
        definition.entries["description"] = asdict(description)
        self._create_view(view, **definition.entries)
        definition.save()

    def table(self, table: str) -> DataFrame:
        """Read ``table``, raising if its write was not committed."""
        require_committed(self.spark, self.folder(table))
        if not self.spark.catalog.tableExists(self.qualified(table)):
            self.create()
            self.spark.catalog.createTable(
                self.qualified(table), self.folder(table), "parquet"
            )
            if self._description_file(table).exists():
                self._comment_on(table, self._description_file(table).read_text())
        return self.spark.table(self.qualified(table))

    def view(self, view: str) -> DataFrame:
        """Read ``view``, raising if it has not been published."""
        if not self.spark.catalog.tableExists(self.qualified(view)):
            definition = Journal(self.spark, self.folder(view)).entries
            if not definition:
                raise IncompleteOutputError(
                    f"{self.folder(view)} holds no view; run the step that publishes it."
                )
            self._create_view(view, **definition)
        return self.spark.table(self.qualified(view))

    def _create_view(
        self,
        view: str,
        columns: Sequence[str],
        source: list[str],
        table: str,
        description: dict,
    ) -> None:
        source_namespace = Namespace(self.spark, *source)
        column_names = source_namespace.table(table).selectExpr(*columns).columns
        columns_ddl = ", ".join(
            f"`{name}` COMMENT {_quote_sql_string(description['columns'].get(name, ''))}"
            for name in column_names
        )
        self.create()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(view)} ({columns_ddl}) COMMENT {_quote_sql_string(description['text'] or '')} "
            f"AS SELECT {', '.join(columns)} FROM {source_namespace.qualified(table)}"
        )

    def _comment_on(self, table: str, text: str) -> None:
        self.spark.sql(
            f"COMMENT ON TABLE {self.qualified(table)} IS {_quote_sql_string(text)}"
        )

    def _description_file(self, table: str) -> Location:
        return Location(self.spark, f"{self.folder(table)}/{_DESCRIPTION_FILE}")


def _quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
