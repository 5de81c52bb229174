"""The ready-made queries by name, and the plain SQL that states what most of them must return."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

AREAS = (
    "ingest",
    "quality",
    "silver",
    "warehouse",
    "plans",
    "monitoring",
    "reports",
    "sketches",
    "models",
    "streaming",
)


def get_area_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of an area's ``queries`` module. Each takes a session and a folder of source tables."""
    module = import_module(f"tillhouse.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """The queries of all areas."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def with_shared_tables(statement: str) -> str:
    """A DuckDB statement made self-contained by putting the definitions of ``shared_tables.sql`` before it."""
    shared = (
        resources.files("tillhouse")
        .joinpath("shared_tables.sql")
        .read_text(encoding="utf-8")
    )
    return f"{shared}SELECT * FROM (\n{statement}\n)"


def load_reference_sql() -> dict[str, str]:
    """By query name: a DuckDB statement over the source tables that says the same in the most direct way.

    The statements ignore scale and share no code with the jobs, which is what makes them a test.
    """
    files = (
        file
        for area in AREAS
        for file in resources.files(f"tillhouse.{area}").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): with_shared_tables(
            file.read_text(encoding="utf-8")
        )
        for file in sorted(files, key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
