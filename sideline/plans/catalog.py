"""Catalog of predefined queries that the CLI can run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sideline.plans import (
    enrichment,
    evaluation,
    feed,
    history,
    inputs,
    live,
    serving,
    training,
)
from sideline.sources.tables import replace_table

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        history,
        inputs,
        feed,
        live,
        serving,
        evaluation,
        enrichment,
        training,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def list_queries() -> str:
    """List the name and description of each predefined query."""
    return "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a data directory and write the result to ``output``, if given."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    result = QUERIES[name](spark, data_dir)
    return replace_table(result, output) if output else result
