"""Read season files, whose schema has evolved over the years, into a common schema."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.missing import FLOAT_TYPES, nan_to_null
from sideline.schemas import ALL_SEASONS_SCHEMA, Schema
from sideline.sources.files import exists
from sideline.sources.tables import table_path

log = logging.getLogger(__name__)


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the columns of ``schema`` by name. Missing columns and NaN values become null."""
    source_types = dict(df.dtypes)
    return df.select(
        *[
            _cast_column(name, source_types.get(name), target_type).alias(name)
            for name, target_type in schema.items()
        ]
    )


def _cast_column(name: str, source_type: str | None, target_type: str) -> Column:
    if source_type is None:
        return F.lit(None).cast(target_type)
    if source_type not in FLOAT_TYPES:
        return F.col(name).try_cast(target_type)
    if target_type in ("int", "bigint"):
        # A plain cast would truncate fractions and clamp 2**63 to the maximum bigint.
        value = F.col(name)
        return F.when(
            (value == F.rint(value)) & (value < 2.0**63), value.try_cast(target_type)
        )
    return nan_to_null(name).cast(target_type)


def get_season_paths(data_dir: str) -> list[str]:
    """Return the paths of the season tables with the legacy and current schemas."""
    return [table_path(data_dir, "archive_plays"), table_path(data_dir, "plays")]


def read_seasons(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each table with its own schema, then conform and union them. Missing (unpublished) seasons are skipped."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if not existing_paths:
        raise FileNotFoundError(f"none of the season tables exists: {', '.join(paths)}")
    for path in sorted(set(paths) - set(existing_paths)):
        log.warning("skipping absent season table %s", path)
    return reduce(
        DataFrame.unionByName,
        [
            conform_to_schema(spark.read.parquet(path), ALL_SEASONS_SCHEMA)
            for path in existing_paths
        ],
    )
