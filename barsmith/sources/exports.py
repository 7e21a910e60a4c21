"""Round-trip exports of result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.sources.bars import export_table


def export_daily_features(spark: SparkSession, daily: DataFrame, path: str) -> DataFrame:
    """Write daily features to ``path/csv`` (with header) and ``path/json``
    (JSON lines); return the rows read back from JSON with the same schema."""
    export_table(daily, f"{path}/csv", "csv")
    export_table(daily, f"{path}/json", "json")
    return spark.read.schema(daily.schema).json(f"{path}/json")
