"""Reading the league's input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchstats.sources.schemas import INPUTS


def table_path(root: str, name: str) -> str:
    """Path of one input table's Parquet file or folder under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, so no column type is guessed."""
    return spark.read.schema(INPUTS[name]).parquet(table_path(root, name))
