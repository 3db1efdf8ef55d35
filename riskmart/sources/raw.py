"""Delivered source tables."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.schemas import DEFAULT_END, SNAPSHOT, SOURCE_TABLES
from riskmart.sources.csv import read_csv_strings


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One delivered table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, folder: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """The delivered tables of a landing folder, by name."""
    return {name: read_source(spark, folder, name) for name in names}


def csv_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables delivered as ``<folder>/<name>.csv``, each one file or a
    folder of files."""
    files = spark.read.text(f"{folder.rstrip('/')}/*.csv").inputFiles()
    return sorted({re.search(r"([^/]+)\.csv(?:/[^/]*)?$", unquote(file))[1] for file in files})


def read_csv_sources(spark: SparkSession, folder: str, names=None, undated: str = DEFAULT_END) -> dict[str, DataFrame]:
    """The delivered CSV files of a landing folder, by name (default: all of them).

    Every column stays text as delivered, except the snapshot date, by which
    the layers select months.  A table without that column belongs to the month
    ``undated``.
    """
    tables = {name: read_csv_strings(spark, f"{folder.rstrip('/')}/{name}.csv", na_tokens=False) for name in names or csv_tables(spark, folder)}
    return {
        name: rows.withColumn(SNAPSHOT, (F.col(SNAPSHOT) if SNAPSHOT in rows.columns else F.lit(undated)).try_cast("date"))
        for name, rows in tables.items()
    }
