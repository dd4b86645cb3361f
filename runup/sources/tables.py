"""Readers for the stored model and the delivered catalogue lines.

A *tables folder* holds one Parquet table per name: ``hazard_event``,
``hazard_tsunami``, ``hazard_damage``, ``hazard_location`` and
``catalogue_lines`` (each ``<name>.parquet``).  Only the columns a plan uses
are read: every reader returns a lazy DataFrame, so Catalyst prunes columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from runup.schema import MODEL_SCHEMAS

# Stored names of the model tables inside a tables folder.
STORED_NAMES = {
    "event": "hazard_event",
    "tsunami": "hazard_tsunami",
    "damage": "hazard_damage",
    "location": "hazard_location",
}
LINES_TABLE = "catalogue_lines"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered catalogue files, one row per physical line."""
    return read_table(spark, tables_dir, LINES_TABLE)


@dataclass(frozen=True)
class Model:
    """The four linked tables of the catalogue model."""

    event: DataFrame
    tsunami: DataFrame
    damage: DataFrame
    location: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def conform_model_table(df: DataFrame, name: str) -> DataFrame:
    """Select the model columns of ``name`` in their fixed order and types."""
    schema = MODEL_SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_model(spark: SparkSession, tables_dir: str) -> Model:
    """The stored model tables of a tables folder."""
    return Model(
        **{
            name: conform_model_table(read_table(spark, tables_dir, stored), name)
            for name, stored in STORED_NAMES.items()
        }
    )
