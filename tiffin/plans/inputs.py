"""Inputs shared by the jobs: typed and cleaned tables, built lazily from a folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tiffin.operators.cleaning import clean_tables
from tiffin.sources.schemas import TABLE_NAMES
from tiffin.sources.tables import Tables, conform_types, read_tables


def raw_tables(spark: SparkSession, folder: str) -> Tables:
    return read_tables(spark, folder)


def typed_tables(spark: SparkSession, folder: str) -> Tables:
    """Raw tables cast to their declared types (money text becomes decimal)."""
    raw = read_tables(spark, folder)
    fields = dict(zip(TABLE_NAMES, ("orders", "customers", "restaurants", "partners", "payments", "ratings", "behavior")))
    return Tables.from_names({n: (lambda n=n: conform_types(getattr(raw, fields[n]), n)) for n in TABLE_NAMES})


def cleaned_tables(spark: SparkSession, folder: str) -> Tables:
    """Typed tables with every cleaning rule applied, as lazy projections over the scans."""
    return clean_tables(typed_tables(spark, folder))
