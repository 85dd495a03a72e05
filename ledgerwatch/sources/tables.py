"""Readers for the six raw banking tables.

A table is read with its declared schema: columns stored with another type are
cast (a value that doesn't parse becomes null), and a column missing from the stored file is added with the source
default. Parquet column pruning and filter push-down still apply, because the
casts of stored columns are no-ops that Catalyst removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.sources.schemas import COLUMN_DEFAULTS, RAW_TABLES, raw_schema


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _default(table: str, column: str) -> Column:
    value = COLUMN_DEFAULTS.get(table, {}).get(column)
    if value == "now":
        return F.localtimestamp()
    return F.lit(value)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Give a stored frame the declared column order and types of ``table``."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else _default(table, f.name))
            .try_cast(f.dataType)
            .alias(f.name)
            for f in raw_schema(table).fields
        ]
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table, typed as declared."""
    return conform(spark.read.parquet(table_path(tables_dir, name)), name)


def read_tables(spark: SparkSession, tables_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """The raw tables by name; reads are lazy, so unused tables cost nothing."""
    return {name: read_table(spark, tables_dir, name) for name in names}
