"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.session import output_location

# Texts can be long, so Python workers get few of them at a time.
TEXTS_PER_BATCH = 1000
# How many strings a worker remembers results for, and how long they may be. In scripts
# without spaces a "word" can be a whole sentence, which seldom comes again.
MOST_REMEMBERED = 600_000
LONGEST_REMEMBERED = 32


class Remembered(dict):
    """Results of ``compute`` for strings, kept for the short ones; it starts afresh when full."""

    def __missing__(self, text: str):
        result = self.compute(text)
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[text] = result
        return result


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def small_batches(spark: SparkSession) -> None:
    """Bound the memory of Python workers by the number of texts in a batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back.

    This cuts the lineage: a lost executor costs no recomputation of what came
    before, and later joins know the table's size.
    """
    path = output_location(df.sparkSession, "llm", uuid.uuid4().hex, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_text(function: Callable[[list[str]], dict[str, list]], schema: str,
             text: Column | str = "text") -> Column:
    """A struct column computed in Python from each text (null: empty).

    ``function`` takes a list of texts and returns the fields of ``schema``.
    The column counts as non-deterministic so that Spark evaluates it once and
    doesn't copy it into filters.
    """
    def apply(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(function(texts.fillna("").tolist()))

    udf = F.pandas_udf(apply, schema).asNondeterministic()
    return udf(F.col(text) if isinstance(text, str) else text)


def with_text_columns(docs: DataFrame, column: Column, names: list[str]) -> DataFrame:
    """``docs`` with the fields ``names`` of a struct column in place of columns so named, in any case."""
    holder = free_name(docs, "computed")
    replaced = {name.lower() for name in names}
    kept = [F.col(quoted(c)) for c in docs.columns if c.lower() not in replaced]
    return docs.withColumn(holder, column).select(*kept, *[F.col(holder)[n].alias(n) for n in names])


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
