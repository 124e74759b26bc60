"""Typed Parquet mail tables: scan, combine and store.

Tables from different producers may store the mail columns in any order
and may carry extra columns. Scans bind the six mail columns by name (a
missing one is an error) and cast them to the mail schema, so a union of
tables is always column-aligned. Only the selected columns reach the
Parquet reader, and date filters applied later are pushed into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroom.schema import MAIL_SCHEMA


def as_mail_table(df: DataFrame) -> DataFrame:
    """Bind the mail columns of ``df`` by name, in mail order, typed; others are dropped."""
    missing = [f.name for f in MAIL_SCHEMA.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"mail table lacks column(s): {', '.join(missing)}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in MAIL_SCHEMA.fields])


def read_mail_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan one stored mail table, binding columns by name."""
    return as_mail_table(spark.read.parquet(path))


def union_mail_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """All rows of all tables, columns matched by name; a table listed twice counts twice."""
    if not tables:
        raise ValueError("at least one mail table is required")
    return reduce(DataFrame.unionByName, [as_mail_table(t) for t in tables])


def read_mail_tables(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Scan and combine stored mail tables given by path."""
    if not paths:
        raise ValueError("at least one mail table path is required")
    return union_mail_tables([read_mail_table(spark, p) for p in paths])


def write_mail_table(mails: DataFrame, path: str) -> None:
    """Store mails as an unpartitioned Parquet table; fails if ``path`` exists."""
    as_mail_table(mails).write.mode("errorifexists").parquet(path)
