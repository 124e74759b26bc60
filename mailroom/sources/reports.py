"""JSON report sinks: each report is a new folder holding one JSON line."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_json_report(report: DataFrame, path: str) -> None:
    """Write a one-row report as a single JSON line into a new folder at ``path``.

    The report already holds one row, so gathering it into one file moves
    no more than that row. Fails if ``path`` exists.
    """
    report.coalesce(1).write.mode("errorifexists").json(path)


def write_json_array_report(stamp: str, entries: DataFrame, key: str, field: str, path: str) -> None:
    """Write ``{"timestamp": stamp, field: [entries]}`` as one JSON line into a new folder at ``path``.

    ``entries`` has one row per array element, each row unique in ``key``;
    the array lists them by ``key`` ascending (code-point order), null
    first, with the columns of ``entries`` as element fields. Null fields are
    left out, as Spark's JSON writer does.

    The array is never built as one value, so the report's size is bounded
    by the file system rather than by one task's memory: every task renders
    its own entries to JSON, the rendered entries are shuffled to the single
    writer task, which sorts them (spilling as needed), puts a comma before
    every entry but the first and streams them into the file. Rows are
    joined by a space (JSON whitespace), so the report stays on one line, in
    a ``part-*.json`` file like the JSON writer's. One Spark job; fails if
    ``path`` exists.
    """
    spark = entries.sparkSession
    key_type = entries.schema[key].dataType
    element = F.to_json(F.struct(*[F.col(c) for c in entries.columns]))
    body = entries.select(F.lit(1).alias("part"), F.col(key).alias("sort_key"), element.alias("value"))
    head_text = "{" + json.dumps("timestamp") + ":" + json.dumps(stamp) + "," + json.dumps(field) + ":["

    def edge(part: int, text: str) -> DataFrame:
        return spark.range(1).select(
            F.lit(part).alias("part"), F.lit(None).cast(key_type).alias("sort_key"), F.lit(text).alias("value")
        )

    rows = edge(0, head_text).unionByName(body).unionByName(edge(2, "]}"))
    ordered = rows.repartition(1).sortWithinPartitions("part", F.col("sort_key").asc_nulls_first())
    # In the one sorted partition the head is row 0 and the first entry row 1.
    position = ordered.withColumn("position", F.monotonically_increasing_id())
    text = position.select(
        F.when((F.col("part") == F.lit(1)) & (F.col("position") > F.lit(1)), F.concat(F.lit(","), F.col("value")))
        .otherwise(F.col("value"))
        .alias("value")
    )
    text.write.mode("errorifexists").option("lineSep", " ").text(path)
    _name_parts_json(spark, path)


def _name_parts_json(spark: SparkSession, folder: str) -> None:
    """Give the text part files this job just wrote in ``folder`` the ``.json`` extension."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("part-") and name.endswith(".txt"):
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(root, name[: -len(".txt")] + ".json"))


def read_json_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report folder back with the report's schema (absent fields are null)."""
    return spark.read.schema(schema).json(path)
