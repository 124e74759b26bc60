"""A watched folder of mail files as a streaming DataFrame.

Each new file is one row. The file's modification time is its landing
time, the event time of the sender-activity stream. Files are read whole
with the ``binaryFile`` source and decoded as UTF-8 (invalid bytes become
U+FFFD). Spark's file sources skip zero-byte files, so an empty file that
lands produces no row.

The path may be a glob such as ``<folder>/*`` when deliveries land as
subfolders; moving a finished subfolder into place makes its files visible
to the stream at once.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mailroom.functions.dates import stream_date
from mailroom.functions.text import stream_word_count
from mailroom.operators.normalize import normalize_mails

_BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

LANDED = "landed"
PROCESSING = "processing"


# Files dated this long before the newest one are still read.
MAX_FILE_AGE = "3650d"


def mail_file_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
    **options: str,
) -> DataFrame:
    """Stream of (path, landed_at, content), one row per file landing in ``folder``.

    ``max_files_per_trigger`` bounds a micro-batch, so that a backlog is
    worked off in steps. The stream remembers the names of all files younger
    than ``max_file_age`` and skips older ones for good. Where so many names
    become a burden, pass Spark's ``cleanSource`` options to archive or
    delete files that have been read, or lower the age.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.option("maxFileAge", max_file_age).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder)
    return files.select(
        "path",
        F.col("modificationTime").alias("landed_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def delivery_number(path: Column) -> Column:
    """The number at the end of the name of a file's folder; 0 without one."""
    return F.coalesce(F.regexp_extract(path, r"([0-9]+)/[^/]*\z", 1).try_cast("long"), F.lit(0))


_PARTITIONS = "spark.sql.shuffle.partitions"


def start_stream(spark: SparkSession, writer: DataStreamWriter, trigger: dict[str, Any] | None = None) -> StreamingQuery:
    """Start a stream that keeps its state in one partition per core at most.

    Every partition costs each micro-batch a task and a state file, however
    few mails have landed. The checkpoint keeps the number for later runs.
    ``spark.default.parallelism`` raises it for a state that outgrows this.
    """
    partitions = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, min(int(partitions), spark.sparkContext.defaultParallelism))
    try:
        return (writer.trigger(**trigger) if trigger else writer).start()
    finally:
        spark.conf.set(_PARTITIONS, partitions)


def stream_time(files: DataFrame, time_source: str) -> Column:
    """The time a streamed mail is grouped by: landing time, or the micro-batch's processing time."""
    if time_source == LANDED:
        return files["landed_at"]
    if time_source == PROCESSING:
        return F.current_timestamp()
    raise ValueError(f"unknown time source {time_source!r}; use {LANDED!r} or {PROCESSING!r}")


def normalize_stream(files: DataFrame, time_source: str = LANDED) -> DataFrame:
    """Mail records of streamed files, with stream word count ``length`` and ``timestamp``.

    Dates read in the stream dialect; the word count keeps trailing empty
    pieces (single spaces in the body plus one).
    """
    timed = files.withColumn("timestamp", stream_time(files, time_source))
    mails = normalize_mails(timed, stream_date, keep=("path", "timestamp"))
    return mails.select(
        "path",
        "id",
        "date",
        "from",
        "recipients",
        "subject",
        "body",
        stream_word_count(F.col("body")).alias("length"),
        "timestamp",
    )
