"""Profiles and quality checks of a raw mail archive.

These jobs explain what normalisation does to an archive: which header
keys occur, which files lose their date, which ids collide and which mails
lack a sender, recipients or date. Each is a narrow projection followed by
at most two partially aggregated shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroom.functions.dates import DateReader, archive_date
from mailroom.functions.hashing import java_string_hash
from mailroom.functions.headers import header_keys, last_header_value
from mailroom.operators.normalize import (
    MAIL_HEADERS_SQL,
    TOP_LEVEL_FILES_SQL,
    parsed_mail_sql,
    date_values,
    mail_date,
)

MISSING = "missing"
UNREADABLE = "unreadable"


def header_key_counts(raw: DataFrame, content_col: str = "content") -> DataFrame:
    """Per header key: number of header lines and of files carrying it.

    Every file yields one (key, 1 line, 0 files) entry per header line and one
    (key, 0 lines, 1 file) entry per distinct key, so a single partially
    aggregated shuffle by key finishes the count: it carries one row per
    key and task, however many files there are. Only code-generated array
    functions are used, and the keys are extracted once per file.
    """
    keys = raw.select(header_keys(F.col(content_col)).alias("keys"))
    distinct = F.array_distinct("keys")

    def entries(arr: F.Column, lines: int, files: int) -> F.Column:
        n = F.size(arr)
        return F.arrays_zip(
            arr.alias("key"),
            F.array_repeat(F.lit(lines), n).alias("lines"),
            F.array_repeat(F.lit(files), n).alias("files"),
        )

    exploded = keys.select(F.explode(F.concat(entries(F.col("keys"), 1, 0), entries(distinct, 0, 1))).alias("e"))
    return exploded.groupBy(F.col("e.key").alias("key")).agg(
        F.sum("e.lines").cast("bigint").alias("lines"), F.sum("e.files").cast("bigint").alias("files")
    )


def message_ids(raw: DataFrame, key_col: str = "path", content_col: str = "content") -> DataFrame:
    """Per row: the last Message-ID value (null if none) and its 32-bit id (-1 if none)."""
    message_id = last_header_value(F.col(content_col), "Message-ID")
    return raw.select(
        key_col,
        message_id.alias("message_id"),
        F.coalesce(java_string_hash(message_id), F.lit(-1)).alias("id"),
    )


def id_collisions(raw: DataFrame, key_col: str = "path", content_col: str = "content") -> DataFrame:
    """Ids shared by at least two distinct Message-ID values, with value and file counts.

    Distinct values are counted from a (id, value) pre-aggregate, so a value
    repeated in many files is one row per task before the shuffle by id.
    """
    ids = message_ids(raw, key_col, content_col).where(F.col("message_id").isNotNull())
    per_value = ids.groupBy("id", "message_id").agg(F.count(F.lit(1)).alias("files"))
    per_id = per_value.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"), F.sum("files").cast("bigint").alias("files")
    )
    return per_id.where(F.col("distinct_values") >= 2)


def date_parse_failures(
    raw: DataFrame, reader: DateReader = archive_date, key_col: str = "path", content_col: str = "content"
) -> DataFrame:
    """Files whose date does not read: ``missing`` without a Date line, else ``unreadable``."""
    values = date_values(F.col(content_col))
    dated = raw.select(
        key_col,
        values.alias("values"),
        mail_date(F.col(content_col), reader).alias("date"),
    )
    failed = dated.where(F.col("date").isNull())
    return failed.select(
        key_col,
        F.when(F.size("values") == 0, F.lit(MISSING)).otherwise(F.lit(UNREADABLE)).alias("reason"),
        F.try_element_at("values", F.lit(-1)).alias("last_value"),
        F.size("values").cast("int").alias("date_lines"),
    )


def validation_reasons(mails: DataFrame) -> F.Column:
    """Reasons a normalised mail is rejected, in fixed order; empty when it is accepted."""
    checks = [
        F.when(F.col("from") == F.lit(""), F.lit("no_sender")),
        F.when(F.size("recipients") == 0, F.lit("no_recipients")),
        F.when(F.col("date").isNull(), F.lit("no_date")),
    ]
    return F.array_compact(F.array(*checks))


def validate_mails(mails: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``valid`` to normalised mails."""
    return mails.withColumn("reasons", validation_reasons(mails)).withColumn("valid", F.size("reasons") == 0)


# DuckDB statements of the same profiles, used to test the jobs above.
HEADER_KEY_COUNTS_SQL = (
    "WITH headers AS ("
    + MAIL_HEADERS_SQL
    + ")\nSELECT key, count(*) AS lines, count(DISTINCT path) AS files FROM headers GROUP BY key\n"
)

DATE_PARSE_FAILURES_SQL = (
    "WITH "
    + parsed_mail_sql(TOP_LEVEL_FILES_SQL, "archive")
    + """
SELECT path, CASE WHEN date_lines = 0 THEN 'missing' ELSE 'unreadable' END AS reason,
       last_value, date_lines
FROM parsed WHERE date IS NULL
"""
)

ID_COLLISIONS_SQL = (
    "WITH "
    + parsed_mail_sql(TOP_LEVEL_FILES_SQL, "archive")
    + """
SELECT id, count(DISTINCT message_id) AS distinct_values, count(*) AS files
FROM parsed WHERE message_id IS NOT NULL
GROUP BY id HAVING count(DISTINCT message_id) >= 2
"""
)

MAIL_VALIDATION_SQL = (
    "WITH "
    + parsed_mail_sql(TOP_LEVEL_FILES_SQL, "archive")
    + """
, verdicts AS (
    SELECT path, list_filter([
        CASE WHEN "from" = '' THEN 'no_sender' END,
        CASE WHEN len(recipients) = 0 THEN 'no_recipients' END,
        CASE WHEN date IS NULL THEN 'no_date' END], lambda r: r IS NOT NULL) AS reasons
    FROM parsed
)
SELECT path, len(reasons) = 0 AS valid, reasons FROM verdicts
"""
)


def repeated_files(files: DataFrame, key_col: str = "path", content_col: str = "content") -> DataFrame:
    """Files whose content repeats a file earlier in path order: path, original, copies.

    ``original`` is the first path (smallest) with the same content and
    ``copies`` the number of files holding it. Contents are compared by
    their SHA-256 digest, computed once: the (path, digest) table is
    checkpointed, so the content is read once, and only 32-byte digests are
    shuffled. Digests are counted with partial aggregation, and the join
    back to the files is split by adaptive execution when one content
    (say, empty files) is held by a large share of the files.
    """
    digests = files.select(
        F.col(key_col).alias("path"), F.sha2(F.col(content_col).cast("binary"), 256).alias("digest")
    ).checkpoint()
    groups = (
        digests.groupBy("digest")
        .agg(F.min("path").alias("original"), F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
    )
    repeats = digests.join(groups, "digest").where(F.col("path") != F.col("original"))
    return repeats.select("path", "original", "copies")


REPEATED_FILES_SQL = (
    "WITH files AS "
    + TOP_LEVEL_FILES_SQL
    + """
, groups AS (SELECT content, min(path) AS original, count(*)::BIGINT AS copies FROM files GROUP BY content HAVING count(*) > 1)
SELECT f.path, g.original, g.copies FROM files f JOIN groups g USING (content) WHERE f.path <> g.original
"""
)
