"""Normalisation: raw mail text to the typed mail record.

Every input row yields exactly one mail record; nothing is dropped and no
row is shuffled, so the job is a single narrow stage that scales with the
number of input partitions. The rules are those of the mail format this
project reads, not RFC 5322:

* ``from`` and ``subject`` are the values of the last ``From`` and
  ``Subject`` header lines (``''`` when absent), untrimmed.
* ``recipients`` holds one entry per ``To``, ``Cc``, ``Bcc``, ``X-To``,
  ``X-cc`` and ``X-bcc`` line, last line first, blank values left out.
* ``body`` keeps every line except the header lines of the known keys,
  each followed by ``\\n``.
* ``id`` is the Java hash of the last ``Message-ID`` value, -1 when absent.
* ``date`` is the last Date value that reads in the chosen dialect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailroom.functions.dates import DateReader, archive_date, last_date, last_readable
from mailroom.functions.hashing import java_string_hash
from mailroom.functions.headers import (
    LINE_HEADER_PATTERN,
    body_text,
    header_values,
    is_blank,
    last_header_value,
    mail_lines,
)
from mailroom.schema import KNOWN_KEYS, RECIPIENT_KEYS


def mail_id(content: Column) -> Column:
    """Java hash of the last Message-ID value; -1 without one."""
    return F.coalesce(java_string_hash(last_header_value(content, "Message-ID")), F.lit(-1))


def mail_sender(content: Column) -> Column:
    return F.coalesce(last_header_value(content, "From"), F.lit(""))


def mail_subject(content: Column) -> Column:
    return F.coalesce(last_header_value(content, "Subject"), F.lit(""))


def mail_recipients(content: Column) -> Column:
    """Recipient header values, last line first, blank values removed."""
    values = F.reverse(header_values(content, RECIPIENT_KEYS))
    return F.filter(values, lambda v: ~is_blank(v))


def mail_body(content: Column) -> Column:
    return body_text(content, KNOWN_KEYS)


def date_values(content: Column) -> Column:
    return header_values(content, ["Date"])


def mail_date(content: Column, reader: DateReader = archive_date) -> Column:
    """Date of the last Date value that reads with ``reader``; null if none does."""
    return last_date(date_values(content), reader)


def mail_date_value(content: Column, reader: DateReader = archive_date) -> Column:
    """The Date value the date was read from, else the last Date value, else null."""
    return last_readable(date_values(content), reader)


def normalize_mails(
    raw: DataFrame,
    reader: DateReader = archive_date,
    content_col: str = "content",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Map raw mail text to mail records, one per row.

    ``keep`` names input columns (such as a path) carried in front of the
    mail columns.
    """
    content = F.col(content_col)
    return raw.select(
        *keep,
        mail_id(content).alias("id"),
        mail_date(content, reader).alias("date"),
        mail_sender(content).alias("from"),
        mail_recipients(content).alias("recipients"),
        mail_subject(content).alias("subject"),
        mail_body(content).alias("body"),
    )


def header_table(raw: DataFrame, key_col: str = "path", content_col: str = "content") -> DataFrame:
    """One row per header line: the row key, the line's 0-based position, key and value."""
    lines = raw.select(F.col(key_col), F.posexplode(mail_lines(F.col(content_col))).alias("pos", "line"))
    headers = lines.where(F.col("line").rlike(LINE_HEADER_PATTERN))
    return headers.select(
        key_col,
        F.col("pos").cast("int").alias("pos"),
        F.regexp_extract("line", LINE_HEADER_PATTERN, 1).alias("key"),
        F.regexp_extract("line", LINE_HEADER_PATTERN, 2).alias("value"),
    )


# DuckDB statements of the same rules, used to test the jobs above. They scan
# with RE2 patterns instead of Java ones and parse dates with strptime.
_SQL_EOL = r"\r\x{85}\x{2028}\x{2029}"


def _sql_header(keys: str) -> str:
    return rf"(?m)^(?:{keys}): ([^\n{_SQL_EOL}]*)[{_SQL_EOL}]?$"


def parsed_mail_sql(table: str, dialect: str) -> str:
    """CTEs ``parsed`` (path and mail fields) and ``date_parts`` over ``table``'s ``path, content``."""
    known = "|".join(KNOWN_KEYS)
    rcpt = "|".join(RECIPIENT_KEYS)
    if dialect == "archive":
        date_expr = r"""coalesce(
            CASE WHEN strftime(try_strptime(substr(padded, 6), '%d %b %Y %H:%M:%S'), '%a, %d %b %Y') = left(padded, 16)
                 AND length(padded) = 25
                 THEN try_strptime(substr(padded, 6), '%d %b %Y %H:%M:%S')::DATE END,
            CASE WHEN substr(padded, 11, 1) = 'T' AND length(padded) = 19
                 THEN try_strptime(padded, '%Y-%m-%dT%H:%M:%S')::DATE END)"""
        padded = "left(CASE WHEN substr(s, 7, 1) = ' ' THEN left(s, 5) || '0' || substr(s, 6) ELSE s END, 25)"
    else:
        date_expr = r"""CASE WHEN substr(padded, 11, 1) = 'T' AND length(padded) = 19
                 THEN try_strptime(padded, '%Y-%m-%dT%H:%M:%S')::DATE END"""
        padded = "left(s, 19)"
    return rf"""
raw AS (SELECT path, content FROM {table}),
date_values AS (
    SELECT path, unnest(vals) AS v, generate_subscripts(vals, 1) AS i
    FROM (SELECT path, regexp_extract_all(content, '{_sql_header("Date")}', 1) AS vals FROM raw)
),
date_stripped AS (
    SELECT path, v, i, regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM date_values
),
date_padded AS (SELECT path, v, i, {padded} AS padded FROM date_stripped),
date_read AS (SELECT path, v, i, {date_expr} AS d FROM date_padded),
date_parts AS (
    SELECT path,
           arg_max(d, i) FILTER (WHERE d IS NOT NULL) AS date,
           arg_max(v, i) FILTER (WHERE d IS NOT NULL) AS read_value,
           arg_max(v, i) AS last_value,
           count(*) AS date_lines
    FROM date_read GROUP BY path
),
fields AS (
    SELECT path, content,
           regexp_replace(content, '\n+$', '') AS trimmed,
           regexp_extract_all(content, '{_sql_header("Message-ID")}', 1)[-1] AS message_id,
           coalesce(regexp_extract_all(content, '{_sql_header("From")}', 1)[-1], '') AS "from",
           coalesce(regexp_extract_all(content, '{_sql_header("Subject")}', 1)[-1], '') AS subject,
           list_reverse(list_filter(regexp_extract_all(content, '{_sql_header(rcpt)}', 1),
                                    lambda v: regexp_matches(v, '[^\x00-\x20]'))) AS recipients
    FROM raw
),
parsed AS (
    SELECT f.path, f.message_id,
           CASE WHEN f.message_id IS NULL THEN -1 ELSE
             ((list_reduce(list_transform(string_split(f.message_id, ''), lambda c: unicode(c)::BIGINT),
                 lambda h, c: CASE WHEN c > 65535
                     THEN (h * 961 + (55296 + ((c - 65536) >> 10)) * 31 + (56320 + ((c - 65536) & 1023))) % 4294967296
                     ELSE (h * 31 + c) % 4294967296 END,
                 0::BIGINT) + 2147483648) % 4294967296 - 2147483648) END::INT AS id,
           d.date, d.read_value, d.last_value, coalesce(d.date_lines, 0)::INT AS date_lines,
           f."from", f.recipients, f.subject,
           regexp_replace(
               CASE WHEN f.content <> '' AND f.trimmed = '' THEN '' ELSE f.trimmed || chr(10) END,
               '(?m)^(?:{known}): [^\n{_SQL_EOL}]*[{_SQL_EOL}]?\n', '', 'g') AS body
    FROM fields f LEFT JOIN date_parts d USING (path)
)"""


# Top-level, non-hidden rows of the archive listing.
TOP_LEVEL_FILES_SQL = (
    "(SELECT * FROM mail_files WHERE path NOT LIKE '%/%' AND path NOT LIKE '.%' AND path NOT LIKE '\\_%' ESCAPE '\\')"
)

NORMALIZE_MAILS_SQL = (
    "WITH "
    + parsed_mail_sql("mail_files", "archive")
    + """
SELECT path, id, date, "from", recipients, subject, body FROM parsed
"""
)

LOAD_MAIL_FOLDER_SQL = (
    "WITH "
    + parsed_mail_sql(TOP_LEVEL_FILES_SQL, "archive")
    + """
SELECT id, date, "from", recipients, subject, body FROM parsed
"""
)

SENDER_SUBJECT_SQL = "WITH " + parsed_mail_sql("mail_files", "archive") + '\nSELECT path, "from", subject FROM parsed\n'

MAIL_RECIPIENTS_SQL = (
    "WITH "
    + parsed_mail_sql("mail_files", "archive")
    + "\nSELECT path, recipients, len(recipients)::INT AS recipients_length FROM parsed\n"
)

MAIL_BODY_SQL = (
    "WITH "
    + parsed_mail_sql("mail_files", "archive")
    + r"""
SELECT path, body,
       CASE WHEN body = '' THEN 1
            WHEN rtrim(body, ' ') = '' THEN 0
            ELSE length(rtrim(body, ' ')) - length(replace(rtrim(body, ' '), ' ', '')) + 1 END::INT AS length
FROM parsed
"""
)

MAIL_ID_SQL = "WITH " + parsed_mail_sql("mail_files", "archive") + "\nSELECT path, message_id, id FROM parsed\n"

ARCHIVE_DATES_SQL = (
    "WITH "
    + parsed_mail_sql("mail_files", "archive")
    + "\nSELECT path, coalesce(read_value, last_value) AS date_value, date FROM parsed\n"
)

STREAM_DATES_SQL = (
    "WITH "
    + parsed_mail_sql("stream_files", "stream")
    + "\nSELECT path, coalesce(read_value, last_value) AS date_value, date FROM parsed\n"
)

MAIL_HEADERS_SQL = r"""
WITH lines AS (
    SELECT path, unnest(ls) AS line, generate_subscripts(ls, 1) - 1 AS pos
    FROM (
        SELECT path,
               CASE WHEN content <> '' AND regexp_replace(content, '\n+$', '') = '' THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(content, '\n+$', ''), chr(10)) END AS ls
        FROM mail_files
    )
)
SELECT path, pos::INT AS pos,
       regexp_extract(line, '^([A-Za-z0-9_-]+): ([^\r\x{85}\x{2028}\x{2029}]*)[\r\x{85}\x{2028}\x{2029}]?$', 1) AS key,
       regexp_extract(line, '^([A-Za-z0-9_-]+): ([^\r\x{85}\x{2028}\x{2029}]*)[\r\x{85}\x{2028}\x{2029}]?$', 2) AS value
FROM lines
WHERE regexp_matches(line, '^([A-Za-z0-9_-]+): ([^\r\x{85}\x{2028}\x{2029}]*)[\r\x{85}\x{2028}\x{2029}]?$')
"""
