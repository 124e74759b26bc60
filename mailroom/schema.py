"""Record layouts shared by the batch and streaming jobs.

The mail table is the central record: one row per mail file, with the
columns in a fixed order. Parquet tables written by other producers may
store the same columns in another order; readers always bind by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

MAIL_COLUMNS = ("id", "date", "from", "recipients", "subject", "body")

MAIL_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("from", T.StringType()),
        T.StructField("recipients", T.ArrayType(T.StringType())),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Header keys whose lines carry a recipient; each such line is one entry.
RECIPIENT_KEYS = ("To", "Cc", "Bcc", "X-To", "X-cc", "X-bcc")

# Header keys that become fields of the mail record (besides recipients).
FIELD_KEYS = ("Message-ID", "Date", "From", "Subject")

# Metadata header keys that are dropped from the body without being stored.
DROPPED_KEYS = (
    "Mime-Version",
    "Content-Type",
    "Content-Transfer-Encoding",
    "X-Folder",
    "X-Origin",
    "Time",
    "Extension",
    "X-From",
    "X-FileName",
)

# Every key whose header lines are left out of the body.
KNOWN_KEYS = FIELD_KEYS + RECIPIENT_KEYS + DROPPED_KEYS

OVERALL_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("avgLength", T.DoubleType()),
        T.StructField("avgNoOfRecipients", T.DoubleType()),
    ]
)

SENDER_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("sender", T.StringType()),
        T.StructField("avgNoOfRecipients", T.DoubleType()),
        T.StructField("avgLength", T.DoubleType()),
    ]
)

SENDER_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("statistics", T.ArrayType(SENDER_ENTRY_SCHEMA)),
    ]
)

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("from", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("mail_count", T.LongType()),
        T.StructField("total_length", T.LongType()),
    ]
)
