"""One mailbox per person: every mail that the person wrote or received.

A stored set of mailboxes has a folder for each, so that one person's mails
can be read or handed over without touching the others'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroom.functions.addresses import MAIL_ADDRESSES_SQL, mail_addresses
from mailroom.operators.normalize import mail_recipients, mail_sender
from mailroom.operators.own_headers import OWN_SQL, with_own_header

#: Addresses of up to this many bytes name their folder in full; file systems allow no very long names.
_NAME_BYTES = 80


def mailbox_name(address: Column) -> Column:
    """The folder of an address: itself, or for a very long one its beginning and a digest."""
    short = F.concat(F.substring(address, 1, 10), F.lit("~"), F.sha1(address.cast("binary")))
    return F.when(F.octet_length(address) <= _NAME_BYTES, address).otherwise(short)


def person_mailboxes(files: DataFrame) -> DataFrame:
    """A row per address and mail file that names it: ``wrote``, ``received`` and the file's whole ``content``.

    Only a mail's own header counts. Files without an address are left out.
    """
    header = F.col("header")
    named = with_own_header(files).select(
        "path",
        "content",
        mail_addresses(mail_sender(header)).alias("writers"),
        mail_addresses(F.array_join(mail_recipients(header), "\n")).alias("readers"),
    )
    people = named.select("*", F.explode(F.array_union("writers", "readers")).alias("address"))
    return people.select(
        "address",
        "path",
        F.array_contains("writers", F.col("address")).alias("wrote"),
        F.array_contains("readers", F.col("address")).alias("received"),
        "content",
    )


def write_mailboxes(mailboxes: DataFrame, target: str) -> None:
    """Store mailboxes at ``target``, which must not exist: a folder ``mailbox=<address>`` for each.

    Small mailboxes share a task and large ones are split over several.
    """
    placed = mailboxes.withColumn("mailbox", mailbox_name(F.col("address"))).hint("rebalance", "mailbox")
    placed.write.mode("errorifexists").partitionBy("mailbox").parquet(target)


def read_mailboxes(spark: SparkSession, target: str, address: str | None = None) -> DataFrame:
    """All stored mailboxes, or the one of an address, for which no other folder is read."""
    stored = spark.read.parquet(target)
    if address is not None:
        stored = stored.where((F.col("mailbox") == mailbox_name(F.lit(address))) & (F.col("address") == address))
    return stored.drop("mailbox")


# DuckDB statement of all mailboxes.
PERSON_MAILBOXES_SQL = f"""
WITH named AS (
    SELECT path, {MAIL_ADDRESSES_SQL.format(text='"from"')} AS writers,
           {MAIL_ADDRESSES_SQL.format(text="array_to_string(recipients, chr(10))")} AS readers
    FROM {OWN_SQL}
), people AS (SELECT *, unnest(list_distinct(list_concat(writers, readers))) AS address FROM named)
SELECT address, path, list_contains(writers, address) AS wrote, list_contains(readers, address) AS received, content
FROM people JOIN mail_files USING (path)
"""
