"""Sender spellings reduced to one comparable address.

A sender may be written as a bare address or in display-name form
(``"Last, First" <addr>``), in any letter case, with surrounding blanks and
in either Unicode normal form. The sender key keeps only the address: the
text inside the last ``<...>`` at the end of the value (the whole value
when there is none), stripped of blanks, in Unicode normal form C, lower
case.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Blanks stripped around an address: ASCII white space and Unicode separators.
_BLANK = r"[\t\n\x0B\f\r \p{Z}]"


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode normal form C (composed characters); null stays null."""
    return values.str.normalize("NFC")


def address_part(sender: Column) -> Column:
    """The address inside a trailing ``<...>``, or the whole value when there is none."""
    inside = F.regexp_extract(sender, r"<([^<>]*)>" + _BLANK + "*$", 1)
    return F.when(inside != F.lit(""), inside).otherwise(sender)


def strip_blanks(text: Column) -> Column:
    return F.regexp_replace(text, "^" + _BLANK + "+|" + _BLANK + "+$", "")


def sender_key(sender: Column) -> Column:
    """Comparable address of a sender spelling: ``''`` for a blank one, null for null."""
    return F.lower(nfc(strip_blanks(address_part(sender))))


# The same key in DuckDB SQL, for tests.
SENDER_KEY_SQL = (
    "lower(nfc_normalize(regexp_replace("
    "CASE WHEN regexp_extract({col}, '<([^<>]*)>[\\t\\n\\x0B\\f\\r \\p{{Z}}]*$', 1) <> '' "
    "THEN regexp_extract({col}, '<([^<>]*)>[\\t\\n\\x0B\\f\\r \\p{{Z}}]*$', 1) ELSE {col} END, "
    "'^[\\t\\n\\x0B\\f\\r \\p{{Z}}]+|[\\t\\n\\x0B\\f\\r \\p{{Z}}]+$', '', 'g')))"
)


# An e-mail address inside free text: no blanks, separators, brackets or quotes around the @.
ADDRESS_PATTERN = r"[^\t\n\x0B\f\r ,;<>\"']+@[^\t\n\x0B\f\r ,;<>\"']+"


def address_tokens(text: Column) -> Column:
    """Every e-mail address written in ``text``, in order; null for null text."""
    return F.regexp_extract_all(text, F.lit(ADDRESS_PATTERN), 0)


def address_key(address: Column) -> Column:
    """Comparable form of an address: Unicode normal form C, lower case."""
    return F.lower(nfc(address))


# A piece of a sender or recipient entry, and the form of a piece that is an address.
_PIECE = r'[^\x00-\x20,;<>"()]+'
_ONE_AT = r"^[^@]+@[^@]+\z"


def mail_addresses(text: Column) -> Column:
    """The distinct addresses of a sender or recipient text, lower case and in Unicode normal form C.

    An address is a piece between blanks, commas, semicolons, quotes and
    brackets with text on both sides of its only ``@``. Null text has none.
    """
    pieces = F.filter(F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0)), lambda piece: piece.rlike(_ONE_AT))
    # One Unicode pass over all pieces: a line break never merges with its neighbours.
    normal = F.split(nfc(F.lower(F.array_join(F.coalesce(pieces, F.array()), "\n"))), "\n")
    return F.array_distinct(F.filter(normal, lambda address: address != F.lit("")))


# The same addresses in DuckDB SQL, for tests.
MAIL_ADDRESSES_SQL = (
    "list_distinct(list_transform(list_filter(regexp_extract_all({text}, '[^\\x00-\\x20,;<>\"()]+'), "
    "lambda piece: regexp_matches(piece, '^[^@]+@[^@]+$')), lambda piece: nfc_normalize(lower(piece))))"
)
