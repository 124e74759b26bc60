"""Java ``String.hashCode`` as a Spark column expression.

The mail id is ``h = 31 * h + u`` over the UTF-16 code units ``u`` of the
Message-ID value, wrapped to a signed 32-bit integer. Spark's ``hash`` is a
different function, so the value is folded over the code units explicitly:
the text is encoded as UTF-16BE and cut into 4-hex-digit units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def java_string_hash(value: Column) -> Column:
    """Signed 32-bit Java hash code of a string; null for null."""
    units = F.regexp_extract_all(F.hex(F.encode(value, "UTF-16BE")), F.lit("[0-9A-F]{4}"), 0)
    return F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_TWO_32)),
        lambda h: F.when(h >= F.lit(_TWO_31), h - F.lit(_TWO_32)).otherwise(h).cast("int"),
    )
