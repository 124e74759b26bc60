"""mailroom: e-mail archive analytics on Spark.

Raw mail files become a typed mail table; stored tables are combined and
reported on (averages of length and recipient count, overall and per
sender, rankings, monthly profiles); a file stream of arriving mail is
aggregated per sender under a watermark. Everything is expressed with
DataFrame, Spark SQL and Structured Streaming operations.
"""

from mailroom.schema import MAIL_COLUMNS, MAIL_SCHEMA

__all__ = ["MAIL_COLUMNS", "MAIL_SCHEMA"]
