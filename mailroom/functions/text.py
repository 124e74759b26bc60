"""Word counts and word tokens of a mail body.

Word counts follow a split at every single space: newlines and tabs do not
separate words and two spaces make an empty piece. The batch reports drop
trailing empty pieces, the stream keeps them. Both are computed by counting
spaces rather than materialising the pieces, which keeps long bodies cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words when ranking body words.
WORD_SEPARATORS = r"[ \t\n\r\f\x0B]+"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def batch_word_count(body: Column) -> Column:
    """Pieces of the body split at single spaces, trailing empty pieces dropped.

    ``''`` gives 1, a non-empty body of only spaces 0, null gives null.
    """
    stripped = F.rtrim(body)
    return (
        F.when(body.isNull(), F.lit(None))
        .when(body == F.lit(""), F.lit(1))
        .when(stripped == F.lit(""), F.lit(0))
        .otherwise(_spaces(stripped) + 1)
        .cast("int")
    )


def stream_word_count(body: Column) -> Column:
    """Pieces of the body split at single spaces, trailing empty pieces kept."""
    return (_spaces(body) + 1).cast("int")


def body_words(body: Column) -> Column:
    """Lower-cased words of a body, split at whitespace runs, empty pieces dropped."""
    pieces = F.split(F.lower(body), WORD_SEPARATORS)
    return F.filter(pieces, lambda w: w != F.lit(""))
