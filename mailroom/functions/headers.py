"""Column expressions that read header lines out of raw mail text.

A mail is split into lines at ``\\n`` after its trailing ``\\n`` characters
are removed. A line is a header line when the Java pattern
``^([\\w-]+): (.*)$`` finds a match in it: an ASCII word key, a colon, one
space and the rest of the line. Every line is tested, body lines included,
so a forwarded block's ``From:`` line counts like any other.

Two evaluation strategies are used:

* Whole-text scans (``regexp_extract_all`` with ``(?dm)`` flags) read the
  values of chosen keys in one linear pass over the text. They are used by
  the normalisation job, which only needs values.
* Line tables (``split`` + ``posexplode``) give each line its position. They
  are used where the position matters (the header table).

Inside a line Java's ``.`` stops at ``\\r``, ``\\u0085``, ``\\u2028`` and
``\\u2029`` and ``$`` may match before one such terminator at the very end.
The whole-text patterns spell that out, so both strategies agree.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The per-line header pattern, applied to one line at a time.
LINE_HEADER_PATTERN = r"^([\w-]+): (.*)$"

# Characters that end a header value without being part of it.
_TERMINATORS = r"\r\u0085\u2028\u2029"
_VALUE = rf"([^\n{_TERMINATORS}]*)[{_TERMINATORS}]?$"


def header_pattern(keys: Iterable[str] | None = None) -> str:
    """Whole-text pattern whose group 1 is the value of a matching header line.

    With ``keys`` None any key matches and group 1 is the key instead,
    group 2 the value.
    """
    if keys is None:
        return rf"(?dm)^([\w-]+): {_VALUE}"
    alternatives = "|".join(keys)
    return rf"(?dm)^(?:{alternatives}): {_VALUE}"


def header_values(content: Column, keys: Iterable[str]) -> Column:
    """All values of header lines with one of ``keys``, in line order."""
    return F.regexp_extract_all(content, F.lit(header_pattern(keys)), 1)


def header_keys(content: Column) -> Column:
    """The key of every header line, in line order."""
    return F.regexp_extract_all(content, F.lit(header_pattern(None)), 1)


def last_header_value(content: Column, key: str) -> Column:
    """Value of the last header line keyed exactly ``key``; null when absent."""
    return F.try_element_at(header_values(content, [key]), F.lit(-1))


def trimmed_text(content: Column) -> Column:
    """Content without its trailing newline characters."""
    return F.rtrim(content, F.lit("\n"))


def mail_lines(content: Column) -> Column:
    """The lines of a mail: empty content is one empty line, only newlines none."""
    trimmed = trimmed_text(content)
    return F.when((content != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "\n")
    )


def own_header(content: Column) -> Column:
    """The text before the first line that is empty or only ``\\r``: the mail's own header, without quoted mails."""
    return F.split(F.concat(F.lit("\n"), content, F.lit("\n")), r"\n\r?\n", 2)[0]


def body_text(content: Column, removed_keys: Iterable[str]) -> Column:
    """Every line except header lines keyed by ``removed_keys``, each followed by ``\\n``."""
    trimmed = trimmed_text(content)
    all_lines = F.when((content != F.lit("")) & (trimmed == F.lit("")), F.lit("")).otherwise(
        F.concat(trimmed, F.lit("\n"))
    )
    alternatives = "|".join(removed_keys)
    removed_line = rf"(?dm)^(?:{alternatives}): [^\n{_TERMINATORS}]*[{_TERMINATORS}]?\n"
    return F.regexp_replace(all_lines, removed_line, "")


def is_blank(value: Column) -> Column:
    """True when the value holds only characters U+0000 to U+0020."""
    return ~value.rlike(r"[^\x00-\x20]")


# DuckDB statement of :func:`own_header` over a column ``content``.
OWN_HEADER_SQL = r"regexp_replace(chr(10) || content || chr(10), '(?s)\n\r?\n.*', '')"
