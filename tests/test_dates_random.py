"""Both date dialects against a strict Python reading, on random awkward Date values."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from mailroom.functions.dates import archive_date, stream_date

# English day and month names as the archive dialect writes them.
DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
BLANKS = ["", " ", "\t", "  ", "\x00", "\n"]


def strip_blanks(value: str) -> str:
    start, end = 0, len(value)
    while start < end and ord(value[start]) <= 0x20:
        start += 1
    while end > start and ord(value[end - 1]) <= 0x20:
        end -= 1
    return value[start:end]


def iso(text: str):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})", text)
    if not m:
        return None
    year, month, day, hour, minute, second = map(int, m.groups())
    if hour > 23 or minute > 59 or second > 59:
        return None
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def py_archive_date(value: str):
    s = strip_blanks(value)
    if len(s) > 6 and s[6] == " ":
        s = s[:5] + "0" + s[5:]
    s = s[:25]
    m = re.fullmatch(r"(\d{2}) ([A-Za-z]{3}) (\d{4}) (\d{2}):(\d{2}):(\d{2})", s[5:])
    if m:
        day, month_name, year, hour, minute, second = m.groups()
        if month_name in MONTHS and int(hour) <= 23 and int(minute) <= 59 and int(second) <= 59:
            try:
                date = dt.date(int(year), MONTHS.index(month_name) + 1, int(day))
            except ValueError:
                date = None
            if date and s[:16] == f"{DAYS[date.weekday()]}, {date.day:02d} {MONTHS[date.month - 1]} {date.year:04d}":
                return date
    return iso(s)


def py_stream_date(value: str):
    return iso(strip_blanks(value)[:19])


def random_value(rng: random.Random) -> str:
    year = rng.choice([1979, 1999, 2001, 2002, 2037, 201, 9999])
    month = rng.randint(1, 12)
    day = rng.choice([1, 4, 9, 10, 28, 29, 30, 31])
    hour, minute, second = rng.choice([(16, 39, 0), (0, 0, 0), (23, 59, 59), (24, 0, 0), (9, 5, 60)])
    try:
        weekday = DAYS[dt.date(year, month, day).weekday()]
    except ValueError:
        weekday = "Mon"
    if rng.random() < 0.2:
        weekday = rng.choice(DAYS)
    month_name = rng.choice([MONTHS[month - 1]] * 4 + [MONTHS[month - 1].upper(), MONTHS[month - 1].lower()])
    if rng.random() < 0.15:
        weekday = weekday.upper()
    day_text = rng.choice([str(day), f"{day:02d}"])
    clock = f"{hour:02d}:{minute:02d}:{second:02d}"
    forms = [
        f"{weekday}, {day_text} {month_name} {year:04d} {clock} -0700 (PDT)",
        f"{weekday}, {day_text} {month_name} {year:04d} {clock}",
        f"{year:04d}-{month:02d}-{day:02d}T{clock}",
        f"{year:04d}-{month:02d}-{day:02d}T{clock}.117",
        f"{year:04d}-{month:02d}-{day:02d}T{clock}Z",
        f"{year:04d}-{month:02d}-{day:02d}T{clock}+01:00",
        f"{year:04d}-{month:02d}-{day:02d}T{hour:02d}:{minute:02d}",
        f"{year:04d}-{month:02d}-{day:02d} {clock}",
        rng.choice(["TBD", "", "Mon", "2001", "unknown date"]),
    ]
    return rng.choice(BLANKS) + rng.choice(forms) + rng.choice(BLANKS)


def test_dialects_agree_with_strict_reading(spark):
    rng = random.Random(7)
    values = [random_value(rng) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", archive_date(F.col("v")).alias("a"), stream_date(F.col("v")).alias("s")).collect()
    got = {r["i"]: (r["a"], r["s"]) for r in rows}
    mismatches = [
        (v, got[i], (py_archive_date(v), py_stream_date(v)))
        for i, v in enumerate(values)
        if got[i] != (py_archive_date(v), py_stream_date(v))
    ]
    assert not mismatches, mismatches[:5]
    # The generator must also produce plenty of readable values.
    assert sum(1 for a, _ in got.values() if a) > 200
