"""Finding mails by words, and the words that set a sender apart.

Words are the lower-cased pieces between white space, as in the word
rankings; punctuation stays part of a word.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailroom.functions.headers import header_values
from mailroom.functions.text import body_words
from mailroom.operators.aggregates import STORED_MAILS_SQL
from mailroom.operators.normalize import TOP_LEVEL_FILES_SQL, mail_body, parsed_mail_sql
from mailroom.operators.topk import rank_rows, word_counts

# How fast repeated words stop adding to a score, and how much long mails are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def mail_words(content: Column) -> Column:
    """The words of a mail file: those of all its Subject lines and of its body."""
    return body_words(F.concat_ws("\n", header_values(content, ["Subject"]), mail_body(content)))


def search_mails(files: DataFrame, phrases: Sequence[str], k: int = 10) -> DataFrame:
    """The k best matching mail files per phrase, by the BM25 score of the phrase's words.

    A file needs one of the words at least. The files are read once: what
    the scores need of each is its length and how often it has the words
    asked for. The word statistics are one row, however large the archive.
    """
    wanted = sorted({word for phrase in phrases for word in phrase.lower().split()})

    def occurrences(word: str) -> Column:
        return F.size(F.filter("hits", lambda hit: hit == F.lit(word)))

    words = files.select("path", mail_words(F.col("content")).alias("words"))
    hits = words.select("path", F.size("words").alias("length"), F.filter("words", lambda w: w.isin(wanted)).alias("hits"))
    counted = hits.select("path", "length", F.array(*map(occurrences, wanted)).alias("found")).checkpoint()

    having = [F.count(F.when(F.col("found")[i] > 0, F.lit(1))) for i in range(len(wanted))]
    total, average, *holders = counted.agg(F.count(F.lit(1)), F.avg("length"), *having).first()
    weight = {word: log(1 + (total - n + 0.5) / (n + 0.5)) for word, n in zip(wanted, holders)}

    def score(phrase: str) -> Column:
        size = (1 - LENGTH_SHARE) + LENGTH_SHARE * F.col("length") / F.lit(average or 1.0)
        terms = [
            weight[word] * (SATURATION + 1) * found / (found + SATURATION * size)
            for word, found in ((word, F.col("found")[wanted.index(word)]) for word in sorted(set(phrase.lower().split())))
        ]
        return F.when(sum(terms) > 0, F.round(sum(terms), 6))

    scores = F.explode(F.array(*[F.struct(F.lit(p).alias("phrase"), score(p).alias("score")) for p in phrases]))
    scored = counted.where(F.exists("found", lambda n: n > 0)).select("path", scores.alias("s")).select("path", "s.*")
    ranked = rank_rows(scored.where(F.col("score").isNotNull()), ["phrase"], "score", "path", k)
    return ranked.select("phrase", "rank", "path", "score")


def sender_keywords(mails: DataFrame, k: int = 10) -> DataFrame:
    """The k words most characteristic of each sender, by log-likelihood against all other senders.

    Null and ``''`` senders are left out. Words are counted per sender once;
    totals per word and per sender are sums of these counts, joined back.
    """
    real = mails.where(F.col("from").isNotNull() & (F.col("from") != F.lit("")))
    counts = word_counts(real.withColumnRenamed("from", "sender"), ["sender"]).checkpoint()
    per_word = counts.groupBy("word").agg(F.sum("occurrences").alias("everywhere"))
    per_sender = counts.groupBy("sender").agg(F.sum("occurrences").alias("written"))
    total = counts.agg(F.sum("occurrences")).first()[0] or 0

    a, b = F.col("occurrences"), F.col("everywhere") - F.col("occurrences")
    c, d = F.col("written"), F.lit(total) - F.col("written")

    def exact(x: Column) -> Column:
        return x.cast("decimal(18,0)")

    def share(here: Column, words: Column) -> Column:
        here, words = here.cast("double"), words.cast("double")
        return here * F.ln(here * F.lit(float(total)) / (words * F.col("everywhere")))

    score = 2 * (share(a, c) + F.when(b > 0, share(b, d)).otherwise(0.0))
    joined = counts.join(per_word, "word").join(per_sender, "sender").where(exact(a) * exact(d) > exact(b) * exact(c))
    ranked = rank_rows(joined.withColumn("score", F.round(score, 4)), ["sender"], "score", "word", k)
    return ranked.select("sender", "rank", "word", "occurrences", "score")


# DuckDB statement of the search for the phrases listed in it.
SEARCH_MAILS_SQL = (
    "WITH "
    + parsed_mail_sql(TOP_LEVEL_FILES_SQL, "archive")
    + r""", phrases AS (SELECT unnest(['gas price', 'contract review', 'power deal meeting']) AS phrase),
asked AS (SELECT phrase, unnest(string_split(phrase, ' ')) AS word FROM phrases),
texts AS (
    SELECT path, p.body || chr(10) || array_to_string(
        regexp_extract_all(f.content, '(?m)^Subject: ([^\n\r\x{85}\x{2028}\x{2029}]*)[\r\x{85}\x{2028}\x{2029}]?$', 1), chr(10)
    ) AS text FROM parsed p JOIN mail_files f USING (path)
), words AS (
    SELECT path, list_filter(regexp_split_to_array(lower(text), '[ \t\n\r\f\x0B]+'), lambda w: w <> '') AS ws FROM texts
), stats AS (SELECT count(*) AS n, avg(len(ws)) AS average FROM words),
found AS (SELECT path, len(ws) AS length, word, count(*) AS tf FROM (SELECT path, ws, unnest(ws) AS word FROM words)
          WHERE word IN (SELECT word FROM asked) GROUP BY ALL),
holders AS (SELECT word, count(*) AS df FROM found GROUP BY word),
scored AS (
    SELECT phrase, path, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
           / (tf + 1.2 * (0.25 + 0.75 * length / average))), 6) AS score
    FROM asked JOIN found USING (word) JOIN holders USING (word), stats GROUP BY phrase, path
)
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, path)::INT AS rank, path, score
FROM scored QUALIFY rank <= 10
"""
)

# DuckDB statement of the sender keywords over ``mail_store`` and ``mail_store_b``.
SENDER_KEYWORDS_SQL = (
    STORED_MAILS_SQL
    + r""", words AS (
    SELECT "from" AS sender,
           unnest(list_filter(regexp_split_to_array(lower(body), '[ \t\n\r\f\x0B]+'), lambda w: w <> '')) AS word
    FROM mails WHERE "from" <> '' AND body IS NOT NULL
), counts AS (SELECT sender, word, count(*)::DOUBLE AS a FROM words GROUP BY ALL),
sums AS (
    SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY sender) AS c,
           sum(a) OVER () - sum(a) OVER (PARTITION BY sender) AS d
    FROM counts
), scored AS (
    SELECT sender, word, a::BIGINT AS occurrences,
           round(2 * (a * ln(a * (c + d) / (c * (a + b)))
                      + CASE WHEN b = 0 THEN 0 ELSE b * ln(b * (c + d) / (d * (a + b))) END), 4) AS score
    FROM sums WHERE a * d > b * c
)
SELECT sender, row_number() OVER (PARTITION BY sender ORDER BY score DESC, word)::INT AS rank, word, occurrences, score
FROM scored QUALIFY rank <= 10
"""
)
