"""Quality rules for texts: fixed limits on length and repetition, then a classifier's verdict on the wording.

The classifier is a logistic regression over hashed words and character sequences. It is fitted to a bounded sample of
labelled documents; another part of the sample turns its sums into chances that hold true, so that a fixed threshold means
the same for every model. Texts are measured and scored in Arrow batches, as bytes and without a loop over characters.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroom.llm.labelled import fit_logistic, labelled_sample, logistic
from mailroom.llm.shared import corpus_table

#: A text needs as many words, and at most this percentage of them in repeated runs of three.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Chance of being good from which a text is kept.
KEEP_FROM = 0.5
#: Labelled documents that the classifier is fitted to, at most; every fourth only calibrates it.
MAX_LABELLED = 4_000
#: Hashed words, and as many hashed character sequences of four bytes.
BINS = 4096
#: Steps of the fit, and what holds the weights near 0.
STEPS, RIDGE = 150, 1e-4
SYMBOLS = b"#*$%&|<>"
#: White space, and the bytes that only continue a character.
NOT_COUNTED = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(codes: np.ndarray) -> int:
    """How many words lie in runs of three that the text has twice or more; `codes` numbers the words from 0."""
    if len(codes) < 3:
        return 0
    span = int(codes.max()) + 1
    pairs = np.unique(codes[:-1] * span + codes[1:], return_inverse=True)[1]
    _, run, times = np.unique(pairs[:-1] * span + codes[2:], return_inverse=True, return_counts=True)
    starts = np.concatenate([times[run] > 1, [False, False]])
    return int((starts | np.roll(starts, 1) | np.roll(starts, 2)).sum())


def measure(text: bytes | None) -> tuple[tuple[int, ...], np.ndarray]:
    """The measures of a text that its rules need, and its hashed features."""
    text = text or b""
    words = text.split()
    number: dict[bytes, int] = {}
    codes = np.fromiter((number.setdefault(word, len(number)) for word in words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    measures = (
        len(words),
        len(text.translate(None, NOT_COUNTED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(codes),
    )
    return measures, features(text, number, codes)


def features(text: bytes, number: dict[bytes, int], codes: np.ndarray) -> np.ndarray:
    """How often each bin of words and of character sequences is hit: square roots of shares, so that length is even."""
    bins = np.fromiter((crc32(word) % BINS for word in number), np.int64, len(number))
    by_word = np.bincount(bins[codes], minlength=BINS)
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    runs = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    by_run = np.bincount((runs * np.uint32(2654435761)) >> np.uint32(20), minlength=BINS)
    return np.sqrt(np.concatenate([by_word / max(1, len(codes)), by_run / max(1, len(runs))])).astype(np.float32)


def fit(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Weights and intercept whose sum gives a calibrated chance that a text is good; held-out labels are not used.

    Without two kinds of labels, every text has an even chance.
    """

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(text)[1].astype(np.float16).tobytes() for text in texts], dtype=object)

    sample = labelled_sample(documents, labels, "quality", MAX_LABELLED)
    rows = sample.select("doc_id", "label", packed(F.col("text").cast("binary")).alias("hits")).toPandas()
    if rows["label"].nunique() < 2:
        return np.zeros(2 * BINS, np.float32), 0.0
    # Every fourth row stands at the end, so that both parts are views of one matrix.
    rows = rows.sort_values("doc_id", ignore_index=True)
    rows = rows.iloc[np.argsort(rows.index % 4 == 3, kind="stable")]
    matrix = np.ones((len(rows), 2 * BINS + 1), np.float32)
    for hits, packed_hits in zip(matrix, rows.pop("hits")):
        hits[:-1] = np.frombuffer(packed_hits, np.float16)
    targets, fitted = rows["label"].to_numpy(np.float32), len(rows) - len(rows) // 4
    weights = descend(matrix[:fitted], targets[:fitted])
    # The sums over texts that the weights have not seen show how far to trust them.
    slope, intercept = fit_logistic((matrix[fitted:, :-1] @ weights)[:, None], targets[fitted:], ridge=0.01)
    return (weights * slope[0]).astype(np.float32), intercept


def descend(rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by accelerated gradient steps; both labels weigh the same in all.

    The last column of `rows` is 1; its weight, the intercept, is left out.
    """
    good = targets.mean()
    of_row = np.where(targets > 0, 0.5 / max(good, 1e-6), 0.5 / max(1 - good, 1e-6)) / len(targets)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(STEPS):
        slope = rows.T @ ((logistic(rows @ ahead) - targets) * of_row).astype(np.float32) + RIDGE * ahead
        moved = ahead - np.float32(1.3) * slope
        ahead = moved + np.float32(step / (step + 3)) * (moved - weights)
        weights = moved
    return weights[:-1]


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every document: `row` (all its columns), the measures, `chance`, `base_failed`, `kept`.

    Null texts count as empty and fail, as all short texts do. Repeated rows are judged alike; an empty table gives no
    rows. `labels` has `doc_id` and `quality`, 1 for good.
    """
    weights, intercept = fit(documents, labels)

    @F.pandas_udf(" long, ".join(MEASURES) + " long, chance double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            measures, hits = measure(text)
            rows.append((*measures, logistic(float(hits @ weights) + intercept)))
        return pd.DataFrame(rows, columns=[*MEASURES, "chance"])

    judged = documents.select(F.struct("*").alias("row"), judge(F.col("text").cast("binary")).alias("m")).select("row", "m.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("chance") >= KEEP_FROM))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which of all documents pass the quality rules, with what the rules measured."""
    verdicts = quality_verdicts(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
    return verdicts.select("row.doc_id", *MEASURES, "base_failed", "kept", "chance")
