"""Token counts by a finite-state transducer compiled from a tokenizer's vocabulary.

Byte-pair merging looks like it needs the whole text, but the tokens of a text's beginning only change near its end.
So a left-to-right machine with finitely many states can follow it: a state knows, for each recent position from which
a token could still be growing, the last token before that position. Every transition carries the change in the number
of tokens. States and transitions are compiled when a text first needs them.

No vocabulary entry continues past a space, so a word together with the spaces before it always starts the machine in
its first state. Its state map is therefore a constant: it adds a number and ends in the first state again. The maps of
all words of a batch compose by one prefix sum, from which each text's count is read off at its end.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroom.llm.shared import corpus_table

SPACE = "▁"
#: How many words, and how many states, a Python worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 600_000
SPACED_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


class TokenTransducer:
    """Counts the tokens of space-marked words as byte-pair merging by score would make them."""

    def __init__(self, scores: dict[str, float]):
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("pieces that continue past a space are not supported")
        self._scores = scores
        self._growing = {piece[:n] for piece in scores for n in range(1, len(piece))}
        self._fits: dict[tuple[str | None, str], bool] = {}
        self._restart()

    def _restart(self) -> None:
        # A state is the recent text and, per position in it where a token may have begun: how far back it lies,
        # the token that ends there, and the tokens up to there relative to now.
        start = ("", ((0, None, 0),))
        self._states, self._numbers = [start], {start: 0}
        self._steps: list[dict[str, tuple[int, int]]] = [{}]

    def merge(self, text: str) -> list[str]:
        """Merge the neighbours with the best-scoring joint piece, leftmost first, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(pairs)
            if best == -np.inf:
                break
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, last: str | None, piece: str) -> bool:
        """Whether merging leaves `piece` whole right after the token `last`."""
        key = (last, piece)
        if key not in self._fits:
            self._fits[key] = self.merge((last or "") + piece) == ([piece] if last is None else [last, piece])
        return self._fits[key]

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        recent, begins = self._states[state]
        for back, last, before in begins:
            piece = recent[len(recent) - back :] + char
            known = piece in self._scores
            if (known or back == 0) and self._follows(last, piece):
                break
        else:
            raise ValueError(f"no token ends at {char!r} after {recent!r}")
        change = before + (1 if known else len(char.encode()))  # unknown characters become one token per byte
        grown = tuple(
            (back + 1, last, before - change)
            for back, last, before in begins
            if recent[len(recent) - back :] + char in self._growing
        )
        kept = max((back for back, _, _ in grown), default=0)
        target = ((recent + char)[len(recent) + 1 - kept :], ((0, piece, 0), *grown))
        if target not in self._numbers:
            self._numbers[target] = len(self._states)
            self._states.append(target)
            self._steps.append({})
        self._steps[state][char] = step = (self._numbers[target], change)
        return step

    def count(self, word: str) -> int:
        """Tokens of one word with the space marks before it."""
        if len(self._states) > REMEMBERED:
            self._restart()
        if len(self._fits) > 4 * REMEMBERED:
            self._fits.clear()
        state = total = 0
        for char in word:
            step = self._steps[state].get(char) or self._compile(state, char)
            state, change = step
            total += change
        return total


class WordCounts(dict):
    """Token counts of single words by word; computes those it lacks and forgets all when it is full."""

    def __init__(self, transducer: TokenTransducer):
        super().__init__()
        self._transducer = transducer

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = total = self._transducer.count(word if word.startswith(SPACE) else SPACE + word)
        return total

    def of_texts(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; a null text counts as empty and has none."""
        ends, counts = np.zeros(len(texts) + 1, dtype=np.int64), []
        for i, text in enumerate(texts):
            if text:
                if SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
                    words = SPACED_WORD.findall(SPACE + text.replace(" ", SPACE))
                else:
                    words = text.split(" ")
                counts.append(np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words)))
                ends[i + 1] = len(words)
        sums = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1, dtype=np.int64)
        return np.diff(sums[np.cumsum(ends)])


def mergeable_pieces(model: bytes) -> dict[str, float]:
    """Scores of the ordinary pieces of a serialized sentencepiece model; byte and special pieces never merge."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return {
        processor.id_to_piece(i): processor.get_score(i)
        for i in range(len(processor))
        if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))
    }


@lru_cache(maxsize=1)
def word_counts(model: bytes) -> WordCounts:
    """The counts of a model, kept by the Python worker for its next tasks."""
    return WordCounts(TokenTransducer(mergeable_pieces(model)))


def with_token_counts(frame: DataFrame, text: str, model_file: str, name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text under a byte-pair sentencepiece model.

    Counts equal the model's own without begin and end tokens. Null and empty texts have 0. The driver reads the model
    file, whose size the vocabulary bounds, and sends it to the tasks. The frame's other columns stay as they are.
    """
    with open(model_file, "rb") as file:
        model = frame.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = word_counts(model.value)
        for texts in batches:
            yield pd.Series(counts.of_texts(list(texts)))

    return frame.withColumn(name, count(F.col(text)))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context window of 4,096 tokens."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(documents, "text", model_file).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 4096).alias("over_limit"),
    )
