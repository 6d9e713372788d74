"""Document quality: fixed text rules, then a hashed n-gram logistic regression trained on labelled rows.

The features are the shares of hashed words and of hashed four-byte grams in a text.  The regression is fitted in
numpy on a bounded sample of labelled documents and calibrated on rows that the fit didn't see.
As the features are linear, a text's score is a mean of looked-up weights, taken over whole
texts in Arrow batches, and the verdict compares its probability with a fixed threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.batches import SPACE, SpanHashes, Words, map_texts

#: Labelled rows that the regression is fitted on, and the hashed slots of each kind of feature.
TRAINING_ROWS = 3000
SLOT_BITS = 11
SLOTS = 1 << SLOT_BITS
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
#: Texts that are less likely to be of good quality than this are not kept.
MIN_PROBABILITY = 0.5
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[np.maximum(ends, starts)] - total[starts]


def _gram_slots(data: np.ndarray) -> np.ndarray:
    data = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    grams = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)


def _word_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class QualityModel:
    """Weights of the word slots and gram slots, and the calibrated intercept; without examples every text is good."""

    def __init__(self) -> None:
        self.weights, self.bias = np.zeros(2 * SLOTS, np.float32), 20.0

    def fit(self, shares: np.ndarray, labels: np.ndarray, steps: int = 300, decay: float = 1e-3) -> None:
        if len(np.unique(labels)) < 2:
            return
        spread = shares.std(axis=0) + 1e-4
        aside = np.arange(len(labels)) % 4 == 3  # for calibration
        rows, truth = shares[~aside] / spread, labels[~aside]
        weights, bias, push = np.zeros(rows.shape[1], np.float32), 0.0, np.zeros(rows.shape[1], np.float32)
        rate = 4.0 / np.square(rows - rows.mean(axis=0)).sum(axis=1).mean()
        centre = rows.mean(axis=0)
        for _ in range(steps):
            miss = 1 / (1 + np.exp(-((rows @ weights) - centre @ weights + bias))) - truth
            push = 0.9 * push - rate * ((miss @ rows - miss.sum() * centre) / len(truth) + decay * weights)
            weights += push
            bias -= 0.5 * miss.mean()
        bias -= float(centre @ weights)
        scores, truth = (shares[aside] / spread) @ weights + bias, labels[aside]
        scale, shift = 1.0, 0.0
        for _ in range(500):  # Platt scaling
            miss = 1 / (1 + np.exp(-(scale * scores + shift))) - truth
            scale -= 0.05 * float((miss * scores).mean()) / (1 + float(scores.std()))
            shift -= 0.05 * float(miss.mean())
        self.weights, self.bias = (scale * weights / spread).astype(np.float32), scale * bias + shift

    def probabilities(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """The chance of good quality of each text."""
        starts, ends = words.offsets[:-1], words.offsets[1:]
        grams = _sums(self.weights[SLOTS:][_gram_slots(words.data)], starts, ends - 3) / np.maximum(ends - starts - 3, 1)
        own = _sums(self.weights[:SLOTS][_word_slots(hashes)], words.cuts[:-1], words.cuts[1:]) / np.maximum(words.counts, 1)
        return 1 / (1 + np.exp(-np.clip(grams + own + self.bias, -50, 50)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on about ``rows`` of the documents that ``labels(doc_id, quality)`` call good (1) or bad (0), chosen by hash."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality in (0, 1)")
    share = min(1.0, rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(known), "doc_id")  # about ``rows`` ids

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch.column("text"))
        own, grams = _word_slots(words.hashes()), _gram_slots(words.data)
        shares = []
        for k, count in enumerate(words.counts):
            start, end = words.offsets[k:k + 2]
            shares.append(np.concatenate([np.bincount(own[words.cuts[k]:words.cuts[k + 1]], minlength=SLOTS) / max(count, 1),
                                          np.bincount(grams[start:max(end - 3, start)], minlength=SLOTS) / max(end - start - 3, 1)]).astype(np.float32).tobytes())
        return pa.record_batch([batch.column("doc_id"), batch.column("quality"), pa.array(shares, pa.binary())], ["doc_id", "quality", "shares"])

    found = map_texts(texts, build, "doc_id long, quality int, shares binary").toArrow().sort_by("doc_id")
    model = QualityModel()
    if len(found):
        shares = np.frombuffer(b"".join(found["shares"].to_pylist()), np.float32).reshape(len(found), -1)
        model.fit(shares, found["quality"].to_numpy())
    return model


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which entries are found twice or more."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def _repeated_words(words: Words, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    keys = SpanHashes(hashes)(starts, starts + REPEAT_WINDOW) ^ (text[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    starts = starts[_repeats(keys)]
    marked = np.zeros(len(hashes), bool)
    for k in range(REPEAT_WINDOW):
        marked[starts + k] = True
    return _sums(marked, words.cuts[:-1], words.cuts[1:])


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def judge_quality(docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's counts and verdict; a null or empty text has no words and so fails the base rules.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, ``n_repeat_words`` the words within
    three-word windows that the text has twice or more.  ``kept`` texts pass the base rules and are likely of good quality.
    """

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch.column("text"))
        hashes = words.hashes()
        starts, ends = words.offsets[:-1], words.offsets[1:]
        data = words.data.tobytes()
        count = words.counts
        repeated = _repeated_words(words, hashes, words.text_of_word())
        points = _sums(((words.data & 0xC0) != 0x80) & ~SPACE[words.data], starts, ends)
        failed = (count < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * count)
        chance = model.probabilities(words, hashes)
        columns = [count, points, _sums(_SYMBOL[words.data], starts, ends),
                   np.array([_repeated_lines(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], np.int64), repeated]
        return pa.record_batch([batch.column("doc_id"), *[pa.array(x.astype(np.int64)) for x in columns], pa.array(failed),
                                pa.array(~failed & (chance >= min_probability)), pa.array(chance.astype(np.float64))], names)

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, probability double"
    names = [x.split()[0] for x in schema.split(", ")]
    return map_texts(docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")), build, schema)
