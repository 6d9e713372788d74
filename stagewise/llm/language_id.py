"""Language of a text from a small bidirectional recurrent network over its bytes.

Two gated recurrent layers read the text from either end, and a softmax over both states labels
every byte position.  A document's probabilities are the mean over all its positions.  The
network is trained here, by backpropagation through time in numpy, on short windows of labelled texts.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.batches import map_texts, text_bytes
from stagewise.llm.tables import stored

UNDETERMINED = "und"
#: The training sample: so many windows of each language, of so many characters.
WINDOWS_PER_LANGUAGE = 1500
WINDOW = 64
#: Windows in the whole sample, at least.
LEAST_WINDOWS = 6000
HIDDEN = 8
#: Positions that a scoring step reads in a row; texts are cut into spans of this length.
SPAN = 128
SPANS_AT_ONCE = 2048
#: A text in a known language scores at least so much of the typical score, or so many times an even guess among all.
LEAST_OF_TYPICAL = 1 / 3
LEAST_OF_GUESS = 1.2


def _steps(inputs: np.ndarray, recurrent: np.ndarray, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one gated recurrent layer: ``(steps, hidden, rows)`` for ``codes`` of ``(steps, rows)``.

    The gates and fresh values are squashed by x / (1 + |x|), which is several times faster than tanh.
    """
    size = recurrent.shape[1]
    state = np.zeros((size, codes.shape[1]), np.float32)
    states = np.empty((len(codes), *state.shape), np.float32)
    for step, column in enumerate(codes):
        given = np.ascontiguousarray(inputs.take(column, axis=0).T)
        carried = recurrent @ state
        gates = given[:2 * size] + carried[:2 * size]
        gates /= np.abs(gates) + 1
        gates += 1
        gates *= 0.5
        fresh = gates[:size] * carried[2 * size:]
        fresh += given[2 * size:]
        fresh /= np.abs(fresh) + 1
        if keep is not None:
            keep.append((state, gates, fresh, carried[2 * size:]))
        state = (state - fresh) * gates[size:] + fresh
        states[step] = state
    return states


def _backward(recurrent: np.ndarray, codes: np.ndarray, kept: list, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a layer's ``inputs`` and ``recurrent`` weights from the ``errors`` of its states."""
    size = recurrent.shape[1]
    of_inputs, of_recurrent = np.zeros((256, 3 * size), np.float32), np.zeros_like(recurrent)
    error = np.zeros_like(errors[0])
    for step in range(len(codes) - 1, -1, -1):
        state, gates, fresh, carried = kept[step]
        reset, hold = gates[:size], gates[size:]
        error = error + errors[step]
        of_fresh = error * (1 - hold) * (1 - np.abs(fresh)) ** 2
        of_gates = np.concatenate([of_fresh * carried, error * (state - fresh)]) * 0.5 * (1 - np.abs(2 * gates - 1)) ** 2
        given = np.concatenate([of_gates, of_fresh])
        back = np.concatenate([of_gates, of_fresh * reset])
        of_recurrent += back @ state.T
        np.add.at(of_inputs, codes[step], given.T)
        error = error * hold + recurrent.T @ back
    return of_inputs, of_recurrent


def _softmax(scores: np.ndarray, axis: int) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return scores / scores.sum(axis=axis, keepdims=True)


class LanguageModel:
    """A trained network and the languages that it tells apart."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.languages = languages
        shapes = [(256, 3 * hidden), (3 * hidden, hidden)] * 2 + [(len(languages), hidden)] * 2 + [(len(languages), 1)]
        self.weights = [(random.normal(size=s) * (0.3 if s[0] != len(languages) else 0.1)).astype(np.float32) for s in shapes]

    def _scores(self, codes: np.ndarray, keep: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left_in, left, right_in, right, from_left, from_right, bias = self.weights
        ahead, behind = _steps(left_in, left, codes, keep[0]), _steps(right_in, right, codes[::-1], keep[1])[::-1]
        return from_left @ ahead + from_right @ behind + bias, ahead, behind

    def gradients(self, codes: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean loss over all positions of ``codes`` ``(steps, rows)``, one array for each of the weights."""
        keep: tuple[list, list] = ([], [])
        scores, ahead, behind = self._scores(codes, keep)
        errors = _softmax(scores, 1)
        errors[:, truth, np.arange(len(truth))] -= 1
        errors /= codes.size
        _, left, _, right, from_left, from_right, _ = self.weights
        return [*_backward(left, codes, keep[0], from_left.T @ errors),
                *_backward(right, codes[::-1], keep[1], (from_right.T @ errors)[::-1]),
                np.einsum("tlb,thb->lh", errors, ahead), np.einsum("tlb,thb->lh", errors, behind), errors.sum(axis=(0, 2))[:, None]]

    def train(self, windows: np.ndarray, labels: np.ndarray, rounds: int = 8, rows: int = 256, rate: float = 0.03, seed: int = 7) -> None:
        """Adam steps on ``(windows, WINDOW)`` bytes; each position is to show its window's label."""
        random = np.random.default_rng(seed)
        mean, spread = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        total, done = rounds * -(-len(windows) // rows), 0
        for _ in range(rounds):
            order = random.permutation(len(windows))
            for at in range(0, len(order), rows):
                done += 1
                for k, slope in enumerate(self.gradients(windows[order[at:at + rows]].T, labels[order[at:at + rows]])):
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    spread[k] = 0.99 * spread[k] + 0.01 * slope * slope
                    step = (mean[k] / (1 - 0.9 ** done)) / (np.sqrt(spread[k] / (1 - 0.99 ** done)) + 1e-8)
                    self.weights[k] = (self.weights[k] - rate * (1 - done / (total + 1)) * step).astype(np.float32)

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Probabilities ``(positions, languages, rows)`` for bytes of ``(positions, rows)``."""
        return _softmax(self._scores(codes)[0], 1)

    def documents(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Probabilities ``(texts, languages)``: the mean over each text's byte positions, zeros for an empty text."""
        sizes = np.diff(cuts)
        spans = -(-sizes // SPAN)
        text = np.repeat(np.arange(len(sizes)), spans)
        starts = cuts[text] + SPAN * (np.arange(len(text)) - np.repeat(np.cumsum(spans) - spans, spans))
        lengths = np.minimum(cuts[text + 1] - starts, SPAN)
        data = np.concatenate([data, np.full(SPAN, 32, np.uint8)])
        sums = np.zeros((len(sizes), len(self.languages)))
        order = np.argsort(-lengths, kind="stable")
        for at in range(0, len(order), SPANS_AT_ONCE):
            part = order[at:at + SPANS_AT_ONCE]
            steps = np.arange(lengths[part[0]])[:, None]
            inside = steps < lengths[part]
            found = self.positions(np.where(inside, data[starts[part] + steps], 32).astype(np.intp))
            if not inside.all():
                found *= inside[:, None]
            np.add.at(sums, text[part], found.sum(axis=0).T)
        return sums / np.maximum(sizes, 1)[:, None]


def fit_language_model(docs: DataFrame, per_language: int = WINDOWS_PER_LANGUAGE, doc_id: str = "doc_id",
                       text: str = "text", lang: str = "lang") -> LanguageModel:
    """Train on a window from each of about ``per_language`` texts of every language of ``docs``.

    Where that makes few examples in all, texts give several windows each, since the network needs some hundred steps to learn.  Texts and positions are chosen by hash, so the sample is the same on every run.  Rows with a null text or
    language are no examples.  Without any example the model knows no language.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"), docs[lang].alias("lang")).where("text is not null and lang is not null")
    counts = stored(rows.groupBy("lang").agg(F.count("*").alias("n")))
    languages = sorted(r["lang"] for r in counts.collect())
    if not languages:
        return LanguageModel([])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_003)) / 1_000_003
    wanted = F.greatest(F.least("n", F.lit(per_language)), F.lit(LEAST_WINDOWS / len(languages)))
    windows = F.floor(wanted / F.col("n") + draw).cast("int")
    at = F.pmod(F.xxhash64("doc_id", F.lit("window"), "k"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1
    sample = rows.join(F.broadcast(counts), "lang").where(windows > 0)
    sample = sample.withColumn("k", F.explode(F.sequence(F.lit(1), windows))).select("doc_id", "lang", F.substring("text", at.cast("int"), F.lit(WINDOW)).alias("text"))
    sample = sample.toPandas().sort_values(["doc_id", "text"])
    cut = np.random.default_rng(7).integers(4, 4 * WINDOW, len(sample))  # some examples are as short as short texts
    windows = [(t.encode()[:n] + b" " * WINDOW)[:WINDOW] for t, n in zip(sample["text"], cut)]
    model = LanguageModel(languages)
    model.train(np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW).astype(np.intp), np.searchsorted(languages, sample["lang"]))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each row of ``docs``, from the whole text alone.

    A null text or one without a letter gets ``und`` and score 0, and so does every text if the model knows no language.
    """

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = batch.column("letters").to_numpy(zero_copy_only=False) & bool(model.languages)
        best, score = np.zeros(len(batch), int), np.zeros(len(batch))
        if known.any():
            chances = model.documents(*text_bytes(batch.column("text")))
            best, score = chances.argmax(axis=1), chances.max(axis=1)
        names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))], ["doc_id", "lang_pred", "score"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    rows = rows.withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return map_texts(rows, build, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a third of them, by the checksum of the id's text."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def without_unknown_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in one of the languages that its own ``lang`` labels teach.

    Rows without a letter go, and so do those that score both far below labelled texts kept from training
    and hardly above a guess, so that the limit falls as languages are added.  If no label can be learned, all rows with a
    letter stay.
    """
    labelled = F.col("lang").isNotNull() & F.col("text").isNotNull()
    model = fit_language_model(docs.where(~held_out()))
    if not model.languages:
        logging.getLogger(__name__).warning("no language labels to learn from: keeping every text with a letter")
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = stored(identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED))
    tested = found.join(docs.where(labelled & held_out()).select("doc_id").distinct(), "doc_id", "left_semi")
    typical = tested.agg(F.percentile_approx("score", 0.5)).first()[0] or 0.0
    known = found.where(F.col("score") >= min(LEAST_OF_TYPICAL * typical, LEAST_OF_GUESS / len(model.languages)))
    return docs.join(known.select("doc_id").distinct(), "doc_id", "left_semi")
