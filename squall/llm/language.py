"""Language identification with hashed subword embeddings.

Texts are sequences of bytes: letters in lower case, and a space for
anything that is no letter.  Every run of three and of four bytes is hashed
to an embedding; the average of a text's embeddings goes through a linear
softmax.  Both layers are trained by stochastic gradient descent in numpy on
a bounded sample of labelled texts.

The average is linear, so the two layers fold into one table with a score per
hash and language, and a text costs one lookup per byte and length.

A part of the sample is kept aside to calibrate the model: a temperature
makes the score a probability, and the least score at which a prediction is
accepted is set so that nearly all right predictions pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.batches import LOWER, column_bytes, slices

UNKNOWN = "und"
BUCKETS = 1 << 16
_SIZES = (3, 4)

_LETTER = np.full(256, 0x20, np.uint8)
_LETTER[0x80:] = np.arange(0x80, 0x100)
for _c in (*range(0x41, 0x5B), *range(0x61, 0x7B)):
    _LETTER[_c] = LOWER[_c]


def subword_hashes(flat: np.ndarray) -> list[np.ndarray]:
    """For each length, the bucket of the run that starts at each byte."""
    data = np.concatenate([_LETTER[flat], np.full(4, 0x20, np.uint8)])
    four = np.ndarray((len(flat),), "<u4", data, strides=(1,))
    mixed = []
    for size in _SIZES:
        run = (four & np.uint32((1 << (8 * size)) - 1)) * np.uint32(0x9E3779B1) if size < 4 else four * np.uint32(0x85EBCA77)
        mixed.append((run >> np.uint32(16)).astype(np.int64))
    return mixed


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # buckets x languages, float32
    bias: np.ndarray
    temperature: float
    least_score: float

    def scores(self, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each language for each text; even for an empty one."""
        counts = np.diff(offsets)
        logits = np.zeros((len(counts), len(self.languages)), np.float64)
        full = np.flatnonzero(counts)
        if len(full):
            for hashes in subword_hashes(flat):
                for k in range(len(self.languages)):
                    logits[full, k] += np.add.reduceat(self.table[:, k][hashes], offsets[:-1][full], dtype=np.float64)
        logits /= np.maximum(counts, 1)[:, None] * len(_SIZES)
        return _softmax((logits + self.bias) * self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(
    texts: list[str], labels: list[str], *, size: int = 16, epochs: int = 3, rate: float = 2.0, batch: int = 64, seed: int = 5
) -> LanguageModel:
    """Fit the model; a fifth of the texts calibrates it."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 0.0)
    snippets, target, aside = [], [], []
    for k, (text, label) in enumerate(zip(texts, labels)):
        data, at = text.encode(), 0
        while at < len(data):
            length = int(rng.integers(20, 400))
            snippets.append(data[at : at + length])
            target.append(languages.index(label))
            aside.append(k % 5 == 0)
            at += length
    hashes = [np.concatenate(subword_hashes(np.frombuffer(x, np.uint8))) for x in snippets]
    target, aside = np.array(target), np.array(aside)
    inner = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    outer = np.zeros((size, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    fit = np.flatnonzero(~aside) if not aside.all() else np.arange(len(target))
    steps = max(1, epochs * len(fit) // batch)
    for step in range(steps):
        some = rng.choice(fit, min(batch, len(fit)), replace=False)
        counts = np.array([len(hashes[i]) for i in some])
        joined = np.concatenate([hashes[i] for i in some])
        mean = np.add.reduceat(inner[joined], np.cumsum(counts) - counts, axis=0) / counts[:, None]
        error = _softmax(mean @ outer + bias)
        error[np.arange(len(some)), target[some]] -= 1
        pace = rate * (1 - step / steps)
        back = (error @ outer.T) / counts[:, None]
        outer -= pace * (mean.T @ error) / len(some)
        bias -= pace * error.mean(axis=0)
        np.subtract.at(inner, joined, np.repeat(pace * back, counts, axis=0).astype(np.float32))
    model = LanguageModel(languages, (inner @ outer).astype(np.float32), bias.astype(np.float64), 1.0, 0.0)
    check = np.flatnonzero(aside) if aside.any() else fit
    flat = np.frombuffer(b"".join(snippets[i] for i in check), np.uint8)
    offsets = np.append(0, np.cumsum([len(snippets[i]) for i in check]))
    right = target[check]

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.scores(flat, offsets)[np.arange(len(right)), right] + 1e-12).mean()

    model.temperature = min((0.25 * 1.25**k for k in range(24)), key=loss)
    scores = model.scores(flat, offsets)
    sure = scores.max(axis=1)[scores.argmax(axis=1) == right]
    model.least_score = float(min(np.quantile(sure, 0.001), 0.6)) if len(sure) else 0.0
    return model


def training_sample(
    docs: DataFrame, id_col: str, text_col: str, lang_col: str, *, per_language: int = 500, characters: int = 3000
) -> tuple[list[str], list[str]]:
    """At most about ``per_language`` labelled texts of each language, and of
    each a passage of at most ``characters``, chosen by a hash of the id."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sizes = {r[0]: r[1] for r in docs.where(F.col(lang_col).isNotNull()).groupBy(lang_col).count().collect()}
    if not sizes:
        return [], []
    pick = F.xxhash64(F.lit(7), F.col(id_col))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, 1.1 * per_language / n))])
    start = F.lit(1) + F.pmod(pick, F.greatest(F.length(text_col) - characters, F.lit(1)))
    rows = (
        labelled.where(F.pmod(pick, F.lit(1_000_003)) < share[F.col(lang_col)] * 1_000_003)
        .select(pick.alias("pick"), F.col(lang_col), F.substring(text_col, start.cast("int"), F.lit(characters)).alias("text"))
        .collect()
    )
    rows.sort(key=lambda r: (r[0], r[1], r[2]))
    return [r[2] for r in rows], [r[1] for r in rows]


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all but the text by default) with
    ``lang_pred``, ``score`` and ``accepted``.

    A null text or one without a letter is ``und`` with score 0 and is not
    accepted.  Only the text decides the prediction."""
    keep = [x for x in docs.columns if x != text_col] if keep is None else keep
    kept = docs.select(*keep).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNKNOWN], object)
        for batch in batches:
            flat, offsets = column_bytes(batch.column(len(keep)))
            letters = batch.column(len(keep) + 1).to_numpy(zero_copy_only=False)
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for i, j in slices(offsets):
                scores = own.scores(flat[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                best.append(scores.argmax(axis=1))
                score.append(scores.max(axis=1))
            best = np.where(letters, np.concatenate(best), len(names) - 1)
            score = np.where(letters, np.concatenate(score), 0.0)
            accepted = letters & (score >= own.least_score)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)],
                names=[*keep, "lang_pred", "score", "accepted"],
            )

    has_letter: Column = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*keep, F.col(text_col).alias("_text"), has_letter.alias("_letters"))
    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in kept)
    return rows.mapInArrow(run, f"{fields + ', ' if fields else ''}lang_pred string, score double, accepted boolean")
