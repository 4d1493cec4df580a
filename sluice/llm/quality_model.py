"""A document quality classifier learned from document labels alone.

A label says whether a document is good, not which of its passages make it so.
The model treats a document as a bag of passages: it encodes every passage, gives
each a gated attention weight, and scores the weighted mean of the encodings. It
learns encoder, attention and score together from the labels.

Passages are runs of ``PASSAGE_WORDS`` words and cover the whole text. Their
measures are shares of kinds of characters and of repeated words, which say
nothing about a document's language or subject. The model is trained on the driver
with passage measures of at most ``TRAINING_DOCUMENTS`` labelled documents, drawn
by a hash of their id; every document is then scored where it lies.

Null and empty texts have one empty passage and get a score like any other.
Documents without an id are held out. Labels that are null are not learned from.
If one of the two labels is missing, every score is the share of the other among
the labels, or one half without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.corpus import read_table

PASSAGE_WORDS = 64
TRAINING_DOCUMENTS = 8192
FOLDS = 5
THRESHOLD = 0.3
HIDDEN = 16
ATTENTION = 8
STEPS = 400
RATE = 0.03
DECAY = 1e-4

# The kind of every byte: lower case, upper case, digits, beyond ASCII, sentence marks,
# exclamation and question marks, markup symbols, other printable signs, white space.
KINDS = 9
KIND_OF = np.full(256, 7, np.int64)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                bytes(range(128, 256)), b".,;:'\"-()", b"!?", b"#*$%&|<>", b"", b" \t\n\x0b\x0c\r")):
    KIND_OF[list(_bytes)] = _kind
MEASURES = KINDS + 5


def passages(text: str | None) -> np.ndarray:
    """One row of measures for each passage of the text."""
    data = (text or "").encode()
    words = data.split()
    count = max(1, -(-len(words) // PASSAGE_WORDS))
    out = np.zeros((count, MEASURES), "f4")
    if not words:
        return out
    kinds = KIND_OF[np.frombuffer(data, np.uint8)]
    inside = kinds != KINDS - 1
    begins = inside & ~np.concatenate(([False], inside[:-1]))
    passage = np.maximum(np.cumsum(begins) - 1, 0) // PASSAGE_WORDS
    shares = np.bincount(passage * KINDS + kinds, minlength=count * KINDS).reshape(count, KINDS)
    out[:, :KINDS] = shares / shares.sum(axis=1, keepdims=True)
    seen: set[tuple[bytes, ...]] = set()
    for i in range(count):
        part = words[i * PASSAGE_WORDS:(i + 1) * PASSAGE_WORDS]
        runs = set(zip(part, part[1:], part[2:], part[3:], strict=False))
        known = len(runs)
        fresh = runs - seen
        seen |= fresh
        out[i, KINDS:] = (
            len(set(part)) / len(part),
            sum(map(bytes.__eq__, part, part[1:])) / len(part),
            1 - len(fresh) / max(1, len(part) - 3) if known else 0,
            np.log1p(len(part)) / 5,
            sum(map(len, part)) / len(part) / 10,
        )
    return out


@dataclass
class Model:
    """Parameters of the encoder, the gated attention and the score."""

    mean: np.ndarray
    scale: np.ndarray
    parameters: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Scores of bags whose passages are rows of ``x`` from each of ``starts`` on."""
        p = self.parameters
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        h = np.tanh(x @ p["encode"] + p["shift"])
        u, g = np.tanh(h @ p["view"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        s = (u * g) @ p["attend"]
        e = np.exp(s - np.maximum.reduceat(s, starts)[bag])
        a = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ p["score"] + p["bias"], -30, 30)))
        return score, {"bag": bag, "h": h, "u": u, "g": g, "a": a, "z": z}

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        p = self.parameters
        score, k = self.forward(x, starts)
        h, u, g, a, bag = k["h"], k["u"], k["g"], k["a"], k["bag"]
        d_score = (score - labels) / len(labels)
        d_z = d_score[:, None] * p["score"]
        d_a = (h * d_z[bag]).sum(axis=1)
        d_s = a * (d_a - np.add.reduceat(a * d_a, starts)[bag])
        d_ug = d_s[:, None] * p["attend"]
        d_u, d_g = d_ug * g * (1 - u * u), d_ug * u * g * (1 - g)
        d_h = (a[:, None] * d_z[bag] + d_u @ p["view"].T + d_g @ p["gate"].T) * (1 - h * h)
        return {"encode": x.T @ d_h, "shift": d_h.sum(axis=0), "view": h.T @ d_u, "gate": h.T @ d_g,
                "attend": (u * g).T @ d_s, "score": k["z"].T @ d_score, "bias": d_score.sum(keepdims=True)}

    def score(self, texts: pd.Series) -> np.ndarray:
        """Scores of whole texts."""
        if not len(texts):
            return np.zeros(0)
        bags = [passages(t) for t in texts]
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return self.forward((np.concatenate(bags) - self.mean) / self.scale, starts)[0]


def fitted(bags: list[np.ndarray], labels: np.ndarray, seed: int = 5) -> Model:
    """Learn a model from the passages and the label of each document."""
    draw = np.random.default_rng(seed)
    x = np.concatenate(bags) if bags else np.zeros((1, MEASURES))
    shape = {"encode": (MEASURES, HIDDEN), "shift": (HIDDEN,), "view": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
             "attend": (ATTENTION,), "score": (HIDDEN,), "bias": (1,)}
    start = {k: draw.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shape.items()}
    model = Model(x.mean(axis=0), x.std(axis=0) + 1e-3, start)
    if len(set(labels.tolist())) < 2:
        share = labels.mean() if len(labels) else 0.5
        start["score"][:] = 0
        start["bias"][:] = np.log((share + 1e-3) / (1 - share + 1e-3))
        return model
    x = (x - model.mean) / model.scale
    starts = np.cumsum([0, *map(len, bags[:-1])])
    first = {k: np.zeros_like(v) for k, v in start.items()}
    second = {k: np.zeros_like(v) for k, v in start.items()}
    for step in range(1, STEPS + 1):
        for k, gradient in model.gradients(x, starts, labels).items():
            gradient = gradient + DECAY * start[k]
            first[k] = 0.9 * first[k] + 0.1 * gradient
            second[k] = 0.999 * second[k] + 0.001 * gradient ** 2
            move = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
            start[k] -= RATE * move
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one fold in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def trained(docs: DataFrame, labels: DataFrame, label: str = "quality",
            documents: int = TRAINING_DOCUMENTS) -> Model:
    """A model learned from at most ``documents`` labelled documents that are not held out."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull())
    chosen = usable.select("doc_id", F.col(label).cast("double").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "label").limit(documents)

    @F.pandas_udf("binary")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([passages(t).tobytes() for t in texts], dtype=object)

    # ``chosen`` has at most ``documents`` rows of two numbers.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", measured("text").alias("passages")).toPandas().sort_values(["doc_id", "label"]))
    bags = [np.frombuffer(x, "f4").reshape(-1, MEASURES) for x in rows["passages"]]
    return fitted(bags, rows["label"].to_numpy("f8"))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(model.score(texts), dtype="float64")

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, folder, "documents")
    return scored(docs, trained(docs, read_table(spark, folder, "labels")))
