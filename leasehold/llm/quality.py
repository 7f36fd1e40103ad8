"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, but only documents have labels. Every passage
is encoded, a gated attention network weighs the passages against each other,
and a classifier scores the weighted sum. The weights are learned from the
document labels alone, so a few telling passages can decide about a long text.

Passages are described by how often pairs of neighbouring characters occur in
them (characters by class, so all languages share the features) and by how much
their words repeat. Labels, ids and other columns are no part of that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from leasehold.llm.rows import packed, unpacked
from leasehold.llm.words import Texts, slices

PASSAGE = 128
STEP = 256
HIDDEN = 24
CLASSES = 40
EXTRA = 4

#: Letters a to z as 1 to 26, then capitals, digits, space, other white space,
#: characters beyond ASCII, and each punctuation mark in one of eight classes.
CLASS = np.zeros(256, np.int64)
CLASS[33:127] = 32 + np.arange(33, 127) % 8
CLASS[ord("a"):ord("z") + 1] = np.arange(1, 27)
CLASS[ord("A"):ord("Z") + 1] = 27
CLASS[ord("0"):ord("9") + 1] = 28
CLASS[32], CLASS[9:14], CLASS[128:] = 29, 30, 31


def passages(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """One feature row per passage of ``PASSAGE`` words, and the text each belongs to, at most ``STEP`` rows at a time.
    A text without words is one passage of zeros."""
    t = Texts(texts, lower=False)
    inside = np.arange(len(t.starts)) - t.first[t.text]
    counts = np.maximum(1, -(-np.diff(t.first) // PASSAGE))
    first = np.concatenate([[0], np.cumsum(counts)])
    of_word, of_passage = first[t.text] + inside // PASSAGE, np.repeat(np.arange(len(texts)), counts)
    for low in range(0, int(first[-1]), STEP):
        a, b = np.searchsorted(of_word, [low, low + STEP])
        yield _described(t, of_word, a, b, low, min(STEP, int(first[-1]) - low)), of_passage[low:low + STEP]


def _described(t: Texts, of_word: np.ndarray, a: int, b: int, low: int, n: int) -> np.ndarray:
    """Features of ``n`` passages from number ``low``, which hold the words from ``a`` to ``b``."""
    out = np.zeros((n, CLASSES * CLASSES + EXTRA), np.float32)
    if a < b:
        own, starts = of_word[a:b] - low, t.starts[a:b]
        stop = t.starts[b] if b < len(t.starts) else len(t.data)
        at = np.repeat(own, np.diff(starts, append=stop))
        kind = CLASS[t.data[starts[0] - (a > 0):stop]]
        pairs = np.bincount((at if a else at[1:]) * CLASSES ** 2 + kind[:-1] * CLASSES + kind[1:], minlength=n * CLASSES ** 2)
        out[:, :CLASSES ** 2] = np.sqrt(pairs.reshape(n, -1) / np.maximum(1, np.bincount(at, minlength=n))[:, None])
        words = np.maximum(1, np.bincount(own, minlength=n))
        order = np.lexsort((t.hashes[a:b], own))
        same = (np.diff(t.hashes[a:b][order].view(np.int64)) == 0) & (np.diff(own[order]) == 0)
        out[:, -4] = np.bincount(own[order][1:][same], minlength=n) / words
        out[:, -3] = np.bincount(own, t.stops[a:b] - starts, minlength=n) / words / 10
        out[:, -2] = np.minimum(words / PASSAGE, 1)
        out[:, -1] = 1
    return out


@dataclass
class AttentionModel:
    """Weights of the encoder, the two attention gates and the classifier."""

    weights: dict[str, np.ndarray]

    def weighed(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encoded passages, the two gates, and each passage's attention before it is shared within its document."""
        w = self.weights
        h = np.tanh(x @ w["encode"])
        v, u = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        return h, v, u, np.exp(np.clip((v * u) @ w["attend"], -30, 30))

    def judged(self, z: np.ndarray) -> np.ndarray:
        """Scores of documents from their weighted passages."""
        return 1 / (1 + np.exp(-np.clip(z @ self.weights["score"] + self.weights["bias"], -30, 30)))

    def forward(self, x: np.ndarray, bag: np.ndarray, bags: int) -> dict[str, np.ndarray]:
        h, v, u, e = self.weighed(x)
        a = e / np.bincount(bag, e, minlength=bags)[bag]
        z = np.zeros((bags, HIDDEN))
        np.add.at(z, bag, a[:, None] * h)
        return {"h": h, "v": v, "u": u, "a": a, "z": z, "score": self.judged(z)}

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Scores of whole texts, however long: passages are added up step by step."""
        top, bottom = np.zeros((len(texts), HIDDEN)), np.zeros(len(texts))
        for x, bag in passages(texts):
            h, _, _, e = self.weighed(x)
            np.add.at(top, bag, e[:, None] * h)
            bottom += np.bincount(bag, e, minlength=len(texts))
        return self.judged(top / bottom[:, None])

    def gradients(self, x: np.ndarray, bag: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the bags."""
        w, f = self.weights, self.forward(x, bag, len(labels))
        d = (f["score"] - labels) / len(labels)
        dz = d[:, None] * w["score"]
        pull = (f["h"] * dz[bag]).sum(1)
        da = f["a"] * (pull - np.bincount(bag, f["a"] * pull, minlength=len(labels))[bag])
        dv = da[:, None] * w["attend"] * f["u"] * (1 - f["v"] ** 2)
        du = da[:, None] * w["attend"] * f["v"] * f["u"] * (1 - f["u"])
        dh = f["a"][:, None] * dz[bag] + dv @ w["look"].T + du @ w["gate"].T
        return {"score": f["z"].T @ d, "bias": d.sum(), "attend": (f["v"] * f["u"]).T @ da,
                "look": f["h"].T @ dv, "gate": f["h"].T @ du, "encode": x.T @ (dh * (1 - f["h"] ** 2))}


def fitted(x: np.ndarray, bag: np.ndarray, labels: np.ndarray, epochs: int = 30, batch: int = 64,
           rate: float = 0.003, decay: float = 1e-4) -> AttentionModel:
    """Train with Adam; ``bag`` is sorted and numbers the labels' documents."""
    draw = np.random.default_rng(0)
    shape = {"encode": (x.shape[1], HIDDEN), "look": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
             "attend": (HIDDEN,), "score": (HIDDEN,), "bias": ()}
    model = AttentionModel({k: draw.normal(0, 0.2, s) for k, s in shape.items()})
    first, second = ({k: np.zeros(s) for k, s in shape.items()} for _ in range(2))
    cuts, step = np.searchsorted(bag, np.arange(len(labels) + 1)), 0
    for _ in range(epochs):
        order = draw.permutation(len(labels))
        for i in range(0, len(order), batch):
            some, step = order[i:i + batch], step + 1
            rows = np.concatenate([np.arange(cuts[k], cuts[k + 1]) for k in some])
            own = np.repeat(np.arange(len(some)), cuts[some + 1] - cuts[some])
            for k, g in model.gradients(x[rows].astype(np.float64), own, labels[some]).items():
                g = g + decay * model.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                move = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
                model.weights[k] = model.weights[k] - rate * move
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, group in slices(batch.column("content")):
            x, of = (np.concatenate(part) for part in zip(*passages(group)))
            cuts = np.searchsorted(of, np.arange(len(group) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(first, len(group)),
                 pa.array([x[a:b].astype(np.float16).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                names=["label", "features"])


def quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  most: int = 2_000, most_bytes: int = 20_000) -> AttentionModel | None:
    """A model trained on at most ``most`` labelled documents, those with the smallest key hashes.

    Training leaves out texts of more than ``most_bytes`` bytes; scoring leaves
    out nothing. Null labels, keys and texts are skipped. Without two different
    labels there is nothing to learn and the result is None.
    """
    marked = labels.select(labels[key].alias("id"), labels[label].cast("int").alias("label")).dropna()
    known = docs.select(docs[key].alias("id"), docs[text].cast("string").alias("content")).where(
        F.octet_length("content") <= most_bytes)
    some = marked.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most)
    rows = known.join(F.broadcast(some), "id").select("label", "content").mapInArrow(
        _features, "label int, features binary").collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["features"])))
    y = np.array([r["label"] for r in rows], float)
    if len(set(y.tolist())) < 2:
        return None
    x = [np.frombuffer(r["features"], np.float16).reshape(-1, CLASSES ** 2 + EXTRA) for r in rows]
    return fitted(np.concatenate(x), np.repeat(np.arange(len(x)), [len(b) for b in x]), y)


def _scorer(model: AttentionModel | None):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, group in slices(batch.column("content")):
                if model is None:
                    out += [0.5] * len(group)
                    continue
                out += model.scores(group).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, pa.float64())],
                                             names=["row", "score"])
    return score


def quality_scores(docs: DataFrame, model: AttentionModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the estimated probability of label 1.

    Every passage of a text counts. A null text is scored like an empty one,
    and without a model every score is 0.5.
    """
    rows = packed(docs, content=docs[text].cast("string"))
    schema = StructType().add(rows.schema["row"]).add("score", DoubleType())
    return unpacked(rows.mapInArrow(_scorer(model), schema), "score")


def held_out(key):
    """Documents never trained on: a quarter, by the CRC-32 of the key as text."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """A quality score for every document, and whether it reaches ``threshold``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return quality_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
