"""Removing passages that occur more than once in a corpus.

A word goes when some window of ``WINDOW`` words around it also begins
anywhere else, in another document or the same one. Documents are dealt into
groups of a few megabytes. Every group sends the distinct hashes of its windows
to ranges of the hash space, where those that several groups share, or that one
group holds twice, are found and sent back. A passage that millions of
documents share costs one hash per group, and no two documents are compared.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from leasehold.llm.rows import packed, unpacked
from leasehold.llm.words import SPACED, Texts, covered, slices

WINDOW = 35
GROUP_BYTES = 2 << 20
RANGE_BYTES = 16 << 20


def _as_bytes(hashes: np.ndarray) -> bytes:
    """Sorted hashes byte plane by byte plane, so that their common high bytes compress."""
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def _as_hashes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _sender(window: int, ranges: int):
    """Rows (part, range, hashes) of a group; a window that the group holds more than once is listed twice."""
    def send(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        runs = [Texts(group, SPACED, lower=False).runs(window)[0]
                for _, group in slices(table.column("content").combine_chunks())]
        values, counts = np.unique(np.concatenate(runs), return_counts=True)
        values = np.repeat(values, np.minimum(counts, 2))
        at = ((values >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(at, prepend=-1))
        return pa.table({"part": pa.array([part] * len(cuts), pa.int64()), "range": pa.array(at[cuts], pa.int64()),
                         "hashes": pa.array([_as_bytes(v) for v in np.split(values, cuts[1:])][:len(cuts)], pa.binary())})
    return send


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes occur in ``known``, a sorted array."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _shared(table: pa.Table) -> pa.Table:
    """Of each group's hashes in one range, those that occur at least twice in all."""
    sent = [_as_hashes(h.as_py()) for h in table.column("hashes")]
    every = np.sort(np.concatenate(sent))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    found = [np.unique(h[_among(h, twice)]) for h in sent]
    return pa.table({"part": table.column("part"), "hashes": pa.array([_as_bytes(h) for h in found], pa.binary())})


def _remover(window: int):
    def remove(table: pa.Table, repeated: pa.Table) -> pa.Table:
        known = [_as_hashes(h.as_py()) for h in repeated.column("hashes")]
        known = np.sort(np.concatenate(known)) if known else np.empty(0, np.uint64)
        counts, removed, kept = [], [], []
        for _, group in slices(table.column("content").combine_chunks()):
            texts = Texts(group, SPACED, lower=False)
            hashes, starts = texts.runs(window)
            gone = covered(starts[_among(hashes, known)], window, len(texts.starts))
            for k, text in enumerate(group):
                words, out = text.split(), gone[texts.first[k]:texts.first[k + 1]]
                counts.append(len(words))
                removed.append(int(out.sum()))
                kept.append(b" ".join(compress(words, ~out) if removed[-1] else words).decode())
        return pa.table({"row": table.column("row"), "n_words": pa.array(counts, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})
    return remove


def without_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the words left over joined by single spaces.

    Words are separated by white space and compared as they are. All
    occurrences of a repeated window go, the first one too, so copies of a
    text with at least ``window`` words end up empty. Shorter texts keep every
    word, and a null text has none.
    """
    size = docs.agg(F.sum(F.octet_length(docs[text].cast("string")))).first()[0] or 0
    groups, ranges = 1 + size // GROUP_BYTES, 1 + size // RANGE_BYTES
    content = F.coalesce(docs[text].cast("string"), F.lit(""))
    rows = packed(docs, content=content, part=F.pmod(F.xxhash64(*[docs[c] for c in docs.columns]), F.lit(groups)))
    sent = rows.groupBy("part").applyInArrow(_sender(window, ranges), "part long, range long, hashes binary")
    repeated = sent.groupBy("range").applyInArrow(_shared, "part long, hashes binary")
    schema = (StructType().add(rows.schema["row"]).add("n_words", LongType()).add("n_removed", LongType())
              .add("kept_text", StringType()))
    left = rows.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(_remover(window), schema)
    return unpacked(left, "n_words", "n_removed", "kept_text")


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
