"""Removing benchmark passages from training text.

The benchmark's windows of consecutive words are hashed into a set that every
task receives. Tasks scan the documents' windows against the set and verify
each hit word by word. The set is bounded: a benchmark of more than
``block_words`` words is handled in blocks, one scan of the documents each, and
what the blocks find is merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from leasehold.llm.rows import packed, unpacked
from leasehold.llm.words import LOWER, PLAIN, Texts, slices
from leasehold.session import shared_dir

#: Bytes of a text that end a word become spaces, capital letters small ones.
NORMAL = np.where(PLAIN, LOWER, ord(" ")).astype(np.uint8).tobytes()


class Windows:
    """The windows of some benchmark items, by length: sorted hashes, and the
    items and words behind each hash."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.ids = [i for i, _ in items]
        self.words = [t.translate(NORMAL).split() for _, t in items]
        found: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for k, words in enumerate(self.words):
            n = min(window, len(words))
            if n:
                hashes, starts = Texts([b" ".join(words)], PLAIN).runs(n)
                for h, s in zip(hashes.tolist(), starts.tolist()):
                    found[n][h].append((k, s))
        self.places = {n: dict(by) for n, by in found.items()}
        self.hashes = {n: np.sort(np.fromiter(by, np.uint64, len(by))) for n, by in found.items()}

    def hits(self, texts: Texts) -> Iterator[tuple[int, int, int, list[str]]]:
        """Text number, first word, length and items of every verified occurrence."""
        words, of = [], -1
        for n, known in self.hashes.items():
            hashes, starts = texts.runs(n)
            at = np.searchsorted(known, hashes)
            at[at == len(known)] = 0
            for i in np.flatnonzero(known[at] == hashes):
                start = int(starts[i])
                k = int(texts.text[start])
                if k != of:
                    a, b = texts.first[k], texts.first[k + 1]
                    words, of = texts.data[texts.starts[a]:texts.stops[b - 1]].tobytes().translate(NORMAL).split(), k
                first = start - int(texts.first[k])
                run = words[first:first + n]
                same = [self.ids[item] for item, s in self.places[n][int(hashes[i])]
                        if self.words[item][s:s + n] == run]
                if same:
                    yield k, first, n, [x for x in same if x is not None]


def _scanner(windows: Windows):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, masks, items, hits = (
                [], *(batch.column(c).to_pylist() for c in ("mask", "items", "n_hit")))
            for first, group in slices(batch.column("whole")):
                texts = Texts(group, PLAIN)
                counts += np.diff(texts.first).tolist()
                hit: dict[int, np.ndarray] = {}
                for k, start, n, ids in windows.hits(texts):
                    row = first + k
                    if k not in hit:
                        size = counts[row]
                        old = np.frombuffer(masks[row] or b"\0" * ((size + 7) // 8), np.uint8)
                        hit[k], items[row] = np.unpackbits(old, count=size), set(items[row] or ())
                    hit[k][start:start + n] = 1
                    items[row].update(ids)
                for k, words in hit.items():
                    masks[first + k], items[first + k] = np.packbits(words).tobytes(), sorted(items[first + k])
                    hits[first + k] = int(words.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("whole"), pa.array(masks, pa.binary()),
                 pa.array(items, pa.list_(pa.string())), pa.array(counts, pa.int64()),
                 pa.array(hits, pa.int64())],
                names=["row", "whole", "mask", "items", "n_words", "n_hit"])
    return scan


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                   item: str = "item_id", item_text: str = "text", block_words: int = 1_000_000) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence of a
    benchmark window), ``items`` (ids of the items found, as sorted strings)
    and ``hit_words`` (one bit per word, null without hits).

    Words are runs of letters, digits and characters beyond ASCII, compared in
    lower case. A window is ``window`` consecutive words of an item, or a
    shorter item as a whole. Texts that are null or without words have no
    hits, and so has every text when the benchmark is empty. An item without
    an id marks words but is not listed; repeated items count once.
    """
    shared_dir(docs.sparkSession)
    item_rows = benchmark.select(benchmark[item].cast("string").alias("id"), benchmark[item_text].alias("words"))
    item_rows = item_rows.where(F.length("words") > 0)
    size = item_rows.agg(F.sum(F.size(F.split("words", r"\s+")))).first()[0] or 0
    blocks = max(1, -(-size // block_words))
    rows = packed(docs, whole=docs[text].cast("string"))
    rows = rows.select("row", "whole", F.lit(None).cast("binary").alias("mask"),
                       F.lit(None).cast("array<string>").alias("items"), F.lit(0).cast("long").alias("n_words"),
                       F.lit(0).cast("long").alias("n_hit"))
    schema = (StructType().add(rows.schema["row"]).add("whole", StringType()).add("mask", BinaryType())
              .add("items", ArrayType(StringType())).add("n_words", LongType()).add("n_hit", LongType()))
    for block in range(blocks):
        part = item_rows.where(F.pmod(F.xxhash64("id", "words"), F.lit(blocks)) == block).collect()
        windows = Windows([(r["id"], r["words"].encode()) for r in part], window)
        rows = rows.mapInArrow(_scanner(windows), schema)
        if blocks > 1:
            rows = rows.checkpoint()
    return unpacked(rows.withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
                    .withColumnRenamed("mask", "hit_words"), "n_words", "n_hit", "items", "hit_words")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark window occurs, with the columns they came with."""
    found = benchmark_hits(packed(docs, text=docs[options.pop("text", "text")]), benchmark, **options)
    return found.where("n_hit = 0").select("row.*")


def document_benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = benchmark_hits(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
