"""Ranked lexical search of many texts at once, exact and without scoring every document.

A term counts the more the rarer it is in the corpus and the larger its part
in a document. The documents are indexed once by the terms of the queries.
Tasks then search them segment by segment. Within a segment each term has a
posting list, cut into blocks of similar documents, and each block a summary:
the largest weight that any of its documents gives to each term. Multiplied
with a query, a summary bounds the score of the whole block, so a block is
skipped only if none of its documents can enter the results found so far.
Lists are read from the most telling term down, until the terms left over
cannot lift a document into the results.

Tasks send on no more than their best documents per query. Queries are handled
in blocks of bounded size, each with a scan of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leasehold.llm.rows import written
from leasehold.llm.words import PLAIN, Texts, slices

SEGMENT_CELLS = 1 << 23
BLOCK = 32
SKETCH = 16
NO_KEY = np.iinfo(np.int64).max


def _indexer(known: np.ndarray):
    """Per document its number of terms, and which of the ``known`` terms it holds how often."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in slices(batch.column("content")):
                texts = Texts(group, PLAIN)
                at = np.minimum(np.searchsorted(known, texts.hashes), len(known) - 1)
                hit = known[at] == texts.hashes
                pairs, counts = np.unique(texts.text[hit] * len(known) + at[hit], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(len(group) + 1) * len(known)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(first, len(group)), pa.array(np.diff(texts.first)),
                     pa.ListArray.from_arrays(cuts, pa.array(pairs % len(known), pa.int32())),
                     pa.ListArray.from_arrays(cuts, pa.array(counts, pa.int64()))],
                    names=["doc", "length", "terms", "counts"])
    return index


class Segment:
    """Some documents with the weight of every query term in each, and the blocks of their posting lists."""

    def __init__(self, impacts: np.ndarray, partners: Sequence[np.ndarray], directions: np.ndarray):
        self.impacts, self.partners = impacts, partners
        self.most = impacts.max(0)
        sketch = impacts @ directions
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The posting list of ``term`` as documents and the number of the block of each, and the blocks'
        summaries: the largest weights of the terms that share a query with ``term``."""
        if term not in self.lists:
            docs = np.flatnonzero(self.impacts[:, term])
            look = self.sketch[docs]
            near = np.argmax(look @ look[::BLOCK].T, axis=1)
            order = np.argsort(near, kind="stable")
            docs, fresh = docs[order], np.diff(near[order], prepend=-1) > 0
            summary = np.maximum.reduceat(self.impacts[np.ix_(docs, self.partners[term])], np.flatnonzero(fresh), axis=0)
            self.lists[term] = docs, np.cumsum(fresh) - 1, summary
        return self.lists[term]


class Query:
    """A query's terms and their weights, and the best documents found for it."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, size: int):
        self.terms, self.weights, self.size = terms, weights.astype(float), size
        self.keys, self.scores = np.empty(0, np.int64), np.empty(0)

    @property
    def least(self) -> float:
        """The score that a document must reach to be among the results; at an equal one its key decides."""
        return self.scores[-1] if len(self.scores) == self.size else 1.0

    def search(self, segment: Segment, keys: np.ndarray) -> None:
        most = self.weights * segment.most[self.terms]
        order = np.argsort(-most, kind="stable")
        left = np.cumsum(most[order][::-1])[::-1]
        seen = np.zeros(len(keys), bool)
        for k, rest in zip(order, left):
            if rest < self.least:
                break
            term = int(self.terms[k])
            docs, block, summary = segment.blocks(term)
            bound = summary[:, np.searchsorted(segment.partners[term], self.terms)] @ self.weights
            docs = docs[(bound >= self.least)[block]]
            docs = docs[~seen[docs]]
            if len(docs):
                seen[docs] = True
                self.add(keys[docs], segment.impacts[np.ix_(docs, self.terms)] @ self.weights)

    def add(self, keys: np.ndarray, scores: np.ndarray) -> None:
        near = scores >= self.least
        keys, scores = np.concatenate([self.keys, keys[near]]), np.concatenate([self.scores, scores[near]])
        order = np.lexsort((keys, -scores))[:self.size]
        self.keys, self.scores = keys[order], scores[order]


def _searcher(queries: list[tuple[np.ndarray, np.ndarray]], terms: int, documents: int, words: int, size: int):
    partners = [np.empty(0, np.int64)] * terms
    for own, _ in queries:
        for t in own:
            partners[t] = np.union1d(partners[t], own)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Query(own, weights, size) for own, weights in queries]
        directions = np.random.default_rng(0).normal(size=(terms, SKETCH))
        step = max(1, SEGMENT_CELLS // terms)
        for batch in batches:
            for i in range(0, batch.num_rows, step):
                piece = batch.slice(i, step)
                held, counts = (piece.column(c).flatten().to_numpy() for c in ("terms", "counts"))
                sizes = piece.column("terms").value_lengths().to_numpy()
                length = 100 - 25 + 25 * piece.column("length").to_numpy() * documents // words
                impacts = np.zeros((piece.num_rows, terms))
                impacts[np.repeat(np.arange(piece.num_rows), sizes), held] = (
                    1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, sizes)))
                segment = Segment(impacts, partners, directions)
                keys = piece.column("doc").fill_null(NO_KEY).to_numpy()
                for query in found:
                    query.search(segment, keys)
        number = np.repeat(np.arange(len(found)), [len(q.keys) for q in found])
        keys = np.concatenate([q.keys for q in found])
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), pa.array(keys, mask=keys == NO_KEY),
             pa.array(np.concatenate([q.scores for q in found]).astype(np.int64))], names=["query", "doc", "score"])
    return search


def ranked_matches(docs: DataFrame, queries: DataFrame, size: int = 20, key: str = "doc_id", text: str = "text",
                   query_key: str = "item_id", query_text: str = "text", block_bytes: int = 100_000) -> DataFrame:
    """The ``size`` best documents for every query: its key, ``rank`` (from 1), the document's key and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII in lower
    case. Documents that share no term with a query are not listed, so a query
    may have fewer rows or none. Equal scores rank by ascending document key, a
    whole number, null last. A null text has no terms. Repeated query rows count
    once, and the texts of different rows with one key make one query.
    """
    spark = docs.sparkSession
    items = queries.select(queries[query_key].alias("id"), queries[query_text].cast("string").alias("words")).where(
        F.length("words") > 0).distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // block_bytes
    names = StructType().add("query", "long").add(query_key, queries.schema[query_key].dataType)
    out = spark.createDataFrame([], names).selectExpr(
        f"`{query_key}`", "0 as rank", f"0L as `{key}`", "0L as score")
    for block in range(blocks):
        texts: dict = {}
        for r in items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id", "words").collect():
            texts.setdefault(r["id"], []).append(r["words"].encode())
        words = Texts([b" ".join(t) for t in texts.values()], PLAIN)
        if len(words.hashes):
            best = _block_matches(docs.select(docs[key].cast("long").alias("doc"), docs[text].cast("string").alias("content")),
                                  words, size)
            named = best.join(F.broadcast(spark.createDataFrame(list(enumerate(texts)), names)), "query")
            out = out.union(named.select(query_key, "rank", F.col("doc").alias(key), "score"))
    return out


def _block_matches(docs: DataFrame, queries: Texts, size: int) -> DataFrame:
    """The best documents (query, rank, doc, score) for a block of queries."""
    known = np.unique(queries.hashes)
    index = written(docs.mapInArrow(_indexer(known), "doc long, length long, terms array<int>, counts array<long>"), "postings")
    documents, words = index.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    rarity = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(known))])
    plans = []
    for k in range(len(queries.first) - 1):
        own, times = np.unique(np.searchsorted(known, queries.hashes[queries.first[k]:queries.first[k + 1]]), return_counts=True)
        plans.append((own, times * rarity[own]))
    found = index.where(F.size("terms") > 0).mapInArrow(
        _searcher(plans, len(known), documents, words, size), "query long, doc long, score long")
    order = [F.desc("score"), F.asc_nulls_last("doc")]
    some = found.withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(64))).withColumn(
        "place", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))).where(F.col("place") <= size)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(
        F.col("rank") <= size).select("query", "rank", "doc", "score")


def document_matches(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return ranked_matches(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
