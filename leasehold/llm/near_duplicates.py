"""Groups of near-duplicate documents by b-bit MinHash.

1. Every text becomes the set of its word shingles, and texts with equal sets
   become one class, so copies cost one row each from then on.
2. A class keeps ``HASHES`` minima. Bands of ``BAND`` minima give candidate
   buckets, and the low four bits of every minimum are packed, one bit plane
   after the other, into a signature. Bit counts of two signatures estimate
   their similarity, corrected for low bits that agree by chance.
3. In each bucket the class that meets the most others is the hub. Every
   member is compared with its hub, and links are confirmed on the full sets.
4. Where a bucket still holds several components, pairs between different
   components are compared too, by one low bit of ``WIDE`` minima. No other pair
   can change the result, so the components are those of all links, though most
   pairs are never made.
5. A bucket with many members outside its largest component is crowded: pages
   of one template share it, though few are alike. Its members meet under their
   rarest shingles instead. Sets as similar as asked share one of these
   whatever the data, so no link is lost, and a common template costs nothing.

Two classes of similarity 0.8 share a bucket with a probability of more than
0.9999998. Signatures only rule out pairs more than five standard deviations
below the threshold. The wider ones matter for edits of one template, of which
very many pairs are a little less similar than the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasehold.llm.rows import ROW, packed, unpacked, written
from leasehold.llm.words import BASE, Texts, mixed, slices
from leasehold.operators.graph import connected_components

HASHES = 256
WIDE = 2048
BAND = 5
BANDS = 40
PLANES = 4
CROWD = 100
HEAD = 64
SEEDS = mixed(np.arange(1, WIDE + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(batch: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for _, group in slices(batch):
        texts = Texts(group)
        hashes, starts = texts.runs(n)
        cuts = np.searchsorted(starts, texts.first)
        for k in range(len(group)):
            a, b = texts.first[k], texts.first[k + 1]
            if b - a >= n:
                yield np.unique(hashes[cuts[k]:cuts[k + 1]])
            elif b > a:
                short = texts.hashes[a:b]
                yield mixed(np.array([_folded(short)], np.uint64))
            else:
                yield np.empty(0, np.uint64)


def _folded(hashes: np.ndarray) -> int:
    """One hash for a whole sequence of fewer words than a shingle has."""
    out = len(hashes)
    for h in hashes.tolist():
        out = (out * BASE + h) % (1 << 64)
    return out


def _minima(shingles: np.ndarray, hashes: int) -> np.ndarray:
    """The smallest value of the set under each of ``hashes`` hash functions."""
    out = np.full(hashes, np.iinfo(np.uint64).max, np.uint64)
    seeds, rows = SEEDS[:hashes], (1 << 17) // hashes
    for i in range(0, len(shingles), rows):
        part = shingles[i:i + rows, None] * seeds
        part ^= part >> np.uint64(32)
        np.minimum(out, (part * seeds[::-1]).min(axis=0), out=out)
    return out


def _signature(least: np.ndarray, planes: int) -> np.ndarray:
    """The low bits of the minima, one bit plane after the other."""
    low = (least >> np.uint64(40)).astype(np.uint8)
    return np.concatenate([np.packbits(low >> b & 1) for b in range(planes)]).view(np.int64)


def _signed(n: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, signatures = [], [], [], []
            for shingles in _sets(batch.column("content"), n):
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None)
                    bands.append(None)
                    signatures.append(None)
                    continue
                keys.append(shingles.sum(dtype=np.uint64).tobytes() + mixed(shingles).sum(dtype=np.uint64).tobytes())
                least = _minima(shingles, HASHES)
                band = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
                for column in least[:BAND * BANDS].reshape(BANDS, BAND).T:
                    band = mixed(band * np.uint64(BASE) + column)
                bands.append(band.view(np.int64))
                signatures.append(_signature(least, PLANES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("content_key"), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(signatures, pa.list_(pa.int64()))],
                names=["id", "content_key", "n_shingles", "set_key", "bands", "signature"])
    return sign


def _full_sets(n: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = list(_sets(batch.column("content"), n))
            wide = [_signature(_minima(s, WIDE), 1) for s in out]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([s.view(np.int64) for s in out], pa.list_(pa.int64())),
                 pa.array(wide, pa.list_(pa.int64()))], names=["id", "shingles", "signature"])
    return sets


def estimate(a: list[Column], b: list[Column], planes: int) -> Column:
    """The estimated similarity of two signatures of ``planes`` low bits, given as their 64-bit words."""
    words = len(a) // planes
    hashes = 64 * words
    differ = F.lit(0)
    for w in range(words):
        any_plane = a[w].bitwiseXOR(b[w])
        for p in range(1, planes):
            any_plane = any_plane.bitwiseOR(a[p * words + w].bitwiseXOR(b[p * words + w]))
        differ = differ + F.bit_count(any_plane)
    chance = 2.0 ** -planes
    return (1 - differ / hashes - chance) / (1 - chance)


def _words(signature: str, hashes: int, planes: int) -> list[Column]:
    """A signature's words as columns w0, w1 and so on: comparing plain numbers keeps a join's compiled code small."""
    return [F.coalesce(F.get(signature, F.lit(i)), F.lit(0)).alias(f"w{i}") for i in range(hashes * planes // 64)]


def _least_estimate(similarity: float, hashes: int, planes: int) -> float:
    """Five standard deviations below what signatures of that similarity give on average."""
    chance = 2.0 ** -planes
    equal = chance + (1 - chance) * similarity
    return similarity - 5 * (equal * (1 - equal) / hashes) ** 0.5 / (1 - chance)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose full sets are similar enough."""
    left = pairs.join(sets.select(F.col("id").alias("src"), F.col("shingles").alias("a")), "src")
    both = left.join(sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b")), "dst")
    common = F.size(F.array_intersect("a", "b"))
    return both.where(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("src", "dst")


def _torn(members: DataFrame, key: str) -> DataFrame:
    """The members whose ``key`` several components share, with the largest one as ``top`` and the rows ``outside`` it."""
    sizes = members.groupBy(key, "part").agg(F.count("*").alias("n"))
    keys = sizes.groupBy(key).agg(F.max(F.struct("n", "part")).alias("most"), F.sum("n").alias("all")).where("all > most.n")
    return members.join(keys.select(key, F.col("most.part").alias("top"), F.expr("all - most.n").alias("outside")), key)


def _across(torn: DataFrame, key: str, indexed: Column, condition: Column) -> DataFrame:
    """Pairs (src, dst) of different components that share ``key``, the smaller set first, where ``condition`` holds.

    ``indexed`` says which members may come first. Members of the largest
    component meet those outside it, never each other.
    """
    inside = F.col("part") == F.col("top")
    first = torn.where(indexed).withColumn("side", inside.cast("int"))
    second = torn.withColumn("side", F.explode(F.when(inside, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))))
    smaller = F.struct("a.n_shingles", "a.id") < F.struct("b.n_shingles", "b.id")
    return first.alias("a").join(second.alias("b"), (F.col(f"a.{key}") == F.col(f"b.{key}"))
                                 & (F.col("a.side") == F.col("b.side")) & (F.col("a.part") != F.col("b.part"))
                                 & smaller & condition).select(F.col("a.id").alias("src"), F.col("b.id").alias("dst"))


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of every set, a row each: enough that similar sets share one.

    Of two sets that are similar enough, the smaller one holds a common shingle
    among its ``leading`` ones, and the larger one holds it among all returned.
    ``head`` and ``leaders`` list the first of them, to tell where a pair meets first.
    """
    each = sets.select("id", "part", "n_shingles", F.explode("shingles").alias("shingle"))
    held = each.join(each.groupBy("shingle").agg(F.count("*").alias("held")), "shingle")
    ordered = held.groupBy("id", "part", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("s"))
    rare = ordered.select("id", "part", "n_shingles", F.expr(f"""filter(
        transform(slice(s, 1, int(n_shingles - ({percent} * n_shingles + 99) div 100 + 1)), (x, at) -> struct(
            x.shingle, x.held, at <= n_shingles - ({2 * percent} * n_shingles + {99 + percent}) div {100 + percent} as leading)),
        x -> x.held > 1)""").alias("s"))
    return rare.select("id", "part", "n_shingles", F.expr(f"slice(s, 1, {HEAD}).shingle").alias("head"),
                       F.expr(f"filter(slice(s, 1, {HEAD}), x -> x.leading).shingle").alias("leaders"),
                       F.explode("s").alias("s")).select(
        "id", "part", "n_shingles", "head", "leaders", "s.shingle", "s.leading")


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 5,
                          percent: int = 80, crowd: int = CROWD) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are separated by white space and compared with A-Z in lower case. A
    text of fewer than ``shingle`` words is one shingle. Documents whose sets'
    intersection is at least ``percent`` of their union are linked;
    ``component_id`` is the smallest key that links lead to, and ``kept``
    marks the document that bears it. A null or empty text is linked with
    nothing. Keys are integers; documents without a key are in no group and
    have a null ``component_id`` and ``kept``. Repeated rows stay as they are.
    Buckets with more than ``crowd`` members outside their largest component
    are searched by rare shingles; the result does not depend on it.
    """
    content = F.coalesce(docs[text].cast("string"), F.lit(""))
    source = docs.select(docs[key].cast("long").alias("id"), F.xxhash64(content).alias("content_key"),
                         content.alias("content"))
    signed = written(source.mapInArrow(_signed(shingle), "id long, content_key long, n_shingles long, "
                                       "set_key binary, bands array<long>, signature array<long>"), "signed")

    smallest = F.min_by(F.struct("content_key", "n_shingles", "bands", "signature"), "id")
    classes = signed.where("set_key is not null and id is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), smallest.alias("first")).select("set_key", "id", "first.*")
    classes = written(classes, "classes")

    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")
    buckets = written(banded.join(shared, "band"), "buckets")
    weight = buckets.groupBy("id").agg(F.sum("met").alias("weight"))
    members = buckets.select("id", "band").join(weight, "id")
    hubs = members.groupBy("band").agg(F.max(F.struct("weight", (-F.col("id")).alias("place"))).alias("top")).select(
        "band", (-F.col("top")["place"]).alias("dst"))
    stars = members.join(hubs, "band").where("id != dst").select(F.col("id").alias("src"), "dst").distinct()

    signatures = classes.select("id", "n_shingles", *_words("signature", HASHES, PLANES))

    def plausible(a: str, b: str, hashes: int, planes: int) -> Column:
        low, high = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
        words = range(hashes * planes // 64)
        likeness = estimate([F.col(f"{a}.w{i}") for i in words], [F.col(f"{b}.w{i}") for i in words], planes)
        return (100 * low >= percent * high) & (likeness >= _least_estimate(percent / 100, hashes, planes))

    pairs = (stars.join(signatures.alias("a"), F.col("src") == F.col("a.id"))
             .join(signatures.alias("b"), F.col("dst") == F.col("b.id"))
             .where(plausible("a", "b", HASHES, PLANES)).select("src", "dst"))
    pairs = written(pairs, "stars")

    met = buckets.select("id").distinct().join(classes.select("id", "content_key"), "id")
    texts = source.join(met, ["id", "content_key"], "left_semi")
    sets = written(texts.mapInArrow(_full_sets(shingle), "id long, shingles array<long>, signature array<long>")
                   .dropDuplicates(["id"]), "sets")
    links = written(_confirmed(pairs, sets, percent), "links")

    def components(edges: DataFrame) -> DataFrame:
        linked = edges.select(F.col("src").alias("vertex")).union(edges.select("dst")).distinct()
        return connected_components(linked, edges).select(F.col("vertex").alias("id"), F.col("component").alias("part"))

    first = components(links)
    parts = buckets.select("id", "band").join(first, "id", "left").withColumn(
        "part", F.coalesce("part", "id"))
    torn = written(_torn(parts, "band"), "torn")
    signatures = sets.select("id", F.size("shingles").alias("n_shingles"), *_words("signature", WIDE, 1))
    first_met = F.array_intersect("a.bands", "b.bands")[0] == F.col("a.band")
    few = torn.where(F.col("outside") <= crowd).join(signatures, "id").join(classes.select("id", "bands"), "id")
    across = _across(few, "band", F.lit(True), plausible("a", "b", WIDE, 1) & first_met)
    crowded = torn.where(F.col("outside") > crowd).select("id", "part").distinct()
    if not crowded.isEmpty():
        rare = _rarest(crowded.join(sets.select("id", "shingles", F.size("shingles").alias("n_shingles")), "id"), percent)
        met = _torn(written(rare, "rare"), "shingle").join(signatures.drop("n_shingles"), "id")
        earliest = F.coalesce(F.get(F.array_intersect("a.leaders", "b.head"), F.lit(0)), "a.shingle") == F.col("a.shingle")
        across = across.union(_across(met, "shingle", F.col("leading"), plausible("a", "b", WIDE, 1) & earliest)).distinct()
    across = (across.join(pairs, ["src", "dst"], "left_anti")
              .join(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")), ["src", "dst"], "left_anti"))
    more = written(_confirmed(across, sets, percent), "more-links")
    between = (more.join(first.select(F.col("id").alias("src"), F.col("part").alias("a")), "src", "left")
               .join(first.select(F.col("id").alias("dst"), F.col("part").alias("b")), "dst", "left")
               .select(F.coalesce("a", "src").alias("src"), F.coalesce("b", "dst").alias("dst")))
    merged = components(between).select(F.col("id").alias("part"), F.col("part").alias("whole"))

    of_class = (classes.select("set_key", "id").join(first, "id", "left")
                .select("set_key", F.coalesce("part", "id").alias("part")).join(merged, "part", "left")
                .select("set_key", F.coalesce("whole", "part").alias("component_id")))
    grouped = signed.select("id", "n_shingles", "set_key").join(of_class, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return grouped.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                          (F.col("id") == component).alias("kept"))


def without_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the rows for which another of their group stays.

    Every row counts by itself, so keys may be repeated, reused for other texts
    or null. Of each group the row with the smallest key stays; null keys come
    last, and the hash of the text decides between equal keys.
    """
    rows = written(packed(docs, place=F.monotonically_increasing_id(), content_key=F.xxhash64(docs[text])), "rows")
    groups = written(near_duplicate_groups(rows.select("place", F.col(ROW)[text].alias("content")), "content", "place",
                                           **options).select("place", "component_id"), "groups")
    bears = F.col(ROW)[key]
    ranked = groups.join(rows.select("place", F.struct(
        bears.isNull().alias("unkeyed"), bears.alias("key"), "content_key", "place").alias("rank")), "place")
    stay = ranked.groupBy("component_id").agg(F.min("rank").alias("first")).select("first.place")
    gone = groups.join(stay, "place", "left_anti").select("place")
    return unpacked(rows.join(gone, "place", "left_anti"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates on four-word shingles."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs, shingle=4)
