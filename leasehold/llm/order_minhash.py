"""Order MinHash: fingerprints of texts that react to edits and to reordering.

A text is the sequence of its words. Its runs of ``RUN`` words are numbered by
occurrence, so that the second occurrence of a run differs from the first. The
hashes of the runs fall into ``BINS`` equal ranges; in each range that holds
any, the smallest and the next larger one are selected, put back into text
order, and hashed as a pair. Where a range holds a single run, the next one
comes from a later range, or from the first after the last, so that the codes
of short texts see the order too. A pair survives in another text only if both runs do and still stand in
the same order, which makes the share of equal pairs follow the edit distance
and not just the common vocabulary. Everything is built from Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leasehold.llm.rows import bound

RUN = 3
BINS = 64
PLACE_BITS = 24
CODE = 6


def _place(x: Column) -> Column:
    return x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _numbered(runs: Column) -> Column:
    """Sorted runs with each repeat of a run hashed anew by its occurrence number."""
    def by_run(x: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(0), F.size(x) - 1), lambda i: (i == 0) | (
            F.shiftright(x[i], PLACE_BITS) != F.shiftright(F.get(x, i - 1), PLACE_BITS)))

        def repeat(i: Column, first: Column) -> Column:
            fresh = F.xxhash64(F.shiftright(x[i], PLACE_BITS), i - first)
            return F.when(i == first, x[i]).otherwise(
                F.shiftleft(F.shiftright(fresh, PLACE_BITS), PLACE_BITS).bitwiseOR(_place(x[i])))

        def spread(f: Column) -> Column:
            return F.sort_array(F.flatten(F.transform(f, lambda first, j: F.transform(
                F.sequence(first, F.coalesce(F.get(f, j + 1), F.size(x)) - 1), lambda i: repeat(i, first)))))

        return bound(firsts, lambda f: F.when(F.size(f) == F.size(x), x).otherwise(spread(f)))

    return bound(runs, by_run)


def _pairs(runs: Column) -> Column:
    """One code for each filled range: its number and 16 bits of its pair's hash."""
    width = 64 - BINS.bit_length() + 1

    def code(x: Column, i: Column) -> Column:
        after = F.coalesce(F.get(x, i + 1), x[0])
        a, b = F.shiftright(x[i], PLACE_BITS), F.shiftright(after, PLACE_BITS)
        pair = F.when(_place(x[i]) < _place(after), F.xxhash64(a, b)).otherwise(F.xxhash64(b, a))
        return F.shiftleft(F.shiftright(x[i], width) + BINS // 2, 16).bitwiseOR(
            pair.bitwiseAND(F.lit(0xFFFF))).cast("int")

    def firsts(x: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(x) - 1), lambda i: (i == 0) | (
            F.shiftright(x[i], width) != F.shiftright(F.get(x, i - 1), width)))

    return bound(runs, lambda x: F.transform(firsts(x), lambda i: code(x, i)))


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text: an array of codes, at most one per range.

    Words are separated by white space; a text of fewer than ``RUN`` words is
    one run, which is paired with itself. A null text counts as empty, and an empty text has no codes.
    Place numbers wrap after 16 million runs, which only affects the order
    inside pairs of longer texts.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        last = F.greatest(F.size(h) - RUN, F.lit(0))
        return F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftleft(F.shiftright(
            F.xxhash64(*[F.get(h, i + j) for j in range(RUN)]), PLACE_BITS), PLACE_BITS).bitwiseOR(
                _place(i.cast("long")))))

    return bound(hashes, lambda h: F.when(F.size(h) == 0, F.array().cast("array<int>")).otherwise(
        _pairs(_numbered(runs(h)))))


def as_text(codes: Column) -> Column:
    """A fingerprint as hexadecimal digits, ``CODE`` for each code."""
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.lower(F.hex(c)), CODE, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share (0 to 1) of two texts that is common and in the same order.

    Two empty texts are alike, and an empty text is unlike any other. The
    share of equal pairs estimates the square of the runs' Jaccard similarity
    J; twice the common part over both sizes is 2J / (1 + J).
    """
    ranges = F.size(F.array_union(F.transform(a, lambda c: F.shiftright(c, 16)),
                                  F.transform(b, lambda c: F.shiftright(c, 16))))
    same = F.sqrt(F.size(F.array_intersect(a, b)) / ranges)
    return F.when(ranges == 0, 1.0).otherwise(2 * same / (1 + same))
