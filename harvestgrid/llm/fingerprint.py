"""Compact similarity fingerprints of texts, in SQL functions only.

One-permutation MinHash: each five-word shingle is hashed once, the hash's
high bits name one of 256 bins and every bin keeps its least hash. Empty bins
borrow from another bin, probed in an order of their own, until one is filled
(optimal densification). The low four bits of each bin are kept, as one hex
digit, and the chance that two different hashes share them is taken out of
the estimated similarity.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
LOW_BITS = 4
SPACES = " \t\n\x0b\x0c\r"
#: Distances at which an empty bin looks for a filled one: every other bin, in mixed order.
PROBES = random.Random(5).sample(range(1, BINS), BINS - 1)


def with_fingerprint(docs: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """``docs`` with ``out_col``: 256 hex digits, equal for equal texts.

    Letters count without case and white space only separates words. A text
    with fewer than five words is one shingle; one without words, or null, has
    the fingerprint of the empty word.
    """
    # Each step is a column of its own: the functions below read it for every
    # element and would otherwise compute it anew each time.
    words, hashes, least, bins = (f"_{out_col}_{x}" for x in ("words", "hashes", "least", "bins"))
    rest = 64 - BIN_BITS
    low = (1 << rest) - 1
    text = F.lower(F.btrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(SPACES)))
    empty_bins = F.array(*[F.lit((b << rest) | low) for b in range(-BINS // 2, BINS // 2)])

    docs = docs.withColumn(words, F.split(text, r"[\x20\x09-\x0D]+"))
    shingles = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(SHINGLE)]))
    # A marker at the end of every bin's range keeps bins without a shingle in place.
    docs = docs.withColumn(hashes, F.sort_array(F.concat(shingles, empty_bins))).drop(words)
    bin_of = lambda h: F.shiftright(h, rest)
    docs = docs.withColumn(least, F.filter(hashes, lambda h, i: (i == 0) | (
        bin_of(h) != bin_of(F.get(F.col(hashes), i - 1))))).drop(hashes)
    digit = lambda h: F.when(h.bitwiseAND(low) != low, F.hex(h.bitwiseAND((1 << LOW_BITS) - 1)))
    docs = docs.withColumn(bins, F.transform(least, digit)).drop(least)
    filled = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.coalesce(
        F.get(F.col(bins), b), *[F.get(F.col(bins), b.bitwiseXOR(p)) for p in PROBES]))
    return docs.withColumn(out_col, F.lower(F.array_join(filled, ""))).drop(bins)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of two fingerprints' shingle sets."""
    word = lambda x, i: F.conv(F.substr(x, i * 16 + 1, F.lit(16)), 16, -10).cast("long")

    def differing(i: Column) -> Column:
        x = word(a, i).bitwiseXOR(word(b, i))
        x = x.bitwiseOR(F.shiftright(x, 1))
        x = x.bitwiseOR(F.shiftright(x, 2))
        return F.bit_count(x.bitwiseAND(0x1111111111111111))

    apart = F.aggregate(F.sequence(F.lit(0), F.lit(BINS // 16 - 1)), F.lit(0),
                        lambda n, i: n + differing(i))
    by_chance = 1.0 / (1 << LOW_BITS)
    share = 1.0 - apart / F.lit(float(BINS))
    return F.greatest(F.lit(0.0), (share - by_chance) / (1.0 - by_chance))
