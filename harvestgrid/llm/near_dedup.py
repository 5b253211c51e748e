"""Near-duplicate documents by circulant MinHash and exact verification.

1. Each distinct shingle set gets a MinHash signature from two permutations:
   one scatters the shingles over a ring, the other, read from every starting
   point around the ring, yields one signature coordinate per shift. Groups of
   coordinates are the bands.
2. Sets that share a band are compared with one centre of it, so a band with
   many members gives as many pairs, not their square.
3. Members unlike their centre may still be like each other. They are compared
   within the band by short parity sketches, whose difference never exceeds
   that of the sets, so no similar pair is ruled out. Of what is left, the
   closest pairs that tie the members together are verified. Where one proves
   unlike, the next closest take its place, until no possible pair is left.
4. Every link rests on the full shingle sets. Linked sets form components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestgrid.llm.components import connected_components
from harvestgrid.llm.shingles import mix, shingle_sets
from harvestgrid.llm.stages import run_folder, stage
from harvestgrid.session import ship_package

RING_BITS = 20
BAND_ROWS = 8
#: Chance that a pair just at the threshold shares no band.
MISS = 1e-6
#: Cells of the sketch of a small set.
SKETCH_BITS = 2048
#: Members of a band that are compared in one piece.
BLOCK = 1024
PROFILE = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


class Signer:
    """Signatures from a scattering permutation and one circularly shifted."""

    def __init__(self, bands: int):
        size = 1 << RING_BITS
        order = np.random.default_rng(3).permutation(size).astype(np.uint32)
        ring = np.concatenate((order, order[:bands * BAND_ROWS]))
        self.shifts = np.lib.stride_tricks.sliding_window_view(ring, bands * BAND_ROWS)
        self.bands = bands
        self.weights = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit key for each band of a non-empty set."""
        places = (shingles * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - RING_BITS)
        least = None
        for i in range(0, len(places), 256):
            part = self.shifts[places[i:i + 256]].min(axis=0)
            least = part if least is None else np.minimum(least, part)
        rows = least.reshape(self.bands, BAND_ROWS).astype(np.uint64)
        return mix((rows * self.weights).sum(axis=1) + np.arange(self.bands, dtype=np.uint64)).view(np.int64)


def sketch(shingles: np.ndarray) -> bytes:
    """Parity of the number of shingles in each cell.

    There are as many cells as shingles at least: in a fuller sketch half of
    all bits differ between any two sets, however much they share.
    """
    bits = max(SKETCH_BITS, 1 << (len(shingles) - 1).bit_length())
    cells = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=bits) & 1).tobytes()


class Differences:
    """In how many bits the sketches of a list differ. They are in order of
    their lengths, and a longer one is folded to the length of the other."""

    def __init__(self, sketches: list[bytes]):
        self.lengths = np.array([len(s) for s in sketches])
        self.levels = []  # first and last place of a length, and all sketches from the first on, folded to it
        longer = None
        for length in np.unique(self.lengths)[::-1]:
            first, end = np.searchsorted(self.lengths, [length, length + 1])
            rows = np.frombuffer(b"".join(sketches[first:end]), np.uint64).reshape(end - first, -1)
            if longer is not None:
                while longer.shape[1] > rows.shape[1]:
                    half = longer.shape[1] // 2
                    longer = longer[:, :half] ^ longer[:, half:]
                rows = np.concatenate((rows, longer))
            self.levels.append((length, first, end, rows))
            longer = rows

    def of(self, i: int) -> np.ndarray:
        out = np.empty(len(self.lengths), np.int64)
        for length, first, end, rows in self.levels:
            if length <= self.lengths[i]:
                others = rows if length == self.lengths[i] else rows[:end - first]
                out[first:first + len(others)] = np.bitwise_count(others ^ rows[i - first]).sum(axis=1)
        return out


def profiles(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    bands = band_count(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(bands)
        for batch in batches:
            counts, set_keys, keys, sketches = [], [], [], []
            for s in shingle_sets(batch.column(1)):
                counts.append(len(s))
                both = np.array([s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s)) if len(s) else 0], np.uint64)
                set_keys.append(both.tobytes() if len(s) else None)
                keys.append(signer.keys(s) if len(s) else None)
                sketches.append(sketch(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts, pa.int64()), pa.array(set_keys, pa.binary()),
                pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(run, PROFILE)


def full_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(
        run, "doc_id long, shingles array<long>")


def measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the sizes of their sets' intersection and union."""
    left = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    right = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "b").join(right, "a")
            .select("a", "b", both.alias("shared"), (F.size("sa") + F.size("sb") - both).alias("either")))


def closest_ties(members: list, percent: int, verified: list = (), forests: int = 1) -> list[tuple[int, int]]:
    """Pairs that tie together all members whose sketches allow a link.

    Each of the ``forests`` is a spanning forest of least differences, grown
    member by member, without the pairs of those before it. Members that
    resemble the centre, or that ``verified`` pairs (a, b, linked) link, are
    tied already. Pairs that proved unlike are left out.
    """
    members = sorted(members, key=lambda m: len(m["sketch"]))
    ids = np.array([m["id"] for m in members])
    sizes = np.array([m["n"] for m in members], np.int64)
    part = np.array([-1 if m["tied"] else i for i, m in enumerate(members)])
    place = {m["id"]: i for i, m in enumerate(members)}
    settled: list[list[int]] = [[] for _ in members]
    for pair in verified:
        i, j = place[pair["a"]], place[pair["b"]]
        if pair["linked"]:
            part[part == part[j]] = part[i]
        settled[i].append(j)
        settled[j].append(i)
    differences = Differences([m["sketch"] for m in members])
    t = percent / 100
    out = []
    for _ in range(forests):
        best = np.full(len(ids), np.inf)
        parent = np.full(len(ids), -1)
        left = np.ones(len(ids), bool)
        found = []
        for _ in range(len(ids)):
            i = int(np.argmin(np.where(left, best, np.inf)))
            if not left[i] or best[i] == np.inf:
                i = int(np.argmax(left))
            elif parent[i] >= 0:
                found.append((int(parent[i]), i))
            left[i] = False
            fellows = left & (part == part[i])
            best[fellows], parent[fellows] = -1, -1  # they come next, without a pair
            apart = differences.of(i)
            both = sizes + sizes[i]
            near = (apart <= (1 - t) / (1 + t) * both + 1e-9) & (np.minimum(sizes, sizes[i]) >= t * np.maximum(sizes, sizes[i]) - 1e-9)
            gain = np.where(near & left & ~fellows, apart / both, np.inf)
            gain[settled[i]] = np.inf
            nearer = gain < best
            best[nearer], parent[nearer] = gain[nearer], i
        if not found:
            break
        for i, j in found:
            settled[i].append(j)
            settled[j].append(i)
            out.append((int(ids[i]), int(ids[j])))
    return out


GROUP = ["band", "lo", "hi"]


def ties_within(groups: DataFrame, percent: int, forests: int) -> DataFrame:
    """Pairs (a, b) to verify in each group of ``members``, given its ``verified`` ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, lo, hi, members, verified in zip(*batch.columns):
                pairs = closest_ties(members.as_py(), percent, verified.as_py() or (), forests)
                if pairs:
                    n = len(pairs)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([band.as_py()] * n, pa.int64()), pa.array([lo.as_py()] * n, pa.int32()),
                         pa.array([hi.as_py()] * n, pa.int32()), pa.array([min(p) for p in pairs], pa.int64()),
                         pa.array([max(p) for p in pairs], pa.int64())], names=[*GROUP, "a", "b"])

    return groups.select(*GROUP, "members", "verified").mapInArrow(run, "band long, lo int, hi int, a long, b long")


def grouped_members(placed: DataFrame, open_bands: DataFrame, sketches: DataFrame) -> DataFrame:
    """The members of each open band that may have a link besides their centre.
    A large band is cut into blocks, and each pair of blocks is one group."""
    members = placed.join(open_bands, "band").where(~F.col("tied") | (F.col("away") >= F.col("limit")))
    members = members.join(sketches.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "sketch"), "id")
    blocks = F.ceil((F.col("n") + F.col("n_tied")) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    members = members.select("band", "id", "size", "tied", "sketch", own.alias("own"),
                             F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    return members.groupBy("band", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi")).agg(
        F.collect_list(F.struct("id", F.col("size").alias("n"), "tied", "sketch")).alias("members"))


def unlike_centre(bands: DataFrame, pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int,
                  folder: str) -> DataFrame:
    """Verified pairs among members of a band that its centre doesn't tie.

    Jaccard distance is a metric. A tied member can only be like an untied one
    if their distances from the centre differ by no more than the threshold
    allows, so all others leave the band here. Groups in which a pair proved
    unlike are searched again, each time for eight times the forests, until
    links join all members that their sketches allow to be alike.
    """
    reach = 1 - percent / 100
    away = 1 - F.col("shared") / F.col("either")
    placed = stage(bands.join(pairs, ["a", "b"]).select(
        "band", F.col("b").alias("id"), away.alias("away"), (away <= reach + 1e-9).alias("tied")), f"{folder}/placed")
    untied = placed.where("not tied").groupBy("band").agg(F.min("away").alias("nearest"), F.count(F.lit(1)).alias("n"))
    untied = untied.withColumn("limit", F.col("nearest") - reach - 1e-9)
    some = placed.where("tied").join(untied, "band").where(F.col("away") >= F.col("limit")).groupBy("band").agg(
        F.count(F.lit(1)).alias("n_tied"))
    open_bands = stage(untied.join(some, "band", "left").withColumn("n_tied", F.coalesce("n_tied", F.lit(0)))
                       .where("n + n_tied > 1"), f"{folder}/open")

    groups = grouped_members(placed, open_bands, sketches).withColumn(
        "verified", F.lit(None).cast("array<struct<a:bigint,b:bigint,linked:boolean>>"))
    found = answers = None
    forests = 1
    while True:
        ties = stage(ties_within(groups, percent, forests), f"{folder}/ties-{forests}")
        if found is not None and ties.isEmpty():
            return found
        asked = ties.select("a", "b").distinct()
        needed = asked.select(F.col("a").alias("doc_id")).union(asked.select("b")).distinct()
        sized = stage(measured(asked, sets.join(needed, "doc_id", "left_semi")), f"{folder}/more-{forests}")
        found = sized if found is None else found.union(sized)
        latest = stage(ties.join(sized, ["a", "b"]).select(
            *GROUP, "a", "b", (F.col("shared") * 100 >= F.col("either") * percent).alias("linked")), f"{folder}/answers-{forests}")
        answers = latest if answers is None else answers.union(latest)
        again = latest.where("not linked").select(GROUP).distinct()
        if again.isEmpty():
            return found
        verified = answers.join(again, GROUP, "left_semi").groupBy(GROUP).agg(
            F.collect_list(F.struct("a", "b", "linked")).alias("verified"))
        still = open_bands.join(again.select("band").distinct(), "band", "left_semi")
        groups = grouped_members(placed, still, sketches).join(verified, GROUP)
        forests *= 8


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_shingles`` (distinct five-word
    shingles), ``component_id`` (least id reachable through links) and ``kept``
    (it is that id).

    Documents are linked when 100 * |intersection| >= ``percent`` * |union| of
    their shingle sets. Words are separated by white space, A-Z count as a-z. A
    text with fewer than five words is one shingle; one without words, or
    null, has none and is linked with nothing. Rows with the same id count as
    one document each and share its component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "near-dedup")
    found = stage(profiles(docs, id_col, text_col, percent), f"{folder}/profiles")

    classes = stage(found.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id")),
                    f"{folder}/classes")
    first = found.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    keyed = first.select("doc_id", F.explode("bands").alias("band"))
    centres = keyed.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    bands = stage(keyed.join(centres.select("band", "a"), "band").where("doc_id <> a")
                  .select("band", "a", F.col("doc_id").alias("b")), f"{folder}/bands")
    pairs = stage(bands.select("a", "b").distinct(), f"{folder}/pairs")
    members = pairs.select(F.col("a").alias(id_col)).union(pairs.select("b")).distinct()
    # The members grow with the corpus, so they are never broadcast, however few they seem.
    sets = stage(full_sets(docs.select(id_col, text_col).join(members.hint("merge"), id_col, "left_semi"), id_col, text_col)
                 .dropDuplicates(["doc_id"]), f"{folder}/sets")
    sized = stage(measured(pairs, sets), f"{folder}/measured")
    more = unlike_centre(bands, sized, found, sets, percent, folder)

    links = sized.union(more).where(F.col("shared") * 100 >= F.col("either") * percent).select("a", "b")
    groups = connected_components(links, f"{folder}/components")
    placed = stage(classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")), f"{folder}/placed-classes")
    alone = found.where("set_key is null").withColumn("component_id", F.col("doc_id"))
    grouped = found.where("set_key is not null").join(placed, "set_key")
    columns = ["doc_id", "n_shingles", "component_id"]
    return grouped.select(columns).union(alone.select(columns)).select(
        F.col("doc_id").alias(id_col), "n_shingles", "component_id",
        (F.col("doc_id") == F.col("component_id")).alias("kept"))


def distinct_documents(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when each group of near duplicates keeps
    the document with the least id, with their own columns."""
    gone = near_duplicates(docs, percent, id_col, text_col).where("not kept").select(id_col).distinct()
    return docs.join(gone.hint("merge"), id_col, "left_anti").select(docs.columns)
