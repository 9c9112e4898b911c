"""Near-duplicate documents with SetSketch registers.

A document is the set of its distinct five-word shingles. Two documents are
linked when their sets have a Jaccard similarity of 0.75 or more, and linked
documents form a component, named by its smallest identifier.

1. Each text becomes a sketch: 128 registers of exponentially spaced, truncated
   minima. Sketches of parts merge by maximum, and two registers agree with a
   probability close to the similarity.
2. Documents with equal sets form one class; only its smallest identifier goes on.
3. Four registers at a time give 32 band values; classes that share one are
   candidates. A linked pair is missed with a probability below one in 100,000.
4. Groups of candidates are never paired off as a whole. Each member is first
   compared with its group's pivot: the pair's similarity is estimated by
   likelihood from both sketches, then confirmed on the full sets. A group is done
   when its other members are in one component, as groups of copies mostly are.
5. Members of other groups are put on shelves of bounded size with their
   neighbours. Full sets are compared on shelves that share a band value: the
   smaller shelf of a pair goes to the larger one, which takes many of them at
   once. Only links that join components are returned.

Odd input: null and empty texts, and texts without words, have an empty set and
are linked with nothing. Rows with a null identifier are returned, unlinked.
Rows that repeat an identifier share one verdict. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from basketry.llm.components import connected_components
from basketry.llm.staging import Workspace
from basketry.llm.text_hashing import bounded_slices, counters, hash_words, mix, shingles, word_table

SIMILARITY_PERCENT = 75
SLICE_BYTES = 1 << 19
REGISTERS = 128
BAND = 4
BASE = 1.001
RATE = 20.0
LARGEST = (1 << 16) - 1
ESTIMATE_AT_LEAST = 0.55
SHELF_SHINGLES = 1 << 17
FILTER_BITS = 1 << 26
SETTLED_DOCUMENTS = 100
_IN_WORD = word_table()


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of each text, after lower-casing A-Z."""
    words = hash_words([t.lower() for t in texts], _IN_WORD)
    return [np.unique(shingles(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """(sets, registers): for each register 1 - log_b of the smallest of its elements' exponentials, truncated.

    An element's exponentials are drawn as one rising sequence whose points fall
    on random registers. A set is done when none of its elements' next points
    can lower a register, which for large sets is after about one point each.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate([*sets, np.empty(0, np.uint64)])
    minima = np.full((len(sets), REGISTERS), np.inf)
    time, drawn, block = np.zeros(len(element)), 1, 1
    while len(element):
        points = mix(element[:, None] + counters(block, drawn))
        gaps = -np.log(((points >> np.uint64(11)) + np.uint64(1)).astype(float) * 2.0 ** -53) / (RATE * REGISTERS)
        times = time[:, None] + np.cumsum(gaps, axis=1)
        register = (points & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(minima.reshape(-1), (owner[:, None] * REGISTERS + register).ravel(), times.ravel())
        going = times[:, -1] < minima.max(axis=1)[owner]
        element, owner, time = element[going], owner[going], times[going, -1]
        drawn, block = drawn + block, min(2 * block, 64)
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of each pair, given sketches and set sizes.

    The likelihood is that of the numbers of registers in which the first
    sketch is above, below or level with the second.
    """
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u, v = (size_a / (size_a + size_b))[:, None], (size_b / (size_a + size_b))[:, None]
    similarity = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(x, 1e-12) * (BASE - 1) / BASE) / np.log(BASE)

    first, second = chance(u - v * similarity), chance(v - u * similarity)
    level = np.maximum(1 - first - second, 1e-12)
    fit = above * np.log(first) + below * np.log(second) + (REGISTERS - above - below) * np.log(level)
    return np.take_along_axis(similarity, fit.argmax(axis=1)[:, None], 1)[:, 0]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [x or b"" for x in batch.column("text").cast(pa.binary()).to_pylist()]


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, max_bytes=SLICE_BYTES):
        sets = shingle_sets(_texts(batch))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
             pa.array([row.tobytes() for row in sketches(sets)], pa.binary())],
            ["doc_id", "n_shingles", "set_digest", "sketch"])


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and band; the key hashes the band's number and registers."""
    weights = counters(REGISTERS) | np.uint64(1)
    for batch in batches:
        registers = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        sums = ((registers.astype(np.uint64) + np.uint64(1)) * weights).reshape(len(registers), -1, BAND).sum(axis=2)
        keys = mix(mix(sums) + counters(REGISTERS // BAND))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)),
             pa.array(np.repeat(batch.column("doc_id").to_numpy(), REGISTERS // BAND))], ["band", "doc_id"])


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, max_bytes=SLICE_BYTES):
        sets = shingle_sets(_texts(batch))
        ends = np.cumsum([0, *map(len, sets)])
        values = pa.array(np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
            ["doc_id", "shingles"])


@F.pandas_udf(DoubleType())
def _estimate(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    rows = [np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (a, b)]
    parts = [estimate_similarity(*(x[k:k + 2000] for x in (*rows, size_a.to_numpy(), size_b.to_numpy())))
             for k in range(0, len(a), 2000)]
    return pd.Series(np.concatenate([*parts, np.empty(0)]))


def _likely_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """All ``rows`` whose identifier is in ``ids``, and few others.

    A bitmap of hashed identifiers, of fixed size, drops rows where they are read, so
    that their texts are not shuffled. An exact join here would be planned before it.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bucket, position = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bitmaps = ids.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(position).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bitmaps), bucket == F.col("bucket"))
            .where(F.getbit(byte, (position % 8).cast("int")) == 1).select(*rows.columns))


def _with_pivots(bands: DataFrame) -> DataFrame:
    """Members of groups of two or more; a group's pivot is its smallest member."""
    groups = bands.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
    return bands.join(groups.where("pivot < last").drop("last"), "band")


def _confirmed(pairs: DataFrame, profiles: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(c).alias(name if c == "doc_id" else f"{c}_{name}") for c in df.columns])

    likely = (pairs.join(side(profiles, "a"), "a").join(side(profiles, "b"), "b")
              .where(f"100 * least(n_shingles_a, n_shingles_b) >= {SIMILARITY_PERCENT}"
                     " * greatest(n_shingles_a, n_shingles_b)")
              .where(_estimate("sketch_a", "sketch_b", "n_shingles_a", "n_shingles_b") >= ESTIMATE_AT_LEAST)
              .select("a", "b"))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - F.col("shared")
    return (likely.join(side(sets, "a"), "a").join(side(sets, "b"), "b")
            .withColumn("shared", shared).where(100 * F.col("shared") >= SIMILARITY_PERCENT * union)
            .select("a", "b"))


def _open_groups(members: DataFrame) -> DataFrame:
    """Members of groups that still hold more than one component."""
    still = (members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band"))
    return members.join(still, "band", "left_semi")


def _shelves(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(doc_id, component, settled, shelf, volume)``: neighbours share shelves of about ``SHELF_SHINGLES`` shingles.

    ``volume`` is the mean number of shingles on shelves of that neighbourhood. A document's neighbourhood is the largest of its groups. Large components have
    shelves of their own, marked ``settled``, as their members need no comparison.
    """
    crowds = members.groupBy("band").agg(F.count("*").alias("crowd"))
    homes = (members.join(crowds, "band").groupBy("doc_id", "component")
             .agg(F.max(F.struct("crowd", "band")).getField("band").alias("home")).join(sizes, "doc_id"))
    large = (homes.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") >= SETTLED_DOCUMENTS)
             .select("component", F.col("component").alias("settled")))
    placed = homes.join(large, "component", "left").withColumn("place", F.xxhash64("home", "settled"))
    slots = (placed.groupBy("place").agg(F.sum("n_shingles").alias("total"))
             .withColumn("slots", F.ceil(F.col("total") / SHELF_SHINGLES)))
    return placed.join(slots, "place").select(
        "doc_id", "component", "settled",
        F.xxhash64("place", F.pmod(F.xxhash64("doc_id"), F.col("slots"))).alias("shelf"),
        F.ceil(F.col("total") / F.col("slots")).alias("volume"))


def _shelf_pairs(members: DataFrame, shelves: DataFrame) -> DataFrame:
    """``(host, guest, volume)``: shelves with members of one group, less pairs within one settled component.

    The host is the larger shelf; ``volume`` is the guest's.
    """
    held = (members.select("band", "doc_id").join(shelves, "doc_id").groupBy("band", "shelf", "settled", "volume")
            .agg(F.count("*").alias("n")))
    x, y = (F.struct(F.col(f"{side}.volume").alias("volume"), F.col(f"{side}.shelf").alias("shelf")) for side in "xy")
    return (held.alias("x").join(held.alias("y"), "band")
            .where("x.shelf < y.shelf OR (x.shelf = y.shelf AND x.n > 1)")
            .where("x.settled IS NULL OR y.settled IS NULL OR x.settled != y.settled")
            .select(F.greatest(x, y).alias("larger"), F.least(x, y).alias("smaller"))
            .select(F.col("larger.shelf").alias("host"), F.col("smaller.shelf").alias("guest"), "smaller.volume").distinct())


def _visits(pairs: DataFrame) -> DataFrame:
    """``(host, load, side, shelf)``: the shelves that each task reads, the host as side 0 and its guests as side 1.

    Guests come in loads of about ``SHELF_SHINGLES`` shingles. So a guest is sent once
    for each host, and a host once for each load, not once for each pair.
    """
    loads = pairs.groupBy("host").agg(F.ceil(F.sum("volume") / SHELF_SHINGLES).alias("loads"))
    guests = pairs.join(loads, "host").select(
        "host", F.pmod(F.xxhash64("guest"), F.col("loads")).alias("load"), F.lit(1).alias("side"), F.col("guest").alias("shelf"))
    return guests.union(guests.select("host", "load", F.lit(0), "host").distinct())


def joining_links(low: int, high: int, table: pa.Table) -> list[tuple[int, int]]:
    """Links between documents of two shelves, or within one, that join different components."""
    table = table.combine_chunks()
    sizes = pc.list_value_length(table["shingles"]).to_numpy()
    distinct, codes = np.unique(pc.list_flatten(table["shingles"]).to_numpy(), return_inverse=True)
    begins = np.concatenate(([0], np.cumsum(sizes)))
    ids, label, shelf = (table[c].to_numpy().copy() for c in ("doc_id", "component", "shelf"))
    links = []
    others = np.flatnonzero(shelf == high)
    theirs = np.concatenate([codes[begins[k]:begins[k + 1]] for k in others])
    starts = np.concatenate(([0], np.cumsum(sizes[others])[:-1]))
    for k in np.flatnonzero(shelf == low):
        if (label[others] == label[k]).all():
            continue
        mine = np.zeros(len(distinct), bool)
        mine[codes[begins[k]:begins[k + 1]]] = True
        shared = np.add.reduceat(mine[theirs], starts, dtype=np.int64)
        similar = others[100 * shared >= SIMILARITY_PERCENT * (sizes[k] + sizes[others] - shared)]
        found, first = np.unique(label[similar], return_index=True)
        links += [(int(ids[k]), int(ids[similar[j]])) for c, j in zip(found, first, strict=True) if c != label[k]]
        label[np.isin(label, found)] = label[k]
    return links


def _shelf_links(table: pa.Table) -> pa.Table:
    links = joining_links(0, 1, table.drop_columns("shelf").rename_columns({"side": "shelf"}))
    return pa.table({name: pa.array([x[k] for x in links], pa.int64()) for k, name in enumerate("ab")})


def _links_across_shelves(members: DataFrame, profiles: DataFrame, sets: DataFrame, work: Workspace) -> DataFrame:
    """Links that join components of groups which their pivots left apart."""
    shelves = work.store(_shelves(members, profiles.select("doc_id", "n_shingles")))
    visits = work.store(_visits(work.store(_shelf_pairs(members, shelves))))
    return (visits.join(shelves.select("doc_id", "component", "shelf").join(sets, "doc_id"), "shelf")
            .groupBy("host", "load").applyInArrow(_shelf_links, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: a verdict for every row of ``docs``.

    ``component_id`` is the smallest identifier reachable over links, the
    document's own included; the document with that identifier is kept.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = work.store(texts.mapInArrow(
        _sketch_rows, "doc_id long, n_shingles long, set_digest binary, sketch binary"))
    filled = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = work.store(filled.groupBy("set_digest").agg(F.min("doc_id").alias("class_id")))
    leaders = (filled.drop("set_digest").join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
               .dropDuplicates(["doc_id"]))
    bands = leaders.select("doc_id", "sketch").mapInArrow(_band_rows, "band long, doc_id long")
    members = work.store(_with_pivots(bands))
    candidates = members.select("doc_id").distinct()
    leaders = work.store(leaders.join(candidates, "doc_id", "left_semi"))
    sets = work.store(_likely_rows(texts, leaders.select("doc_id")).dropDuplicates(["doc_id"])
                      .mapInArrow(_set_rows, "doc_id long, shingles array<long>"))
    others = members.where("doc_id != pivot")
    links = work.store(_confirmed(others.select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct(),
                                  leaders, sets))
    roots = connected_components(links, work)
    labels = roots.select(F.col("node").alias("doc_id"), "root")
    apart = work.store(_open_groups(others.join(labels, "doc_id", "left").select(
        "band", "doc_id", F.coalesce("root", "doc_id").alias("component"))))
    links = links.union(work.store(_links_across_shelves(apart, leaders, sets, work)))
    roots = connected_components(links, work)
    classes = (classes.join(roots.select(F.col("node").alias("class_id"), "root"), "class_id", "left")
               .select("set_digest", F.coalesce("root", "class_id").alias("class_id")))
    own = F.when(F.col("n_shingles") > 0, F.col("class_id"))
    return (profiles.drop("sketch").join(classes, "set_digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))
