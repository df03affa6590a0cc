"""Exact similarity join of documents on their sets of word n-grams.

Finds which documents are connected by links, where two documents link when
the Jaccard similarity of their sets reaches a threshold.  No link is lost:

1. Equal sets form one class; everything below works on classes.
2. Candidates.  Two linked sets of similar size differ in at most H hashed
   n-grams.  Cutting the hash range into H + 1 parts therefore leaves at least
   one part in which both sets are the same, so linked sets share a part key.
   (A few parts more make up for parts that are empty.  A set with too many
   empty parts is cut again under another seed, and so is every set it could
   match.)  The first cut leaves out n-grams of common passages, which would
   make strangers candidates.  Connected candidates form a family.
3. Chains of candidates make some families far larger than any group of linked sets.
   A family that does not fit into one tile is first cut into the sets that hashed
   bitmap signatures, a small part of the sets' size, do not tell apart.
4. Families are compared in tiles of bounded size.  A large family is split
   into bands of set size, since linked sets have similar sizes, and a large
   band into blocks.  Inside a tile, hashed bitmap signatures bound
   the overlap from above; what passes is decided by intersecting the sorted
   arrays.  A tile returns links that connect its members, never all pairs.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import forget_caches, id_and_text, slices, stored
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.key_counts import (
    BITS_PER_ENTRY, COUNTED_AT_ONCE, LogFrequencyFilter, in_shards, n_parts, packed, packed_keys, summed, unpacked, unpacked_keys,
)

# Widest ratio of set sizes in one band of part keys.
BAND_RATIO = 1.5
# N-grams and sets compared in one tile; larger families are split.
TILE_GRAMS = 2_000_000
TILE_SETS = 4_000
# Most times that a set is cut anew; each time leaves too many empty parts with a small probability only.
SEEDS = 64
# N-grams of this many documents count as common.  This steers which sets are compared in vain; it
# does not affect which links are found.  At most one in so many n-grams of the corpus is common.
COMMON_DOCS = 100
# Bits of an n-gram's hash by which common ones are told.
COMMON_BITS = 48
# Family members up to which their ids are broadcast to find their texts (a few dozen MB).
BROADCAST_MEMBERS = 1_000_000
ODD = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each value."""
    x = x + np.uint64((seed + 1) * ODD % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random number for each byte value, equal for A to Z and a to z.
BYTE_VALUES = mixed(np.arange(256, dtype=np.uint64))
BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@lru_cache
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2^64, and those of its inverse."""
    return np.cumprod(np.full(n, ODD, np.uint64)), np.cumprod(np.full(n, pow(ODD, -1, 2**64), np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word in turn.

    Words are runs without ASCII white space, in lower case for A to Z only.
    A word's hash is a polynomial of its bytes, taken from running sums over
    the text, so the time does not depend on how many different words occur.
    """
    raw = np.frombuffer(text.encode("utf-8"), np.uint8)
    edges = np.flatnonzero(np.diff(IS_SPACE[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(1 << len(raw).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[raw] * up[: len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def gram_set(text: str, n: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of a text; a shorter text is one n-gram."""
    h = word_hashes(text)
    if not len(h):
        return np.empty(0, np.uint64)
    span = min(n, len(h))
    grams = np.full(len(h) - span + 1, np.uint64(span))
    for i in range(span):
        grams = grams * np.uint64(ODD) + h[i : len(h) - span + 1 + i]
    grams = np.sort(mixed(grams))
    return grams[np.append(True, grams[1:] != grams[:-1])]


def contained(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


class Bands:
    """Ranges of set size with the number of parts that linked sets need in each."""

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        # Sets that both have at most u n-grams and link differ in at most share * 2u of them.
        self.share = (1 - threshold) / (1 + threshold)
        self.cache: dict[int, tuple[int, int]] = {}

    def top(self, band: int) -> int:
        return int(BAND_RATIO**band)

    def of(self, size: int) -> int:
        band = max(0, int(math.log(size, BAND_RATIO)) - 1)
        while self.top(band) < size:
            band += 1
        return band

    def bands(self, size: int) -> list[int]:
        """The set's own band, and every later one with sets that may still link to it."""
        out = [self.of(size)]
        while (self.top(out[-1]) + 1) * self.threshold <= size:
            out.append(out[-1] + 1)
        return out

    def parts(self, band: int) -> tuple[int, int]:
        """Number of parts, and how many of them may be empty."""
        if band not in self.cache:
            differ = math.floor(self.share * 2 * self.top(band))
            smallest = max(1, math.ceil(self.threshold * (self.top(band - 1) + 1))) if band else 1
            spare = 0
            for _ in range(20):
                n = differ + 1 + spare
                spare = math.floor(1.5 * n * math.exp(-smallest / n)) if n > 1 else 0
            self.cache[band] = differ + 1 + spare, spare
        return self.cache[band]

    def keys(self, grams: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Hashes of the non-empty parts, for each band and seed that the set takes part in."""
        out = []
        rare = grams[~contained(grams, common)]
        for band in self.bands(len(grams)):
            n, spare = self.parts(band)
            for seed in range(SEEDS):
                # Parts are ranges of the hash values, so each is a run of the sorted values.
                values = np.sort(mixed(grams, seed)) if seed else rare
                part = ((values >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
                starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.empty(0, np.int64)
                if len(starts):
                    sums = np.add.reduceat(mixed(values), starts)
                    out.append(mixed(sums + part[starts], band * SEEDS + seed))
                if n - len(starts) <= spare:
                    break
        return np.concatenate(out)


def bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One signature a set: bit i tells whether an odd number of its n-grams hash to i.

    Every n-gram in which two sets differ flips one bit at most, so the
    number of unequal bits never exceeds the number of differing n-grams.
    """
    out = np.empty((len(sets), bits // 64), np.uint64)
    for i, s in enumerate(sets):
        odd = np.bincount((s % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
        out[i] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
    return out


def signature_bits(size: int) -> int:
    return min(1 << max(6, size.bit_length() + 1), 1 << 14)


def folded(signature: np.ndarray, words: int) -> np.ndarray:
    """A signature with fewer bits: bit i of it stands for all bits that leave the rest i."""
    return np.bitwise_xor.reduce(signature.reshape(-1, words), axis=0)


def grown_links(sizes: np.ndarray, signatures: np.ndarray, threshold: Fraction, confirm) -> list[tuple[int, int]]:
    """Links between positions that connect all that are connected.

    Grows one component at a time: each member is compared with the sets that
    no component has reached yet.  Signatures bound the overlap from above;
    ``confirm(i, others, needed)`` decides about what passes.
    """
    num, den = threshold.numerator, threshold.denominator
    waiting = np.arange(len(sizes))
    links: list[tuple[int, int]] = []
    while len(waiting):
        frontier, waiting = [int(waiting[0])], waiting[1:]
        while frontier and len(waiting):
            i = frontier.pop()
            total = sizes[i] + sizes[waiting]
            # similarity >= num/den  <=>  overlap * (num + den) >= num * (size + size)
            needed = -(-num * total // (num + den))
            unequal = np.bitwise_count(signatures[waiting] ^ signatures[i]).sum(axis=1, dtype=np.int64)
            close = ((total - unequal) // 2 >= needed) & (np.minimum(sizes[i], sizes[waiting]) >= needed)
            passed = np.flatnonzero(close)
            close[passed] = confirm(i, waiting[passed], needed[passed])
            reached = waiting[close].tolist()
            links += [(i, j) for j in reached]
            frontier += reached
            waiting = waiting[~close]
    return links


def tile_links(sets: list[np.ndarray], threshold: Fraction) -> list[tuple[int, int]]:
    """Links between positions in ``sets`` that connect all that are connected."""
    sizes = np.array([len(s) for s in sets])

    def confirm(i, others, needed):
        pairs = [sorted((sets[i], sets[k]), key=len) for k in others.tolist()]
        return np.array([np.count_nonzero(contained(a, b)) for a, b in pairs], np.int64) >= needed

    return grown_links(sizes, bitmaps(sets, signature_bits(int(sizes.max()))), threshold, confirm)


def family_tiles(members: DataFrame, threshold: Fraction, by_grams: bool = True) -> DataFrame:
    """``class`` and ``tile`` for members (class, family, size); every pair that may link shares a tile.

    A tile is bounded by its number of sets and, with ``by_grams``, by their n-grams.
    """
    grams_at_once = TILE_GRAMS if by_grams else 1 << 62
    total = members.groupBy("family").agg(F.sum("size").alias("grams"), F.count("*").alias("sets"))
    large = F.lit(not by_grams) | (F.col("grams") > TILE_GRAMS) | (F.col("sets") > TILE_SETS)
    # Sizes of linked sets lie in the same band or in neighbouring ones.
    band = F.floor(F.log("size") / -math.log(threshold)).cast("int")
    banded = members.join(total, "family").select(
        "class", "family", "size", F.explode(F.when(large, F.array(band, band - 1)).otherwise(F.array(F.lit(0)))).alias("band")
    )
    weight = banded.groupBy("family", "band").agg(
        F.greatest(
            F.lit(1), F.ceil(2 * F.sum("size") / grams_at_once) * (F.sum("size") > grams_at_once).cast("int"),
            F.ceil(2 * F.count("*") / TILE_SETS) * (F.count("*") > TILE_SETS).cast("int"),
        ).alias("blocks")
    )
    block = F.pmod(F.xxhash64("class"), F.col("blocks"))
    return (
        banded.join(weight, ["family", "band"])
        .select("class", "family", "band", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("class", F.struct("family", "band", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    )


def member_texts(source: DataFrame, members: DataFrame) -> DataFrame:
    """``class`` and ``text`` of one document of each member's class."""
    ids = members.select("class", F.col("doc_id").alias("member_id"), "text_key")
    if members.count() <= BROADCAST_MEMBERS:
        ids = F.broadcast(ids)
    texts = source.join(ids, (F.xxhash64("text") == F.col("text_key")) & F.col("doc_id").eqNullSafe(F.col("member_id")))
    return texts.select("class", "text")


def without_strangers(source: DataFrame, members: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """``members`` with families that are too large for one tile cut apart where signatures rule links out."""
    total = members.groupBy("family").agg(F.sum("size").alias("grams"), F.count("*").alias("sets"))
    large = stored(total.where((F.col("grams") > TILE_GRAMS) | (F.col("sets") > TILE_SETS)).select("family"), "ngram-large-families")
    if large.isEmpty():
        return members
    crowd = stored(members.join(large, "family"), "ngram-crowd")

    def signed(batches):
        for b in slices(batches):
            sets = [gram_set(t, n) for t in b.column("text").to_pylist()]
            signatures = [bitmaps([s], signature_bits(len(s))).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([b.column("class"), pa.array(map(len, sets), pa.int64()), pa.array(signatures, pa.binary())], ["class", "size", "signature"])

    def compared(pdf: pd.DataFrame) -> pd.DataFrame:
        signatures = [np.frombuffer(x, np.uint64) for x in pdf["signature"]]
        words = min(map(len, signatures))
        links = grown_links(pdf["size"].to_numpy(), np.array([folded(x, words) for x in signatures]), threshold, lambda i, others, needed: True)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        names = pdf["class"].to_numpy()
        return pd.DataFrame({"a": names[a], "b": names[b]})

    signatures = member_texts(source, crowd).mapInArrow(signed, "class long, size long, signature binary")
    possible = signatures.join(family_tiles(crowd, threshold, by_grams=False), "class").groupBy("tile").applyInPandas(compared, "a long, b long")
    families = connected_components(possible, "ngram-possible").select(F.col("node").alias("class"), F.col("component").alias("family"))
    others = members.join(large, "family", "left_anti")
    return stored(others.unionByName(crowd.drop("family").join(families, "class")), "ngram-close-members")


def family_links(source: DataFrame, members: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Links (a, b) between classes that connect all linked members of each family.

    ``members`` has class, family, size, and the doc_id and text_key of one document of the class.
    """

    def with_grams(batches):
        for b in slices(batches):
            sets = [gram_set(t, n).tobytes() for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("class"), pa.array(sets, pa.binary())], ["class", "grams"])

    def compared(pdf: pd.DataFrame) -> pd.DataFrame:
        links = tile_links([np.frombuffer(g, np.uint64) for g in pdf["grams"]], threshold)
        names = pdf["class"].to_numpy()
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pd.DataFrame({"a": names[a], "b": names[b]})

    grams = member_texts(source, members).mapInArrow(with_grams, "class long, grams binary")
    return grams.join(family_tiles(members, threshold), "class").groupBy("tile").applyInPandas(compared, "a long, b long")


def common_keys(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(64 - COMMON_BITS)


def common_grams(source: DataFrame, n: int) -> LogFrequencyFilter:
    """A filter of the n-grams that many documents share, counted over all documents."""
    n_shards = n_parts(source)

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        keys, times = np.unique(common_keys(np.concatenate(sets)), return_counts=True)
        places = in_shards(keys, n_shards, COMMON_BITS)
        columns = [[packed_keys(keys[at]) for at in places], [packed(times[at]) for at in places]]
        return pa.RecordBatch.from_arrays([pa.array(range(n_shards), pa.int32()), *map(pa.array, columns)], ["shard", "keys", "n"])

    def run(batches):
        forget_caches()
        held, size = [], 0
        for b in slices(batches):
            for text in b.column("text").to_pylist():
                held.append(gram_set(text, n))
                size += len(held[-1])
            if size > COUNTED_AT_ONCE:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    def merged(rows: pa.Table) -> pa.Table:
        forget_caches()
        keys, times = summed(
            [unpacked_keys(x.as_py()) for x in rows["keys"]], [unpacked(x.as_py(), np.int64) for x in rows["n"]]
        )
        return pa.table({"key": keys[times >= COMMON_DOCS].view(np.int64)})

    counts = source.select("text").mapInArrow(run, "shard int, keys binary, n binary")
    found = counts.groupBy("shard").applyInArrow(merged, "key long").toArrow()["key"].to_numpy().view(np.uint64)
    common = LogFrequencyFilter(max(64, BITS_PER_ENTRY * len(found)))
    common.add(found, np.ones(len(found), np.int64))
    return common


def gram_components(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) for every row.

    Two more columns help to find rows again: ``text_key``, a hash of the
    text, and ``group``, equal for all linked documents and null without words.
    A document without words has no n-grams and links with nothing, not even
    with another empty one.  Rows that repeat a doc_id count as documents of
    their own that share the id.  A null id never names a component, unless
    all members are null.  An empty table gives an empty result.
    """
    limit = Fraction(str(threshold))
    source = id_and_text(docs)

    common = docs.sparkSession.sparkContext.broadcast(common_grams(source, n))

    def class_of(grams: np.ndarray) -> int | None:
        return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63 if len(grams) else None

    def sketched(batches):
        for b in slices(batches):
            sets = [gram_set(t, n) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    b.column("doc_id"),
                    b.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(map(class_of, sets), pa.int64()),
                ],
                ["doc_id", "text_key", "n_shingles", "class"],
            )

    def part_keys(batches):
        bands, seen = Bands(limit), {None}
        for b in slices(batches):
            for text in b.column("text").to_pylist():
                grams = gram_set(text, n)
                # Copies have the same keys, so a task gives the keys of a class once.
                if (name := class_of(grams)) not in seen:
                    seen.add(name)
                    shared = grams[common.value.counts(common_keys(grams)) > 0]
                    keys = bands.keys(grams, shared).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), name)), pa.array(keys)], ["class", "key"])

    sketches = stored(
        source.withColumn("text_key", F.xxhash64("text")).mapInArrow(
            sketched, "doc_id long, text_key long, n_shingles long, class long"
        ),
        "ngram-sketches",
    )
    # Most keys occur once.  They are many, so they are computed from the texts and not stored.
    # Saying that nothing is null gives both uses below one plan, so the shuffle is made once.
    keyed = (
        source.select("text").mapInArrow(part_keys, "class long, key long")
        .where("class is not null and key is not null").repartition("key")
    )
    shared = keyed.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least <> most")
    candidates = keyed.join(shared, "key").where("class <> least").select(F.col("class").alias("a"), F.col("least").alias("b"))
    families = connected_components(candidates, "ngram-families")

    classes = stored(
        sketches.where("class is not null")
        .groupBy("class")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.min(F.struct("doc_id", "text_key")).alias("one")),
        "ngram-classes",
    )
    members = stored(
        classes.join(families, F.col("class") == F.col("node")).select(
            "class", F.col("component").alias("family"), "size", "one.doc_id", "one.text_key"
        ),
        "ngram-members",
    )
    close = without_strangers(source, members, n, limit)
    linked = connected_components(family_links(source, close, n, limit), "ngram-components")

    # Only classes in a component need a name other than their own.
    named = linked.join(classes, F.col("class") == F.col("node")).select("class", "component", "first_id")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    names = named.join(smallest, "component").select("class", "component", "linked_id")
    return (
        sketches.select("doc_id", "n_shingles", "class", "text_key")
        .join(classes.select("class", "first_id").join(names, "class", "left"), "class", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("linked_id", "first_id", "doc_id").alias("component_id"),
            "text_key",
            F.coalesce("component", "class").alias("group"),
        )
    )


def one_per_group(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with only the document of smallest doc_id from each group of linked documents.

    All columns stay.  Documents without words stay; of rows that are equal in
    doc_id and text, one stays.
    """
    found = stored(gram_components(docs, n, threshold).where("group is not null"), "ngram-groups")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    groups = found.groupBy("group").agg(F.min(order).alias("stays"), F.count("*").alias("n")).where("n > 1")
    gone = stored(
        found.join(groups, "group").where(order != F.col("stays")).select(F.col("doc_id").alias("gone_id"), "text_key").distinct(),
        "ngram-gone",
    )
    few = F.broadcast(gone) if gone.count() <= BROADCAST_MEMBERS else gone
    key = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    same = (F.col("doc_id").cast("long").eqNullSafe(F.col("gone_id"))) & (key == F.col("text_key"))
    kept = docs.join(few, same, "left_anti")
    repeated = found.groupBy("doc_id", "text_key").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
