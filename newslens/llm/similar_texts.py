"""Groups documents whose sets of word n-grams have a high Jaccard similarity.

An exact, size-aware join.  Two sets of ``n`` and ``m`` shingles can only be linked if they
have at least three quarters (the threshold) of the larger set in common.  So, with shingles
ordered from rare to common, the first few of each set already overlap:

* sets up to a boundary size are *light*: fixed-size subsets (pairs) of their first shingles
  are enumerated, and light sets meet where they have a subset in common;
* larger sets are *heavy*: they are found by scanning the inverted lists of their first
  shingles, by other heavy sets and by light sets close to the boundary;
* sets so small that they can be linked with fewer shingles in common than a subset has, which
  takes a low threshold, are found in the lists as well.

The boundary is where enumerating costs as much as scanning, summed over all sets.

Work that doesn't depend on groups comes first and in bulk: equal sets are one set; shingles
travel as sorted blocks, by ranges of their hash, to be counted; sets without enough shared
shingles to be linked at all, nearly all of them, drop out there.  Shingles that are crowded
within a block, such as a passage in a third of all texts, travel once per block, so no task
gathers them.

Large groups of near copies aren't compared pair by pair.  Each list's members are compared
with one of them, first with that of the fewest shingles of its own, as edited copies are closer
to their original than to each other.  Links merge into components; each round, the fewer members
that are left meet more of the others.  In the end, only pairs in different components remain.  Parity bits
of both sets bound what these can have in common, so most drop out before they become rows, and
a pair becomes a row only at the first few of the places it has in common.  No link between
components is lost.

Defined results: null and empty texts have no shingles and stay alone; texts with fewer words
than a shingle are one shingle; null ids get a null component unless grouped with others;
rows that repeat an id are documents of their own with that id; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.components import connected_components
from newslens.llm.hashing import BASE, chunks, mixed, word_bounds, word_hashes
from newslens.storage import materialize

WORDS = 5
#: Similarity of linked sets, in hundredths.
THRESHOLD = 75
SUBSET = 2
#: Shingles per group of hash ranges or sets; sizes a task's memory.
GROUP_KEYS = 2_000_000
BLOCK_KEYS = 1_000_000
#: From this many sets on, a shingle counts as common; within a block, it travels once.
CROWD = 64
#: Bits of a shingle's hash that identify it.
KEY_BITS = 48
#: Bits of those that tell at which places two sets meet; sets travel to their places with these.
SHORT_BITS = 31
#: Comparisons per entry of a meeting place that cost about as much as another round of merging,
#: which shuffles every entry several times; and the share of new links below which merging no
#: longer pays.
PAIRS_PER_ENTRY = 128
WORTHWHILE = 0.05
#: Each round of merging compares with this many times as many members of a list's group.
MORE_PIVOTS = 4
#: Bits per set that tell whether the number of its shingles with that remainder is odd.
PARITY_BITS = 1024


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text, hash), ordered by text and hash."""
    starts, ends, first = word_bounds(data, offsets)
    hashes, n = word_hashes(data, starts, ends), np.diff(first)
    text = np.repeat(np.arange(len(n)), n)
    factor = np.array([pow(BASE, j + 1, 1 << 64) for j in range(words)], np.uint64)
    whole = np.flatnonzero(text[words - 1 :] == text[: len(text) - words + 1]) if len(text) >= words else np.zeros(0, np.int64)
    values = sum((hashes[whole + j] * factor[j] for j in range(words)), np.zeros(len(whole), np.uint64))
    short = np.flatnonzero((n > 0) & (n < words))
    rest = [(hashes[first[t] : first[t + 1]] * factor[: n[t]]).sum(dtype=np.uint64) for t in short]
    text = np.concatenate([text[whole], short])
    values = mixed(np.concatenate([values, np.array(rest, np.uint64)])) >> np.uint64(64 - KEY_BITS)
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.concatenate([[True], (text[1:] != text[:-1]) | (values[1:] != values[:-1])])[: len(text)]
    return text[new], values[new]


def set_digests(text: np.ndarray, values: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and a 64-bit digest of each text's set."""
    ends = np.searchsorted(text, np.arange(n_texts + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values + np.uint64(1)), dtype=np.uint64)])
    sizes = np.diff(ends)
    return sizes, mixed(sums[ends[1:]] - sums[ends[:-1]] + sizes.astype(np.uint64)).view(np.int64)


def planes(values: np.ndarray) -> bytes:
    """Bytes of sorted numbers by significance: equal leading bytes follow each other and compress."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : KEY_BITS // 8].T).tobytes()


def from_planes(data: bytes) -> np.ndarray:
    width = KEY_BITS // 8
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


def text_sets(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """(doc_id, n_shingles, digest) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                sizes, digests = set_digests(*shingle_sets(data, offsets, words), len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), pa.array(digests, mask=sizes == 0)],
                                                 ["doc_id", "n_shingles", "digest"])

    slim = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return slim.mapInArrow(run, "doc_id long, n_shingles long, digest long")


POSTINGS = "range long, sets binary, sizes binary, keys binary, owners binary"


def posting_blocks(docs: DataFrame, text: str, words: int, ranges: int) -> DataFrame:
    """The shingles of all sets in blocks per hash range: keys in order and their sets' positions
    among ``sets``.  A crowded key has no owner there; its owners' postings travel in ranges of
    their own, from ``ranges`` on."""

    def packed(at: int, keys: np.ndarray, owners: np.ndarray, digests: np.ndarray, sizes: np.ndarray) -> dict[str, object]:
        used = np.zeros(len(digests) + 1, bool)
        used[owners] = True
        place = np.cumsum(used) - 1
        used[-1] = False
        own = np.flatnonzero(used)
        places = np.where(owners == len(digests), len(own), place[owners])
        return {"range": at, "sets": digests[own].tobytes(), "sizes": sizes[own].astype("<i4").tobytes(), "keys": planes(keys),
                "owners": places.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes()}

    def blocks(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        digests, first = np.unique(np.concatenate([f[0] for f in found]), return_index=True)
        sizes = np.concatenate([f[1] for f in found])[first]
        before = np.cumsum([0, *(len(f[0]) for f in found)])
        owner = np.full(before[-1], -1)
        owner[first] = np.arange(len(first))
        owners = owner[np.concatenate([f[2] + b for f, b in zip(found, before)])]
        keys = np.concatenate([f[3] for f in found])[owners >= 0]
        owners = owners[owners >= 0]
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[: len(keys)]
        crowded = np.repeat(np.diff(np.append(begin, len(keys))) >= CROWD, np.diff(np.append(begin, len(keys))))
        alone = np.union1d(np.flatnonzero(~crowded), begin[crowded[begin]])
        cuts = np.searchsorted(keys[alone], (np.arange(ranges + 1, dtype=object) * (1 << KEY_BITS) // ranges).astype(np.uint64))
        once = np.where(crowded, len(digests), owners)[alone]
        rows = [packed(r, keys[alone][a:b], once[a:b], digests, sizes) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        if crowded.any():
            rows.append(packed(ranges + int(digests[0] % ranges), keys[crowded], owners[crowded], digests, sizes))
        for row in rows:
            yield pa.RecordBatch.from_pylist([row])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for batch in batches:
            for _, data, offsets in chunks(batch, "text"):
                own, values = shingle_sets(data, offsets, words)
                sizes, digests = set_digests(own, values, len(offsets) - 1)
                found.append((digests, sizes, own, values))
                n += len(values)
                if n >= BLOCK_KEYS:
                    yield from blocks(found)
                    found, n = [], 0
        if n:
            yield from blocks(found)

    return docs.select(F.col(text).alias("text")).where("text is not null").mapInArrow(run, POSTINGS)


def shared_postings(postings: DataFrame, ranges: int, parts: int) -> DataFrame:
    """Postings of shingles that several sets have, in blocks per group of sets."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        sets, sizes, keys, owners, start = [], [], [], [], 0
        for row in rows:
            sets.append(np.frombuffer(row["sets"], np.int64))
            sizes.append(np.frombuffer(row["sizes"], "<i4"))
            keys.append(from_planes(row["keys"]))
            raw = np.frombuffer(row["owners"], np.uint8).reshape(3, -1).astype(np.int64)
            place = raw[0] | raw[1] << 8 | raw[2] << 16
            owners.append(np.where(place == len(sets[-1]), -1, place + start))
            start += len(sets[-1])
        sets, sizes, keys, owners = map(np.concatenate, (sets, sizes, keys, owners))
        if rows[0]["range"] >= ranges:
            counts = np.full(len(keys), CROWD)
        else:
            order = np.argsort(keys)
            keys, owners = keys[order], owners[order]
            same = keys[1:] == keys[:-1]
            several = np.concatenate([same, [False]]) | np.concatenate([[False], same]) | (owners < 0)
            keys, owners = keys[several], owners[several]
            # The same set may come from several blocks: count it once.
            digest = np.where(owners < 0, np.iinfo(np.int64).min, sets[owners])
            order = np.lexsort((digest, keys))
            keys, owners, digest = keys[order], owners[order], digest[order]
            new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (digest[1:] != digest[:-1])])[: len(keys)]
            keys, owners = keys[new], owners[new]
            begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[: len(keys)]
            length = np.diff(np.append(begin, len(keys)))
            counts = np.repeat(np.where(owners[begin] < 0, CROWD, np.minimum(length, CROWD)), length)
            kept = (counts > 1) & (owners >= 0)
            keys, owners, counts = keys[kept], owners[kept], counts[kept]
        part = np.abs(sets[owners] % parts)
        order = np.lexsort((sets[owners], part))
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        out = []
        for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if b > a:
                own = order[a:b]
                distinct, first, n = np.unique(sets[owners[own]], return_index=True, return_counts=True)
                out.append({"part": p, "sets": distinct.tobytes(), "sizes": sizes[owners[own[first]]].astype("<i4").tobytes(),
                            "lengths": n.astype("<i4").tobytes(), "keys": keys[own].astype("<u8").tobytes(), "counts": counts[own].astype(np.uint8).tobytes()})
        return pa.Table.from_pylist(out, SHARED)

    return postings.groupBy("range").applyInArrow(run, "part long, sets binary, sizes binary, lengths binary, keys binary, counts binary")


SHARED = pa.schema([("part", pa.int64()), *((n, pa.binary()) for n in ("sets", "sizes", "lengths", "keys", "counts"))])
LINKABLE = pa.schema([("digest", pa.int64()), ("n", pa.int64()), ("keys", pa.list_(pa.int64())), ("scan", pa.int64()), ("parity", pa.list_(pa.int64()))])


def parity(keys: np.ndarray) -> np.ndarray:
    """Parity bits of a set, as 64-bit integers."""
    odd = np.bincount((keys % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def linkable_sets(shared: DataFrame, threshold: int) -> DataFrame:
    """Sets with enough shared shingles to be linked: (digest, n, keys from rare to common, scan, parity).

    ``scan`` is the number of postings in the lists of the set's first shingles.
    """

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        whole = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rows])
        lengths = whole("lengths", "<i4")
        sets, sizes = np.repeat(whole("sets", np.int64), lengths), np.repeat(whole("sizes", "<i4"), lengths).astype(np.int64)
        keys, counts = whole("keys", "<u8"), whole("counts", np.uint8).astype(np.int64)
        order = np.lexsort((keys, counts, sets))
        sets, sizes, keys, counts = sets[order], sizes[order], keys[order], counts[order]
        # A crowded key may come from several blocks of the same set.
        new = np.concatenate([[True], (sets[1:] != sets[:-1]) | (keys[1:] != keys[:-1])])[: len(sets)]
        sets, sizes, keys, counts = sets[new], sizes[new], keys[new], counts[new]
        begin = np.flatnonzero(np.concatenate([[True], sets[1:] != sets[:-1]]))[: len(sets)]
        out = []
        for a, b in zip(begin, np.append(begin[1:], len(sets))):
            least = -(-threshold * sizes[a] // 100)
            # The most similar other set has one shingle more.
            if b - a >= least and 100 * sizes[a] >= threshold * (sizes[a] + 1):
                out.append({"digest": sets[a], "n": sizes[a], "keys": keys[a:b].astype(np.int64), "scan": counts[a : b - least + 1].sum(),
                            "parity": parity(keys[a:b])})
        return pa.Table.from_pylist(out, LINKABLE)

    return shared.groupBy("part").applyInArrow(run, "digest long, n long, keys array<long>, scan long, parity array<long>")


def light_boundary(sets: DataFrame, least: Column) -> int:
    """Largest size at which enumerating subsets costs no more than scanning lists.

    Both cost an entry for each place of a set, scanning also the comparisons within its lists.
    """
    first = F.size("keys") - least + SUBSET
    entries = F.size("keys") - least + 1
    level = F.floor(8 * F.log2("n"))
    costs = (sets.groupBy(level.alias("level")).agg(F.max("n").alias("n"), F.sum(PAIRS_PER_ENTRY * first * (first - 1) / 2).alias("subsets"),
                                                            F.sum(PAIRS_PER_ENTRY * entries + F.col("scan")).alias("scan"))
             .orderBy("level").collect())
    best, cost, total = 0, 0.0, 0.0
    for row in costs:
        total += row["subsets"] - row["scan"]
        if total <= cost:
            best, cost = row["n"], total
    return best


def least_common(threshold: int) -> Column:
    """How many shingles a set has in common with any set it is linked to, at least."""
    return F.ceil(threshold * F.col("n") / 100).cast("int")


def first_shingles(threshold: int, common: int) -> Column:
    """The rarest shingles of a set, enough for linked sets to have ``common`` of them in common."""
    return F.slice("keys", 1, F.size("keys") - least_common(threshold) + common)


def short(keys: Column) -> Column:
    return F.transform(keys, lambda key: (key % (1 << SHORT_BITS)).cast("int"))


def subset_place(keys: Column) -> Column:
    """The place of a subset of short keys."""
    return F.xxhash64(F.array_sort(keys))


def meeting_places(sets: DataFrame, threshold: int) -> DataFrame:
    """(place, digest, n, unshared, heavy): linked sets have a place in common, a subset or a list.

    ``unshared`` is the number of shingles that no other set has.
    """
    boundary = light_boundary(sets, least_common(threshold))
    heavy, unshared = F.col("n") > boundary, (F.col("n") - F.size("keys")).alias("unshared")
    in_lists = heavy | (least_common(threshold) < SUBSET)
    first, more = short(first_shingles(threshold, 1)), short(first_shingles(threshold, SUBSET))
    subsets = F.flatten(F.transform(more, lambda x, i: F.transform(F.slice(more, i + 2, F.size("keys")), lambda y: subset_place(F.array(x, y)))))
    lists = (sets.where(in_lists | (F.col("n") >= threshold * boundary // 100)).select(F.explode(F.array_distinct(first).cast("array<long>")).alias("place"), "digest", "n", unshared, in_lists.alias("heavy")))
    light = sets.where(~heavy).select(F.explode(F.array_distinct(subsets)).alias("place"), "digest", "n", unshared, F.lit(None).cast("boolean").alias("heavy"))
    return lists.unionByName(light)


def linked(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) of digests whose sets are similar enough."""
    side = lambda name: sets.select(F.col("digest").alias(name), F.col("n").alias(f"n_{name}"), F.col("keys").alias(f"keys_{name}"))
    common = F.size(F.array_intersect("keys_a", "keys_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * common >= threshold * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"))


def most_in_common(parity_a: str, parity_b: str, keys_a: str, keys_b: str) -> Column:
    """Upper bound of what two sets have in common: each bit that differs takes a shingle
    that only one of them has."""
    differing = sum((F.bit_count(F.col(parity_a)[i].bitwiseXOR(F.col(parity_b)[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    return (F.col(keys_a) + F.col(keys_b) - differing) / 2


def similar_sets(sets: DataFrame, threshold: int) -> DataFrame:
    """(node, root) of the components that links between ``sets`` form."""
    places = materialize(meeting_places(sets, threshold), "meeting-places")
    links, round_, growth = None, 0, 1.0
    fits = lambda a, b: (100 * F.least(a, b) >= threshold * F.greatest(a, b))
    while True:
        at = places.withColumn("root", F.col("digest"))
        if links is not None:
            roots = connected_components(links).select(F.col("node").alias("digest"), F.col("root").alias("merged"))
            at = places.join(materialize(roots, "merged-sets"), "digest", "left").withColumn("root", F.coalesce("merged", "digest")).drop("merged")
        # Places where several components are left, and how many pairs these have there.
        open_places = (at.groupBy("place", "root").count().groupBy("place")
                       .agg(F.sum("count").alias("all"), F.sum(F.col("count") ** 2).alias("own"), F.max_by("root", F.struct("count", "root")).alias("major"))
                       .where("all * all > own"))
        at = materialize(at.join(open_places, "place"), "open-places")
        left = at.agg(F.avg((F.col("all") - F.col("own") / F.col("all")) / 2)).first()[0] or 0
        # One round always comes first, so that groups of copies don't become all their pairs.
        if not left or (round_ and (left <= PAIRS_PER_ENTRY or growth < WORTHWHILE)):
            break
        turn = F.xxhash64("digest", F.lit(round_), F.pmod("place", F.lit(MORE_PIVOTS**round_)))
        turn = turn if round_ else F.struct("unshared", turn)
        pivots = at.groupBy("place").agg(F.min_by(F.struct("digest", "n", "root"), turn).alias("pivot"))
        pairs = (at.join(pivots, "place").where((F.col("root") != F.col("pivot.root")) & fits(F.col("n"), F.col("pivot.n")))
                 .select(F.least("digest", "pivot.digest").alias("a"), F.greatest("digest", "pivot.digest").alias("b")).distinct())
        new = linked(pairs, sets, threshold)
        before = links.count() if links is not None else 0
        links = materialize(new if links is None else links.unionByName(new), "set-links")
        round_, growth = round_ + 1, (links.count() - before) / max(1, links.count())
    at = (at.join(sets.select("digest", "parity", F.size("keys").alias("shared"), short(first_shingles(threshold, SUBSET)).alias("in_subsets"),
                             short(first_shingles(threshold, 1)).alias("in_lists")), "digest")
          .withColumn("first", F.when(F.col("heavy").isNull(), F.col("in_subsets")).otherwise(F.col("in_lists"))).drop("in_subsets", "in_lists"))
    other = at.select("place", *(F.col(c).alias(f"{c}_b") for c in ("digest", "n", "root", "major", "heavy", "parity", "shared", "first")))
    # Members of a place's largest component don't meet each other, only the rest.
    minor = at.where("root != major")
    met = (F.col("root") != F.col("root_b")) & ((F.col("root_b") == F.col("major_b")) | (F.col("digest") < F.col("digest_b")))
    common = most_in_common("parity", "parity_b", "shared", "shared_b")
    linkable = (100 + threshold) * common >= threshold * (F.col("n") + F.col("n_b"))
    not_light = F.col("heavy") | F.col("heavy_b")
    # A pair becomes a row at the first places in common.  Two different keys may be alike when
    # short, so one of the keys that make up these places can be wrong without losing the pair.
    both = F.slice(F.array_sort(F.array_intersect("first", "first_b")), 1, SUBSET + 1)
    first_subsets = F.exists(both, lambda left_out: subset_place(F.array_remove(both, left_out)) == F.col("place")) | (subset_place(both) == F.col("place"))
    once = F.when(F.col("heavy").isNull(), first_subsets).otherwise(not_light & F.array_contains(F.slice(both, 1, 2).cast("array<long>"), F.col("place")))
    pairs = materialize(minor.join(other, "place").where(met & fits(F.col("n"), F.col("n_b")) & linkable & once)
                        .select(F.least("digest", "digest_b").alias("a"), F.greatest("digest", "digest_b").alias("b")).distinct(), "set-pairs")
    new = linked(pairs, sets, threshold)
    return connected_components(materialize(new if links is None else links.unionByName(new), "set-links"))


def group_similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row: the smallest id that links reach."""
    texts = materialize(text_sets(docs, key, text, words), "text-sets")
    groups = max(1, -(-(texts.agg(F.sum("n_shingles")).first()[0] or 0) // GROUP_KEYS))
    shared = shared_postings(posting_blocks(docs, text, words, groups), groups, groups)
    sets = materialize(linkable_sets(shared, threshold), "linkable-sets")
    roots = similar_sets(sets, threshold)
    by_set = texts.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    placed = by_set.join(roots.withColumnRenamed("node", "digest"), "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    merged = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    components = placed.join(merged, "root").select("digest", "component_id")
    return texts.join(components, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
