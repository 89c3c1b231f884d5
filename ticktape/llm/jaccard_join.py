"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

1. **Tiles.** Documents of like size fall into one band. In a band, the space of shingle
   hashes is cut into more parts than two similar sets can differ in, so such sets agree in
   some whole parts. Each set is looked up by its fullest parts only, one more than it can
   differ in: similar sets then have one in common, and a single shared shingle rarely counts.
   Documents that agree in such a part share a tile.
2. **Bitmaps.** Within a tile, each shingle set is hashed to a bitmap. The number of bits
   that differ bounds the overlap of two sets from above, which dismisses most pairs. A
   folded bitmap decides first, as it is enough for unlike sets and costs less to send.
3. **Intersection.** What remains is decided by intersecting the sorted hash arrays.

Documents with equal sets are one node throughout. Every node is first compared with one other
only, the smallest of most of its tiles, which links most copies at a cost in proportion to
their number. Other pairs are compared only where a tile still holds more than one component, and
in the largest tile they share. That step gives the links that join components, not all similar pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.components import connected_components
from ticktape.llm.shingles import mix, shingle_sets
from ticktape.llm.tables import read_corpus, rows_with_ids, slices, stored

WIDTH, PERCENT = 5, 80
#: Each size band reaches up to this many times its smallest size.
BAND_RATIO = 1.5
#: Rounds in which each node is compared with one node of another component.
ROUNDS = 2
#: How many times narrower the bitmaps are that are compared first.
FOLDS = 4
#: Nodes of a tile, and shingles of these, that are compared with as many others in one group.
BLOCK, BLOCK_SHINGLES = 500, 4_000_000
#: Larger tiles of a node that are looked through for a pair that was compared before.
EARLIER = 64
#: Sets that a task remembers in order to send the tiles of copies once.
SETS_KEPT = 100_000


def band_edges(ratio: float = BAND_RATIO) -> np.ndarray:
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * ratio)))
    return np.array(edges)


EDGES = band_edges()


def most_apart(a: int, b: int, percent: int) -> int:
    """How many shingles similar sets of these sizes can have that the other lacks."""
    return (a + b) * (100 - percent) // (100 + percent)


def n_parts(band: int, percent: int) -> int:
    """Parts for sets of the band: half as many again as similar ones can differ in, so the emptiest are not needed."""
    largest = int(EDGES[band + 1]) - 1
    most = most_apart(largest, largest, percent)
    return most * 3 // 2 + 3 if most else 1


def tiles_of(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the tiles of one sorted shingle set: for its own band, and for the next if a similar
    set can lie there.

    Two similar sets that can differ in d parts agree in all others. With all parts in one order, the first
    d + 1 of either set then have one in common. The fullest come first, as unlike sets rarely share them.
    """
    n = len(hashes)
    if not n:
        return np.zeros(0, np.int64)
    own = int(np.searchsorted(EDGES, n, "right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(7)))])
    found = []
    for band in (own, own + 1):
        if band > own and n * 100 < int(EDGES[band]) * percent:
            continue
        parts = n_parts(band, percent)
        cut = np.concatenate([[0], np.searchsorted(hashes, np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)), [n]])
        key = mix(sums[cut[1:]] - sums[cut[:-1]] + mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)))
        most = most_apart(n, min(int(EDGES[band + 1]) - 1, n * 100 // percent), percent)
        found.append(key[np.lexsort((key, cut[:-1] - cut[1:]))[:most + 1]])
    return np.concatenate(found).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Exact test on sorted arrays: 100 * intersection >= percent * union."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)) or not len(a):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def bitmap(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """The set hashed to ``n_bits`` (a power of two)."""
    bits = np.zeros(n_bits, np.uint8)
    bits[hashes & np.uint64(n_bits - 1)] = 1
    return np.packbits(bits).view(np.uint64)


def may_be_similar(one: np.ndarray, n: int, maps: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets can be similar to the one given. Every bit that differs is a shingle that only one has."""
    differ = np.bitwise_count(maps ^ one).sum(axis=1)
    most_shared = np.minimum((n + sizes - differ.astype(np.int64)) // 2, np.minimum(n, sizes))
    return 100 * most_shared >= percent * (n + sizes - most_shared)


def _bits_for(size: int) -> int:
    return 1 << max(6, int(8 * size - 1).bit_length())


def folded(bits: np.ndarray, times: int = FOLDS) -> np.ndarray:
    """A bitmap as if its set had been hashed to ``times`` fewer bits (64 at least)."""
    return np.bitwise_or.reduce(bits.reshape(min(times, len(bits)), -1))


def alike_widths(maps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps folded to the width of the narrowest, as if their sets had been hashed to that width."""
    width = min(map(len, maps))
    return np.array([folded(m, len(m) // width) for m in maps])


def _candidates(table: pa.Table, maps: list[np.ndarray], group: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each node, those of other groups that the bitmaps don't dismiss and no earlier tile holds with it.

    ``group`` may be changed on the way: nodes whose groups are joined are not compared any more.
    """
    bits, sizes, half = alike_widths(maps), table["size"].to_numpy(), table["own"].to_numpy()
    across = table["low"][0] != table["high"][0]  # nodes of one split are compared in a group of its own
    earlier = table["earlier"].combine_chunks()
    ends = np.cumsum(np.r_[0, earlier.value_lengths().to_numpy()])
    tiles = np.unique(earlier.flatten().to_numpy(), return_inverse=True)[1]
    in_largest, place = group == np.bincount(group).argmax(), np.arange(len(group))
    for i in np.flatnonzero(~in_largest).tolist():
        others = np.flatnonzero((group != group[i]) & (in_largest | (place > i)) & ((half != half[i]) | (not across)))
        others = others[may_be_similar(bits[i], sizes[i], bits[others], sizes[others], percent)]
        if len(others) and ends[i] < ends[i + 1]:
            own = np.zeros(len(tiles), bool)
            own[tiles[ends[i]:ends[i + 1]]] = True
            met = np.cumsum(np.r_[0, own[tiles]])[ends]
            others = others[met[others] == met[others + 1]]
        yield i, others


def _numbered(labels: pa.ChunkedArray) -> np.ndarray:
    return np.unique(np.array(labels.to_pylist()), return_inverse=True)[1]


def _sets_of(docs: DataFrame, width: int) -> DataFrame:
    """``id, n_shingles, set_key`` of each row; equal sets have equal keys."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = list(shingle_sets(part["text"], width))
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(map(len, sets), pa.int64()),
                 pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary())],
                ["id", "n_shingles", "set_key"])

    return docs.mapInArrow(measure, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles bigint, set_key binary")


def _tile_rows(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``tile, id``: the tiles of each distinct set, once per task."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for part in slices(batches):
            owner, found = [], []
            for i, s in enumerate(shingle_sets(part["text"], width)):
                key = hashlib.blake2b(s, digest_size=16).digest()
                if key not in seen:
                    seen.add(key)
                    found.append(tiles_of(s, percent))
                    owner.append(np.full(len(found[-1]), i))
            if len(seen) > SETS_KEPT:
                seen.clear()
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), part["id"].take(pa.array(np.concatenate(owner)))],
                                                 ["tile", "id"])

    return docs.mapInArrow(emit, f"tile bigint, id {docs.schema['id'].dataType.simpleString()}")


def _shared_tiles(rows: DataFrame) -> DataFrame:
    """The rows of tiles that hold more than one id, found in one pass over sorted partitions."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before this batch, and whether it was sent
        for batch in batches:
            if last is not None:
                batch = pa.concat_batches([last[0], batch])
            tile = batch["tile"].to_numpy()
            same = tile[1:] == tile[:-1]
            keep = np.zeros(len(tile), bool)
            keep[1:] |= same
            keep[:-1] |= same
            sent = last is not None and last[1]
            last = batch.slice(len(batch) - 1), bool(keep[-1])
            if sent:
                keep[0] = False
            yield batch.filter(pa.array(keep))

    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(runs, rows.schema)


def _undismissed(pairs: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) that the bitmaps leave."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, *bits in zip(*(batch[c].to_pylist() for c in ("size_a", "size_b", "bits_a", "bits_b"))):
                both = alike_widths([np.frombuffer(x, np.uint64) for x in bits])
                keep.append(bool(may_be_similar(both[0], n, both[1:], np.array([m]), percent)[0]))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(maps.toDF("b", "size_b", "bits_b"), "b").join(maps.toDF("a", "size_a", "bits_a"), "a")
            .select("a", "b", "size_a", "size_b", "bits_a", "bits_b").mapInArrow(bound, pairs.schema))


def _linked(pairs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the stored ``pairs`` (``a, b``) whose texts are similar, stored."""
    nodes = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = stored(rows_with_ids(rows, "id", nodes).dropDuplicates(["id"]), "texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            names = part["a"].to_pylist()
            first = [i for i, a in enumerate(names) if not i or a != names[i - 1]]
            left = dict(zip((names[i] for i in first), shingle_sets(part["text_a"].take(pa.array(first)), width)))
            keep = [similar(left[a], right, percent) for a, right in zip(names, shingle_sets(part["text_b"], width))]
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b"))
    return stored(both.mapInArrow(verify, pairs.schema), "links")


def _bitmaps(texts: DataFrame, width: int) -> DataFrame:
    """``node, size, bits, few_bits``: the bitmap of each text's shingles, whole and folded."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, maps = zip(*((len(s), bitmap(s, _bits_for(len(s)))) for s in shingle_sets(part["text"], width)))
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(sizes, pa.int64()), pa.array([m.tobytes() for m in maps], pa.binary()),
                                              pa.array([folded(m).tobytes() for m in maps], pa.binary())],
                                             ["node", "size", "bits", "few_bits"])

    return texts.mapInArrow(draw, f"node {texts.schema['id'].dataType.simpleString()}, size bigint, bits binary, few_bits binary")


def _nearest_others(members: DataFrame) -> DataFrame:
    """One pair ``a, b`` for each node ``b`` that is not in the first component of all its tiles.

    ``a`` is the smallest node of that component in most of these tiles.
    """
    least = members.groupBy("tile").agg(F.min(F.struct("component", "node")).alias("least"))
    shared = (members.join(least, "tile").where("component != least.component")
              .groupBy(F.col("least.node").alias("a"), F.col("node").alias("b")).agg(F.sum("times").alias("times")))
    return shared.groupBy("b").agg(F.min_by("a", F.struct(-F.col("times"), "a")).alias("a")).select("a", "b")


def _still_apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` of the tiles that hold more than one component, with their ``component``."""
    labelled = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return labelled.join(mixed.select("tile"), "tile", "left_semi")


def _blocks(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Members of tiles (``tile, node, component``) in groups ``tile, low, high`` that can be compared at once.

    A tile of more than ``BLOCK`` nodes or ``BLOCK_SHINGLES`` shingles is split; each pair of its splits is one group,
    and ``own`` is the split of the node. ``earlier`` are the first of the node's larger tiles. Two nodes that have one
    of these in common are compared there.
    """
    of_tile = (members.join(sizes, "node").groupBy("tile")
               .agg(F.count("*").alias("n"), F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("splits")))
    tiles = (members.join(of_tile, "tile").groupBy("node", "component")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("order"), "tile", "splits"))).alias("tiles")))
    return (tiles.select("node", "component", F.slice("tiles.tile", 1, EARLIER).alias("first"), F.posexplode("tiles").alias("place", "at"))
            .select("node", "component", "at.tile", "at.splits", F.slice("first", F.lit(1), F.least("place", F.lit(EARLIER))).alias("earlier"))
            .withColumn("own", F.pmod(F.xxhash64("node"), "splits").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)))
            .select("tile", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "component", "earlier"))


def _hashes(texts: DataFrame, width: int) -> DataFrame:
    """``node, size, hashes``: the shingle set of each text."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = list(shingle_sets(part["text"], width))
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(map(len, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["node", "size", "hashes"])

    return texts.mapInArrow(hashed, f"node {texts.schema['id'].dataType.simpleString()}, size bigint, hashes binary")


def _links_in_tiles(members: DataFrame, few: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join all components of ``members`` with similar texts, stored.

    Folded bitmaps first tell which nodes may have a link at all, so only these are sent with their
    shingles. A group then gives one link for each two components that it joins, however many there are.
    """
    def in_doubt(table: pa.Table) -> pa.Table:
        maps = [np.frombuffer(x.as_py(), np.uint64) for x in table["bits"]]
        found = np.zeros(len(table), bool)
        for i, others in _candidates(table, maps, _numbered(table["component"]), percent):
            found[others] = True
            found[i] |= len(others) > 0
        return table.select(columns).filter(pa.array(found))

    def join(table: pa.Table) -> pa.Table:
        sets, group = [np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]], _numbered(table["component"])
        ends = []
        for i, others in _candidates(table, [bitmap(s, _bits_for(len(s))) for s in sets], group, percent):
            for j in others.tolist():
                if group[i] != group[j] and similar(sets[i], sets[j], percent):
                    group[group == group[j]] = group[i]
                    ends.append((i, j))
        a, b = (table["node"].take(pa.array([x[k] for x in ends], pa.int64())) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    kind = few.schema["node"].dataType.simpleString()
    blocks = _blocks(members.select("tile", "node", "component"), few.select("node", "size"))
    columns, schema, place = blocks.columns, blocks.schema, ["tile", "low", "high"]
    left = stored(blocks.join(few, "node").groupBy(place).applyInArrow(in_doubt, schema), "nodes-in-doubt")
    texts = rows_with_ids(rows, "id", left.select(F.col("node").alias("id")).distinct())
    sets = stored(_hashes(texts, width).dropDuplicates(["node"]), "shingles")
    return stored(left.join(sets, "node").groupBy(place).applyInArrow(join, f"a {kind}, b {kind}"), "links")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group documents by links of Jaccard similarity of at least ``percent``: ``id, n_shingles, component_id``.

    ``component_id`` is the smallest id that can be reached over links. A text without words,
    or NULL, has no shingles and is linked with nothing. Ids must be distinct and not NULL;
    rows that repeat an id share its group. ``percent`` must be 67 or more, as similar sets are looked for in
    neighbouring size bands only.
    """
    if percent * BAND_RATIO < 100:
        raise ValueError("percent must be at least 67")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = stored(_sets_of(rows, width), "shingle-sets")
    first = stored(sets.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("id").alias("node")), "distinct-sets")
    nodes = stored(sets.join(first, "set_key", "left").select("id", "n_shingles", F.coalesce("node", "id").alias("node")), "nodes")

    tiles = stored(_shared_tiles(_tile_rows(rows, width, percent)), "tiles")
    members = tiles.join(nodes.select("id", "node").distinct(), "id").select("tile", "node").distinct()
    about = members.groupBy("tile").agg(F.min("node").alias("a"), F.count("*").alias("n"), F.sum(F.xxhash64("node") % (1 << 40)).alias("mix"))
    # tiles with the same members are one
    alike = about.where("n > 1").groupBy("a", "n", "mix").agg(F.min("tile").alias("tile"), F.count("*").alias("times"))
    members = stored(members.join(alike, "tile").select("tile", "node", "n", "times"), "tile-members")
    wanted = stored(members.select(F.col("node").alias("id")).distinct(), "ids-in-tiles")
    maps = stored(_bitmaps(rows_with_ids(rows, "id", wanted), width).dropDuplicates(["node"]), "bitmaps")
    whole, few = maps.select("node", "size", "bits"), maps.select("node", "size", F.col("few_bits").alias("bits"))

    apart, links, labels = members.withColumn("component", F.col("node")), None, None
    for comparison in range(ROUNDS + 1):
        if comparison < ROUNDS:
            left = _undismissed(stored(_undismissed(_nearest_others(apart), few, percent), "pairs"), whole, percent)
            more = _linked(stored(left, "pairs"), rows, width, percent)
        else:
            more = _links_in_tiles(apart, few, rows, width, percent)
        if links is None or not more.isEmpty():
            links = more if links is None else links.union(more)
            labels = connected_components(links)
            if comparison < ROUNDS:
                apart = stored(_still_apart(members, labels), "tiles-apart")
    return (nodes.join(labels, "node", "left")
            .select("id", "n_shingles", F.coalesce("component", "node").alias("component_id")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: three-word shingles, similarity of at least 0.9."""
    return similar_groups(read_corpus(spark, data_dir, "documents"), width=3, percent=90).withColumnRenamed("id", "doc_id")
