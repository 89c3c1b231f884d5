"""A Merkle manifest of a table: one digest for all rows, one for each source, and a proof for each row.

Rows are leaves in order of source and id. Up to ``RUN`` neighbours have a common parent, whose
digest is the hash of theirs, until one node is left for each source; the sources' nodes are
joined the same way. A row's proof is the digests of its siblings and of its ancestors' siblings:
with them, the digest of the whole table can be worked out from the row alone.

Both sweeps process nodes forward in time, in order of their labels (level, then place):

* Upward, a priority queue holds each digest until the label of the parent comes up. Within a
  block of leaves it is a heap; between blocks Spark's sorted shuffle does the same on disk.
* Downward, labels are taken in reverse and each node passes the rest of the proof, from its
  own siblings to the top, on to its children.

A block is a complete subtree, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.neighbours import with_places
from ticktape.llm.tables import ascii_lower, read_corpus, stored

RUN = 16
#: Levels of the subtree that one block holds.
BLOCK_LEVELS = 3
PATH = "array<struct<left: string, right: string>>"


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def height(n: int) -> int:
    """Levels above ``n`` leaves."""
    levels = 0
    while n > 1:
        n, levels = -(-n // RUN), levels + 1
    return levels


def send_up(leaves: list[str], levels: int) -> dict[tuple[int, int], str]:
    """The digest of every node of a tree by its label (level, place)."""
    queue = [(0, i, 0, d) for i, d in enumerate(leaves)]
    heapify(queue)
    nodes = {}
    while queue:
        level, place = queue[0][:2]
        inputs = []
        while queue and queue[0][:2] == (level, place):
            inputs.append(heappop(queue)[3])
        nodes[level, place] = digest = digest_of("".join(inputs)) if level else inputs[0]
        if level < levels:
            heappush(queue, (level + 1, place // RUN, place % RUN, digest))
    return nodes


def send_down(nodes: dict[tuple[int, int], str], levels: int, path: list[tuple[str, str]]) -> dict[int, list[tuple[str, str]]]:
    """For each leaf the digests left and right of it and of its ancestors, then ``path``, that of the top node."""
    rest = {(levels, 0): path}
    for level, place in reversed(nodes):  # labels went in in ascending order
        if level == levels:
            continue
        first = place - place % RUN
        run = [nodes[level, i] for i in range(first, first + RUN) if (level, i) in nodes]
        rest[level, place] = [("".join(run[:place - first]), "".join(run[place - first + 1:])), *rest[level + 1, place // RUN]]
    return {place: found for (level, place), found in rest.items() if not level}


def _in_order(block: pa.Table, most: int) -> tuple[pa.Table, int]:
    """A block's rows by place, and its levels."""
    block = block.take(pa.array(np.argsort(block["place"].to_numpy())))
    return block, min(most, height(block["n"][0].as_py()))


def _blocks(nodes: DataFrame, most: int) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("place") / RUN ** most).cast("long").alias("block"))


def climb(leaves: DataFrame, most: int) -> list[DataFrame]:
    """``tree, n, place, digest`` of the leaves, of the tops of their blocks, and so on up to one node per tree."""
    def top(key: tuple, block: pa.Table) -> pa.Table:
        block, levels = _in_order(block, most)
        digest = send_up(block["digest"].to_pylist(), levels)[levels, 0]
        n = -(-block["n"][0].as_py() // RUN ** most)
        return pa.table({"tree": [key[0].as_py()], "n": [n], "place": [key[1].as_py()], "digest": [digest]})

    stages = [leaves.select("tree", "n", "place", "digest")]
    while True:
        stages.append(stored(_blocks(stages[-1], most).applyInArrow(top, "tree string, n bigint, place bigint, digest string"), "manifest-nodes"))
        if stages[-1].where("n > 1").isEmpty():
            return stages


def descend(stages: list[DataFrame], paths: DataFrame, most: int) -> DataFrame:
    """``tree, place, path`` of the nodes of the first stage from those of the last."""
    def pass_on(key: tuple, block: pa.Table, path: pa.Table) -> pa.Table:
        block, levels = _in_order(block, most)
        found = send_down(send_up(block["digest"].to_pylist(), levels), levels, [(p["left"], p["right"]) for p in path["path"][0].as_py()])
        sides = [[{"left": a, "right": b} for a, b in found[i]] for i in range(len(block))]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": block["tree"], "place": block["place"], "path": pa.array(sides, kind)})

    for nodes in reversed(stages[:-1]):
        paths = stored(_blocks(nodes, most).cogroup(paths.groupBy("tree", "place")).applyInArrow(pass_on, f"tree string, place bigint, path {PATH}"),
                       "manifest-paths")
    return paths


def manifest(rows: DataFrame, most: int = BLOCK_LEVELS) -> DataFrame:
    """``id, leaf, subroot, root, proof_sha256, folded_root, verified`` of leaves (``id, source, leaf, seen``).

    ``leaf`` is the digest of a row as it was recorded. ``seen`` is that of the row as it is found now, NULL if it was
    not looked at again; ``folded_root`` is worked out from it and the recorded siblings, and ``verified`` tells
    whether it is the root. A NULL source is one of its own and comes first. Rows of a source are ordered by id (NULL
    first), rows that repeat an id by their digests. An empty table has no root and gives no rows. A task holds
    subtrees of ``most`` levels.
    """
    leaves = stored(rows.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("tree"), "id", F.col("leaf").alias("digest"), "seen"), "leaves")
    placed = stored(with_places(leaves, ["id", "digest", "seen"]), "leaves")
    stages = climb(placed, most)
    tops = stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = stored(with_places(tops, ["source"]), "sources")
    over = climb(sources, most)
    start = over[-1].select("tree", "place", F.array().cast(PATH).alias("path"))
    root = over[-1].select(F.col("tree"), F.col("digest").alias("root"))  # one row
    of_source = (descend(over, start, most).join(sources, ["tree", "place"]).join(root, "tree")
                 .select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root"))
    of_source = stored(of_source, "sources")
    upper = descend(stages[1:], of_source.select("tree", "place", "path"), most)
    of_block = upper.join(of_source.select("tree", "subroot", "root"), "tree")

    def prove(key: tuple, block: pa.Table, top: pa.Table) -> pa.Table:
        block, levels = _in_order(block, most)
        recorded, seen = block["digest"].to_pylist(), block["seen"].to_pylist()
        above, root = [(p["left"], p["right"]) for p in top["path"][0].as_py()], top["root"][0].as_py()
        path_of = send_down(send_up(recorded, levels), levels, above)
        proofs, folded = [], []
        for i, leaf in enumerate(recorded):
            proofs.append(digest_of("".join(side for pair in path_of[i] for side in pair)))
            digest = seen[i] or leaf
            for left, right in path_of[i]:
                digest = digest_of(left + digest + right)
            folded.append(digest)
        same = lambda name: pa.array([top[name][0].as_py()] * len(block), pa.string())
        return pa.table({"id": block["id"], "leaf": block["digest"], "subroot": same("subroot"), "root": same("root"),
                         "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    return _blocks(placed, most).cogroup(of_block.groupBy("tree", "place")).applyInArrow(
        prove, f"id {rows.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each written with its length in bytes, so that different rows never read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def audited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and whether it notices that a fifth of them were changed to lower case since."""
    docs = read_corpus(spark, data_dir, "documents")
    row = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    changed = F.when(F.col("text").isNotNull(), ascii_lower(F.col("text")))
    checked = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select(F.col("doc_id").alias("id"), "source", row(F.col("text")).alias("leaf"), F.when(checked, row(changed)).alias("seen"))
    return manifest(leaves).withColumnRenamed("id", "doc_id")
