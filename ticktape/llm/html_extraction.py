"""Main text of web pages, found by differencing pages with like URLs.

Pages of a site share their frame. Pages of a host are put in order of their path, where copies
and near copies in a row form a group. Each page is aligned with the nearest pages of different
content before and behind it; lines that it shares with the one whose path is most alike are the frame.
Articles may quote each other, so a line of an article is only part of the frame if both pages have it
and most pages of the host do.
"""

from __future__ import annotations

import os
import pickle
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.html_text import Line, common_lines, page_lines
from ticktape.llm.neighbours import slab_cuts
from ticktape.llm.tables import read_corpus, stored
from ticktape.llm.url_filter import host_and_path

#: Pages that have this share of their text in common are near copies.
NEAR = 0.8


class Page(NamedTuple):
    """``keys``: what lines are aligned by. ``sizes``: the length of each line that counts as content, else 0.
    ``roots``: the lines inside an article."""

    host: str
    path: str
    keys: list[int]
    sizes: list[int]
    roots: list[int]


def line_facts(lines: list[Line]) -> tuple[list[int], list[int], list[int]]:
    """``keys, sizes, roots`` of a page. Lines are aligned by their text, or for parts that the markup sets
    apart (whose text rotates from page to page) by their place. An article is the content where there is one."""
    keys = [int.from_bytes(blake2b((x.slot if x.furniture else "\n" + x.text).encode(), digest_size=7).digest()) for x in lines]
    roots = [i for i, x in enumerate(lines) if x.root and not x.furniture]
    content = set(roots) or {i for i, x in enumerate(lines) if not x.furniture}
    return keys, [len(x.text) if i in content else 0 for i, x in enumerate(lines)], roots


def main_text(lines: list[Line], frame: set[int]) -> str:
    """The lines that are not in the frame. Parts that the markup sets apart go even without a page to compare.
    A page that has nothing else keeps its frame."""
    own = [(i, x.text) for i, x in enumerate(lines) if not x.furniture]
    return " ".join([t for i, t in own if i not in frame] or [t for _, t in own])


def near_copies(a: Page, b: Page) -> bool:
    """Whether two pages have most of their content in common."""
    theirs = {k for k, n in zip(b.keys, b.sizes) if n}
    common = sum(n for k, n in zip(a.keys, a.sizes) if n and k in theirs)
    return common >= NEAR * max(sum(a.sizes), sum(b.sizes))


#: A page and the nearest page of different content beyond it.
Edge = tuple[Page, Page | None]


def other_content(pages: list[Page], edge: Edge | None) -> list[Page | None]:
    """For each page, the nearest of different content before it on its host. ``edge`` is what comes before them all."""
    found = []
    for page in pages:
        if edge is None or edge[0].host != page.host:
            other = None
        else:
            other = edge[1] if near_copies(*sorted((edge[0], page))) else edge[0]
        found.append(other)
        edge = page, other
    return found


def frame_lines(page: Page, before: Page | None, behind: Page | None) -> tuple[list[int], list[int]]:
    """The lines outside an article shared with the page whose path is more alike (of equals, the one behind),
    and the lines of an article shared with both pages."""
    alike = lambda other: -1 if other is None else len(os.path.commonprefix([page.path, other.path]))
    near, far = (before, behind) if alike(before) > alike(behind) else (behind, before)
    if near is None:
        return [], []
    shared = {i for i, _ in common_lines(page.keys, near.keys)}
    quoted = shared.intersection(page.roots)
    both = quoted and far is not None and quoted.intersection(i for i, _ in common_lines(page.keys, far.keys))
    return sorted(shared - quoted), sorted(both or ())


def recurring_lines(quoted: DataFrame, lines: DataFrame) -> DataFrame:
    """``id, recurring``: those of the ``quoted`` lines (``id, host, at, key``) that most pages of their host have."""
    asked = quoted.select("host", "key").distinct()
    found = (lines.select("host", F.explode(F.array_distinct("keys")).alias("key")).join(asked, ["host", "key"], "left_semi")
             .groupBy("host", "key").agg(F.count("*").alias("n")))
    common = (found.join(lines.groupBy("host").agg(F.count("*").alias("pages")), "host").where(2 * F.col("n") > F.col("pages"))
              .select("host", "key"))
    return quoted.join(common, ["host", "key"]).groupBy("id").agg(F.collect_list("at").alias("recurring"))


def _pages(table: pa.Table) -> tuple[list, list[Page]]:
    rows = sorted(table.to_pylist(), key=lambda r: r["place"])
    return [r["id"] for r in rows], [Page(*(r[f] for f in Page._fields)) for r in rows]


def slab_ends(pages: list[Page]) -> tuple[Edge, Edge, bool]:
    """The first and last page of a slab, each with the nearest of different content inside the slab. If all pages
    are of one group (the third value), that lies beyond the other end."""
    before, behind = other_content(pages, None), other_content(pages[::-1], None)
    return (pages[0], behind[-1]), (pages[-1], before[-1]), pages[0].host == pages[-1].host and before[-1] is None


def _beyond(ends: dict[int, tuple]) -> dict[int, tuple[Edge | None, Edge | None]]:
    """For each slab, what comes before its first page and behind its last."""
    sides = []
    for order, near, far in ((sorted(ends), 0, 1), (sorted(ends, reverse=True), 1, 0)):
        edge, side = None, {}
        for slab in order:
            side[slab] = edge
            page, other = ends[slab][far]
            edge = page, other_content([ends[slab][near][0]], edge)[0] if ends[slab][2] else other
        sides.append(side)
    return {slab: (sides[0][slab], sides[1][slab]) for slab in ends}


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id, url, text`` of each row: the page's own text, its blocks joined by one space.

    A NULL or empty page has an empty text. Pages without a host are neighbours of each other.
    Ids must be distinct; a page whose id is NULL has no neighbour.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()

    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(line_facts(page_lines(x.as_py())) for x in batch["html"])) if len(batch) else ([], [], [])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "host", "path")),
                                              *(pa.array(x, pa.list_(t)) for x, t in zip(found, (pa.int64(), pa.int32(), pa.int32())))],
                                             ["id", "host", "path", "keys", "sizes", "roots"])

    host, path = host_and_path(F.coalesce("url", F.lit("")))
    lines = stored(rows.where("id IS NOT NULL").select("id", host.alias("host"), path.alias("path"), "html")
                   .mapInArrow(facts, f"id {kind}, host string, path string, keys array<bigint>, sizes array<int>, roots array<int>")
                   .where(F.size("keys") > 0)
                   .withColumn("place", F.concat_ws("\0", "host", "path", F.lpad(F.col("id").cast("string"), 20, "0"))), "page-lines")
    cuts = slab_cuts(lines, "place")

    @F.pandas_udf("int")
    def slab_of(places: pd.Series) -> pd.Series:
        return places.map(lambda place: bisect_right(cuts, place)).astype("int32")

    slabs = lines.withColumn("slab", slab_of("place")).groupBy("slab")

    def find_ends(table: pa.Table) -> pa.Table:
        return pa.table({"slab": table["slab"][:1], "ends": [pickle.dumps(slab_ends(_pages(table)[1]))]})

    ends = slabs.applyInArrow(find_ends, "slab int, ends binary").collect()  # four pages' keys for each slab
    beyond = _beyond({r.slab: pickle.loads(r.ends) for r in ends})

    def compare(table: pa.Table) -> pa.Table:
        ids, own = _pages(table)
        first, last = beyond[table["slab"][0].as_py()]
        found = [frame_lines(*x) for x in zip(own, other_content(own, first), other_content(own[::-1], last)[::-1])]
        frame, quoted = zip(*found)
        keys = [[page.keys[i] for i in at] for page, at in zip(own, quoted)]
        return pa.table([pa.array(ids, table.schema.field("id").type), pa.array([x.host for x in own]),
                         *(pa.array(x, pa.list_(t)) for x, t in ((frame, pa.int32()), (quoted, pa.int32()), (keys, pa.int64())))],
                        ["id", "host", "frame", "quoted", "quoted_keys"])

    frames = stored(slabs.applyInArrow(compare, f"id {kind}, host string, frame array<int>, quoted array<int>, quoted_keys array<bigint>"), "frames")
    quoted = stored(frames.select("id", "host", F.explode(F.arrays_zip("quoted", "quoted_keys")).alias("line"))
                    .select("id", "host", F.col("line.quoted").alias("at"), F.col("line.quoted_keys").alias("key")), "quoted-lines")
    frames = (frames.select("id", "frame").join(recurring_lines(quoted, lines), "id", "left")
              .select("id", F.concat("frame", F.coalesce("recurring", F.array().cast("array<int>"))).alias("frame")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page_lines(x.as_py()), set(s.as_py() or ())) for x, s in zip(batch["html"], batch["frame"])]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])

    return rows.join(frames, "id", "left").mapInArrow(extract, f"id {kind}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    return (extract_text(read_corpus(spark, data_dir, "pages"))
            .select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars")))
