"""The main text of web pages, by wrappers learned from each site.

The pages of a host are made from a few templates. Their trees are aligned with the host's
most usual one. A slot of that tree whose text comes back on pages about other things is
template; slots that vary are content. What a site varies beside its articles, like adverts,
is told by its markup. So is what an article element holds: a line that many articles share is
still part of each.

Alignment depends on a page's elements only, not on its texts. So each different build of a
host is aligned once, and what the slots hold is counted by Spark, however many pages a host has.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.llm.page_tree import Node, aligned, from_outline, outline, parse, text_hash
from roastline.llm.storage import store

OUTLINE = "host string, build string, texts array<bigint>, topic bigint"


def host_of(url: Column) -> Column:
    """The host that a URL names, or null."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


_tree = lru_cache(maxsize=1024)(from_outline)


def _outlines(batches):
    """Each page's build, a hash for each slot's text, and that of the longest as its topic."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0), batch.column(1)):
            tree, texts = parse(page.as_py())
            slots = ["\n".join([texts[k] for k in leaf.blocks]) for leaf in tree.leaves()]
            rows.append({"host": host.as_py(), "build": outline(tree), "texts": [text_hash(s) for s in slots],
                         "topic": text_hash(max(slots, key=len))})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("host", pa.string()), ("build", pa.string()), ("texts", pa.list_(pa.int64())), ("topic", pa.int64())]))


def _slots(build: str, usual: str) -> list[int | None]:
    """For each leaf of a build, the leaf of the host's usual build that it is aligned with."""
    tree, wrapper = _tree(build), _tree(usual)
    number = {id(leaf): k for k, leaf in enumerate(wrapper.leaves())}
    slot = {id(leaf): number.get(id(other)) for leaf, other in aligned(tree, wrapper)[1]}
    return [slot.get(id(leaf)) for leaf in tree.leaves()]


def induce_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per host: its usual ``build`` and the slots of it that are ``template``.

    A slot is template if most pages of the host show a text there that also stands on a page
    with another topic, the topic being the page's longest text. So copies of one page, and hosts
    with a single page, teach nothing.
    """
    seen = store(pages.select(host_of(F.col(url_col)).alias("host"), html_col).where("host IS NOT NULL")
                 .mapInArrow(_outlines, OUTLINE))
    builds = seen.groupBy("host", "build").agg(F.count("*").alias("n"))
    usual = builds.groupBy("host").agg(F.max(F.struct("n", "build"))["build"].alias("usual"))

    def align_builds(batches):
        for batch in batches:
            found = [_slots(b.as_py(), u.as_py()) for b, u in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.list_(pa.int32()))],
                                             ["host", "build", "slots"])

    slots = builds.select("host", "build").join(usual, "host").select("host", "build", "usual") \
        .mapInArrow(align_builds, "host string, build string, slots array<int>")
    shown = seen.join(slots, ["host", "build"]).select(
        "host", "topic", F.inline(F.arrays_zip("slots", "texts"))).where("slots IS NOT NULL")
    texts = shown.groupBy("host", "slots", "texts").agg(
        F.count("*").alias("n"), (F.min("topic") < F.max("topic")).alias("shared"))
    template = texts.groupBy("host", "slots").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("shared"), F.col("n")).otherwise(0)).alias("shared")) \
        .where("2 * shared > n").groupBy("host").agg(F.sort_array(F.collect_list("slots")).alias("template"))
    return usual.join(template, "host", "left").select(
        "host", F.col("usual").alias("build"), F.coalesce("template", F.array().cast("array<int>")).alias("template"))


def main_text(page: str | None, build: str | None = None, template: list[int] | None = None) -> tuple[str, int]:
    """A page's content by its host's wrapper, and how many texts the wrapper took out."""
    tree, texts = parse(page)
    left: list[Node] = tree.leaves()
    if template:
        wrapper = _tree(build)
        fixed = {id(leaf) for k, leaf in enumerate(wrapper.leaves()) if k in set(template)}
        taken = {id(leaf) for leaf, slot in aligned(tree, wrapper)[1] if id(slot) in fixed and not leaf.article}
        left = [leaf for leaf in left if id(leaf) not in taken]
    blocks = sorted(k for leaf in left if not leaf.aside for k in leaf.blocks)
    return "\n\n".join([texts[k] for k in blocks]), len(texts) - sum(len(leaf.blocks) for leaf in left)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id, url, text, n_template``.

    ``text`` holds the article's blocks in page order, joined by an empty line, with character
    references decoded and white space made single. ``n_template`` counts the blocks that the
    host's wrapper took out; what is left and stands in menus, headers, footers, forms, adverts,
    comments and the like by its markup is left out as well. A page that is null or has no such
    text gives an empty one. A page whose URL is null or names no host is judged by its markup
    alone. Rows that repeat a page give the same text each; an empty table gives an empty result.
    """
    wrappers = store(induce_wrappers(pages, url_col, html_col))
    kind = pages.schema[id_col].dataType.simpleString()

    def extract(batches):
        for batch in batches:
            found = [main_text(*(c.as_py() for c in row)) for row in zip(*batch.columns[2:])]
            texts, taken = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(taken, pa.int32())],
                ["page_id", "url", "text", "n_template"])

    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host_of(F.col(url_col)).alias("host")) \
        .join(wrappers, "host", "left").select("page_id", "url", "html", "build", "template") \
        .mapInArrow(extract, f"page_id {kind}, url string, text string, n_template int")
