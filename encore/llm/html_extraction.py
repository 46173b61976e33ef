"""Main text of web pages, with a wrapper learned for each host.

The pages of a host are aligned by simple tree matching. Text that is the same
on all of them is template; slots whose text varies hold content. Parts that
are never main text (menus, adverts, forms, comments and the like) are left out
by their tags and names.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.html_tree import Element, Slot, align, merge, parse, slots, text_key, usual
from encore.llm.staging import staged
from encore.llm.url_filter import host_of

#: Text is taken for template only if at least this many pages of the host agree on it.
LEAST_PAGES = 5
#: So many pages are aligned before what few of them have is left out of the wrapper.
BLOCK_PAGES = 64
#: Share of a host's pages that show a template text. Blocks may miss it, so a text on 90 % of all pages always reaches this.
TEMPLATE_SHARE = 0.7
_NEVER = frozenset(
    "aside audio button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea title video".split()
)
_NEVER_NAMED = frozenset(
    "ad ads advert adverts advertisement sponsored promo nav navbar navigation menu breadcrumb breadcrumbs sidebar footer cookie cookies"
    " consent notice notices alert popup modal newsletter subscribe share social related comment comments respond replies search login".split()
)
_PAGE_HEAD = frozenset({"header", "banner", "masthead", "topbar"})
_MAIN = frozenset({"article", "main"})
_MAIN_NAMED = frozenset({"div", "section", "td"})


def _pack(slot: Slot) -> list:
    return [slot.tag, slot.names, slot.pages, slot.texts, slot.varies, [_pack(k) for k in slot.kids]]


def _unpack(packed: list) -> Slot:
    *own, kids = packed
    return Slot(*own, [_unpack(k) for k in kids])


@lru_cache(maxsize=1024)
def _wrapper(text: str) -> Slot:
    return _unpack(json.loads(text))


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrappers of each host from this task's pages, or from other tasks' wrappers if a row has one.

    Pages are aligned in blocks. A full block keeps only what half of its pages
    have, so a wrapper does not grow with the pages of its host. A block that is
    not full is a row of its own, for a later step to fill.
    """
    whole: dict[str, Slot] = {}
    block: dict[str, Slot] = {}

    def add(to: dict[str, Slot], host: str, slot: Slot) -> None:
        to[host] = merge(to[host], slot) if host in to else slot

    for batch in batches:
        for host, row in zip(batch.column(0).to_pylist(), batch.column(1)):
            if batch.schema.names[1] == "wrapper":
                page = _unpack(json.loads(row.as_py()))
            else:
                page = slots(parse(row.as_py()).elements[0])
            page.elements = []
            if page.pages >= BLOCK_PAGES:
                add(whole, host, page)
                continue
            add(block, host, page)
            if block[host].pages >= BLOCK_PAGES:
                full = block.pop(host)
                add(whole, host, usual(full, full.pages))
    rows = [*whole.items(), *block.items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([h for h, _ in rows], pa.string()), pa.array([json.dumps(_pack(s)) for _, s in rows], pa.string())], names=["host", "wrapper"]
    )


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host, from the rows of :func:`_learn`."""
    done: dict[str, Slot] = {}
    for batch in _learn(batches):
        for host, wrapper in zip(*(c.to_pylist() for c in batch.columns)):
            slot = _unpack(json.loads(wrapper))
            slot = usual(slot, slot.pages)
            done[host] = merge(done[host], slot) if host in done else slot
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(done), pa.string()), pa.array([json.dumps(_pack(s)) for s in done.values()], pa.string())], names=["host", "wrapper"]
    )


def learn_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """A wrapper (``host``, ``wrapper``) for each host, from all its pages.

    Each task merges its own pages first, so that a host with very many pages
    sends two short trees per task.
    """
    rows = pages.where(F.col(html_col).isNotNull()).select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    parts = rows.mapInArrow(_learn, "host string, wrapper string")
    return parts.repartition("host").mapInArrow(_finish, "host string, wrapper string")


def _varies(slot: Slot) -> bool:
    return slot.varies or any(map(_varies, slot.kids))


def _template(page: Slot, wrapper: Slot) -> set[int]:
    """Elements of the page whose text most pages of the host have at the same place."""
    least, found, work = max(LEAST_PAGES, TEMPLATE_SHARE * wrapper.pages), set(), [(page, wrapper)]
    while work:
        own, known = work.pop()
        constant = {key for key, pages in known.texts.items() if pages >= least}
        if constant:
            found.update(id(e) for e in own.elements if text_key(e.text) in constant)
        work += [(a, b) for a, b in align(own.kids, known.kids) if a and b]
    return found


def _content(elements: list[Element], template: set[int], whole: set[int]) -> set[int]:
    """Elements whose own text is main text; those in ``whole`` enclose it and are not judged by name."""
    out, main = {id(elements[0])}, set()
    keep = set(out)
    for node in elements[1:]:
        at = id(node.parent)
        if at not in out:
            continue
        words = set(node.names.split())
        pieces = set(re.split(r"[^a-z0-9]+", node.names)) if node.names else words
        in_main = at in main
        head = node.tag == "header" or pieces & _PAGE_HEAD and id(node) not in whole
        if node.tag in _NEVER or (node.tag == "form" or pieces & _NEVER_NAMED) and id(node) not in whole or head and not in_main:
            continue
        out.add(id(node))
        if in_main or node.tag in _MAIN or node.tag in _MAIN_NAMED and "main" in words:
            main.add(id(node))
        if id(node) not in template:
            keep.add(id(node))
    return keep & main if main else keep


def _enclosing(elements: list[Element]) -> set[int]:
    """The page's outer elements: its body, main parts, and all around a main part or first heading."""
    out: set[int] = set()
    for node in elements:
        if node.tag in ("html", "body", "article", "main"):
            out.add(id(node))
        if node.tag in ("main", "h1"):
            around = node.parent
            while around is not None and id(around) not in out:
                out.add(id(around))
                around = around.parent
    return out


def _largest(elements: list[Element]) -> set[int]:
    """Elements that hold over half of the page's text."""
    size = {id(node): len(node.text) for node in elements}
    for node in reversed(elements[1:]):  # children before their parents
        size[id(node.parent)] += size[id(node)]
    return {at for at, n in size.items() if 2 * n > size[id(elements[0])]}


def main_text(html: str, wrapper: Slot | None) -> str:
    """The page's content blocks, one per line.

    Parts named like a menu, notice or the like are left out unless they enclose
    the page's main part. If nothing is left, parts with most of the text stay.
    """
    page = parse(html)
    usable = wrapper is not None and wrapper.pages >= LEAST_PAGES and _varies(wrapper)
    template = _template(slots(page.elements[0]), wrapper) if usable else set()
    whole = _enclosing(page.elements)
    return _joined(page.parts, _content(page.elements, template, whole)) or _joined(
        page.parts, _content(page.elements, template, whole | _largest(page.elements))
    )


def _joined(parts: list[tuple[Element, str] | None], keep: set[int]) -> str:
    """The text of the kept elements: a line for each block, with single spaces."""
    blocks, block = [], []
    for part in [*parts, None]:
        if part is not None:
            if id(part[0]) in keep:
                block.append(part[1])
        elif block:
            line = " ".join("".join(block).split())
            if line:
                blocks.append(line)
            block = []
    return "\n".join(blocks)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            main_text(html.as_py() or "", _wrapper(known) if known else None)
            for html, known in zip(batch.column(2), batch.column(3).to_pylist())
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, ``url`` and main ``text`` of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds in page order. A NULL or empty
    page has an empty text. Pages without a host share one wrapper. A host with
    few pages, or with copies of one page only, is judged by tags and names alone.
    """
    wrappers = staged(learn_wrappers(pages, url_col, html_col), "wrappers")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host_of(F.col(url_col)).alias("_host"))
    joined = rows.join(wrappers, rows["_host"] == wrappers["host"], "left").select("id", "url", "html", "wrapper")
    return joined.mapInArrow(_extract, "id long, url string, text string").select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
