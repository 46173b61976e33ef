"""Web pages as small trees, and their alignment by simple tree matching."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW = frozenset({"script", "style"})
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Open elements that a start tag ends, by tag.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}
_PARAGRAPH_STAYS_OPEN = BLOCKS - {"body", "caption", "html", "tbody", "td", "tfoot", "th", "thead", "tr"}
#: Elements nested deeper are aligned as children of their ancestor at this depth.
DEEPEST = 100
_NUMBER = re.compile(r"\d+")


@dataclass
class Element:
    """An element of a page: its tag, its class, id and role, the element around it, its children and own text."""

    tag: str
    names: str = ""
    parent: Element | None = None
    kids: list[Element] = field(default_factory=list)
    text: str = ""


@dataclass
class Page:
    """A parsed page: its elements and its text in page order, with None where a block begins or ends."""

    elements: list[Element]
    parts: list[tuple[Element, str] | None]


@dataclass
class Slot:
    """A place in the aligned trees of several pages.

    Neighbouring elements with one tag and name share a slot. ``texts`` holds the
    number of pages on which each text stands there; long texts by a digest.
    """

    tag: str
    names: str
    pages: int = 1
    texts: dict[str, int] = field(default_factory=dict)
    varies: bool = False
    kids: list[Slot] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)

    @property
    def label(self) -> tuple[str, str]:
        return self.tag, self.names


def parse(html: str) -> Page:
    """Read a page leniently: unclosed and stray tags are allowed. Scripts and styles hold no text."""
    root = Element("")
    stack, elements, parts, at = [root], [root], [], 0
    while True:
        m = _MARKUP.search(html, at)
        chunk = html[at : m.start() if m else len(html)]
        if chunk and not chunk.isspace():
            text = unescape(chunk) if "&" in chunk else chunk
            parts.append((stack[-1], text))
            stack[-1].text += text
        elif chunk:
            parts.append((stack[-1], " "))
        if m is None:
            return Page(elements, parts)
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in BLOCKS:
            parts.append(None)
        elif tag == "br":
            parts.append((stack[-1], " "))
        if m[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        ends = _ENDS.get(tag) or ({"p"} if tag in _PARAGRAPH_STAYS_OPEN else ())
        for depth in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[depth].tag in ends:
                del stack[depth:]
                break
            if stack[depth].tag in BLOCKS and stack[depth].tag != "p":
                break
        names = " ".join(sorted(a or b or c for a, b, c in _NAMES.findall(m[3]))).lower() if "=" in m[3] else ""
        node = Element(tag, names, stack[-1])
        elements.append(node)
        stack[min(len(stack) - 1, DEEPEST)].kids.append(node)
        if tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in _VOID and not m[3].endswith("/"):
            stack.append(node)


def text_key(text: str) -> str:
    """What stands for an element's text in a slot: white space does not matter."""
    text = " ".join(text.split())
    return text if len(text) <= 32 else hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


def slots(element: Element) -> Slot:
    """The slots of one page. Numbers in names are left out, as they tell pages apart, not places."""
    key = text_key(element.text)
    slot = Slot(element.tag, _NUMBER.sub("", element.names), texts={key: 1} if key else {}, elements=[element])
    for kid in element.kids:
        own = slots(kid)
        if slot.kids and slot.kids[-1].label == own.label:
            slot.kids[-1] = merge(slot.kids[-1], own, max)
        else:
            slot.kids.append(own)
    return slot


def _matching(a: Slot, b: Slot) -> int:
    """Simple tree matching: the most slot pairs that an order-preserving match can have."""
    if a.label != b.label:
        return 0
    return 1 + (_table(a.kids, b.kids)[-1][-1] if a.kids and b.kids else 0)


def _table(a: list[Slot], b: list[Slot]) -> list[list[int]]:
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + _matching(x, y))
    return best


def align(a: list[Slot], b: list[Slot]) -> list[tuple[Slot | None, Slot | None]]:
    """Children of two matched slots side by side; None where one has no partner."""
    if [x.label for x in a] == [y.label for y in b]:
        return list(zip(a, b))
    best, i, j, out = _table(a, b), len(a), len(b), []
    while i or j:
        if i and best[i][j] == best[i - 1][j]:
            i -= 1
            out.append((a[i], None))
        elif j and best[i][j] == best[i][j - 1]:
            j -= 1
            out.append((None, b[j]))
        else:
            i, j = i - 1, j - 1
            out.append((a[i], b[j]))
    return out[::-1]


def merge(a: Slot, b: Slot, count: Callable[[int, int], int] = int.__add__) -> Slot:
    """One tree for both. Pages are added up, or with ``count=max`` taken for the same page."""
    texts = dict(a.texts)
    for key, pages in b.texts.items():
        texts[key] = count(texts.get(key, 0), pages)
    kids = [merge(x, y, count) if x and y else x or y for x, y in align(a.kids, b.kids)]
    return Slot(a.tag, a.names, count(a.pages, b.pages), texts, a.varies or b.varies, kids, a.elements + b.elements)


def usual(slot: Slot, pages: int) -> Slot:
    """The slots and texts that at least half of ``pages`` have; a slot that loses a text varies."""
    texts = {key: n for key, n in slot.texts.items() if 2 * n >= pages}
    kids = [usual(kid, pages) for kid in slot.kids if 2 * kid.pages >= pages]
    varies = slot.varies or len(texts) < len(slot.texts) or len(kids) < len(slot.kids)
    return Slot(slot.tag, slot.names, slot.pages, texts, varies, kids)
