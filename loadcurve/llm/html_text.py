"""Main text of web pages by tag-path ratios.

Text nodes that share a root-to-leaf tag path play the same part in a page.
Each path gets the text length and punctuation of its nodes; long, punctuated
paths are prose, short ones are links and labels. Smoothed over neighbouring
nodes and set against the page's own mean, the ratio selects the nodes that
mark the content, and the element holding them gives the whole article. Outside
it, a page without an article element loses only blocks that are nothing but links.
A name like that of a menu or an advert lowers the ratio of what a block holds;
headings and words inside a line are never judged by their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*+>""", re.S
)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
LINK = re.compile(r"(?:^|\s)href\s*=", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？¿¡«»\"“”]")

# Elements whose text is never part of an article.
SKIPPED = frozenset("head nav footer aside form script style noscript textarea template button select menu dialog svg iframe object".split())
# Words in a class, id or role that name such a part, and what is left of the ratio of its text.
PARTS = re.compile(
    r"(?:^|\s)(?!(?:has|with|without|no)[_-])(?:[^\s_-]+[_-])*(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|cookies?|consent|notices?|"
    r"alert|pop-?up|modal|newsletter|subscribe|share|social|related|comments?|respond|disqus|footer|header|masthead|complementary|contentinfo)"
    r"(?:$|[\s_-])",
    re.I,
)
PART_WEIGHT = 0.1
# Elements nested deeper than this stand beside each other, as in browsers.
MOST_DEPTH = 512
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that hold text up to their own end tag, whatever it looks like.
RAW = frozenset(["script", "style", "title", "textarea", "noscript", "iframe"])
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol p pre section summary table tr ul".split()
)
# A new element of these kinds ends an open one of the same kind.
REPEATED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("article main section div body table td html".split())


class _Element:
    __slots__ = ("name", "parent", "path", "depth", "heading", "part", "skipped", "article", "linked")

    def __init__(self, name: str, parent: "_Element | None", paths: dict[tuple, int], attributes: str = ""):
        self.name, self.parent = name, parent
        self.depth = parent.depth + 1 if parent else 0
        self.heading = name in HEADINGS or bool(parent and parent.heading)
        self.article = name in ("article", "main") or bool(parent and parent.article)
        # A block inside a link counts as text, so that a link without an end tag hides nothing; so do headings and named places.
        link = name == "a" and (not attributes.strip() or bool(LINK.search(attributes))) and not self.heading
        self.linked = name not in BLOCKS and (link or bool(parent and parent.linked))
        self.skipped = bool(parent and parent.skipped) or name in SKIPPED or (name == "header" and not self.article)
        self.part = bool(parent and parent.part)
        if not self.skipped and attributes and name not in ("html", "body"):
            self.skipped = bool(HIDDEN.search(attributes))
            if name in BLOCKS and not self.heading:
                named = " ".join(filter(None, (x for m in NAMED.findall(attributes) for x in m)))
                self.part = self.part or bool(named and PARTS.search(named))
        # Elements with the same names from the root down share a number; named parts have paths of their own.
        self.path = paths.setdefault((parent.path if parent else None, name, self.part), len(paths))


def text_blocks(html: str) -> list[tuple[_Element, str, bool]]:
    """The page's text outside menu, form and similar elements, one entry per block: its element, the text, and
    whether any word of it stands outside links."""
    blocks: list[tuple[_Element, str, bool]] = []
    parts: list[str] = []
    paths: dict[tuple, int] = {}
    here = owner = _Element("html", None, paths)
    worded = False

    def add(text: str) -> None:
        nonlocal owner, worded
        if not parts:
            owner, worded = here, False
        parts.append(text)
        worded = worded or (not here.linked and any(map(str.isalnum, unescape(text))))

    def flush() -> None:
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            blocks.append((owner, text, worded))
        parts.clear()

    at = 0
    while tag := TAG.search(html, at):
        if tag.start() > at and not here.skipped:
            add(html[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in BLOCKS:
            flush()
        elif parts and name in ("br", "td", "th"):
            parts.append(" ")
        if tag[1]:
            found = here
            while found and found.name != name:
                found = found.parent
            if found and found.parent:
                here = found.parent
        elif name not in VOID and name != "html":
            if name in REPEATED:
                found = here
                while found and found.name not in REPEATED[name] and found.name not in CONTAINERS and found.name not in ("ul", "ol"):
                    found = found.parent
                if found and found.name in REPEATED[name]:
                    here = found.parent
            if name in RAW:
                end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
                at = end.start() if end else len(html)
            if not tag[3].endswith("/"):
                here = _Element(name, here if here.depth < MOST_DEPTH else here.parent, paths, tag[3])
    if at < len(html) and not here.skipped:
        add(html[at:])
    flush()
    return blocks


def _container(element: _Element) -> _Element:
    while element.name not in CONTAINERS:
        element = element.parent
    return element


def _held(amounts: Iterable[tuple[_Element, int]]) -> dict[_Element, int]:
    """What every element holds, the elements in it included."""
    held: dict[_Element, int] = {}
    for element, amount in amounts:
        held[element] = held.get(element, 0) + amount
    for element in list(held):
        while (element := element.parent) and element not in held:
            held[element] = 0
    for element in sorted(held, key=lambda e: -e.depth):
        if element.parent:
            held[element.parent] += held[element]
    return held


def _content_element(blocks: list[tuple[_Element, str, bool]], marked: list[_Element]) -> _Element:
    """The smallest container of all ``marked`` elements and of the headings and short blocks beside them."""
    held = _held((element, 1) for element in marked)
    chosen = max((e for e, n in held.items() if n == len(marked) and e.name in CONTAINERS), key=lambda e: e.depth)
    homes = {_container(element) for element, _, worded in blocks if worded}
    outer = chosen
    while outer := outer.parent:
        if outer in homes:
            chosen = outer
    return chosen


def main_text(html: str | None, share: float = 0.5) -> str:
    """The article of a page, its blocks joined by newlines; empty if there is none.

    ``share`` is the part of the page's mean ratio that a node needs to mark
    content, and that text in a part named like a menu, an advert or comments needs
    to stay; a page without such nodes has no text. Character references are decoded and white space inside a block
    becomes one space. Every block of the chosen element stays, short ones too.
    An article element that has most of the content is taken alone. On other pages
    all headings and texts stay, and only lists of links apart from the content go.
    """
    blocks = text_blocks(html or "")
    if not blocks:
        return ""
    totals: dict[int, list[int]] = {}
    for element, text, _ in blocks:
        seen = totals.setdefault(element.path, [0, 0, 0])
        seen[0] += len(text)
        seen[1] += len(PUNCTUATION.findall(text))
        seen[2] += 1
    ratio = {path: (chars + 10 * marks) / nodes for path, (chars, marks, nodes) in totals.items()}
    raw = [ratio[element.path] for element, *_ in blocks]
    padded = [raw[0], *raw, raw[-1]]
    smooth = [(a + 2 * b + c) / 4 for a, b, c in zip(padded, raw, padded[2:])]
    least = share * sum(smooth) / len(smooth)
    if not all(element.part for element, *_ in blocks):
        fused = [score * PART_WEIGHT if element.part else score for (element, *_), score in zip(blocks, smooth)]
        kept = [i for i, (element, *_) in enumerate(blocks) if not element.part or fused[i] >= least]
        blocks, smooth = [blocks[i] for i in kept], [fused[i] for i in kept]
    weight = _held((element, len(text)) for (element, text, _), score in zip(blocks, smooth) if score >= least)
    if not weight:
        return ""
    most = max(weight.values())
    # The innermost container of most of the marked text shows whether an article has it; that is taken whole.
    chosen = max((e for e, n in weight.items() if n >= 0.8 * most and e.name in CONTAINERS), key=lambda e: e.depth)
    outer = chosen
    while outer:
        if outer.name in ("article", "main"):
            chosen = outer
        outer = outer.parent
    if not chosen.article:
        marked = [element for (element, _, worded), score in zip(blocks, smooth) if worded and score >= least]
        chosen = _content_element(blocks, marked or [element for element, *_ in blocks])

    known: dict[_Element | None, bool] = {None: False, chosen: True}

    def inside(element: _Element) -> bool:
        passed = []
        while element not in known:
            passed.append(element)
            element = element.parent
        known.update(dict.fromkeys(passed, known[element]))
        return known[element]

    return "\n".join(text for element, text, worded in blocks if inside(element) or (worded and not chosen.article))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``; NULL or empty html gives an empty text."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extracted, f"page_id {kind}, url string, text string")
