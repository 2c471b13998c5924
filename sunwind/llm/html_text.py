"""The main text of web pages, from the tags of a page and the style tree of its site.

Each page is parsed once.  What its tags or names plainly set apart (menus,
scripts, adverts) goes at once.  Other branches go only when two of three
signs agree, so that neither a class name nor a recurring heading costs text:

* **name**: a word in a class, id or role that is usual for page furniture;
* **form**: controls, or text that is mostly links;
* **site**: little importance in the style tree of the host.

The style tree merges the branches of a host's pages by their path of tags and
classes.  A node's importance combines the entropy of its presentations (the
tags inside) with that of its contents.  Boilerplate without a telling name or
form goes by the tree alone: where a whole branch has little importance and
the same content on three different pages or more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sunwind.llm.common import beside, stored

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold a part of a page as a whole.
_HOLDERS = frozenset("address blockquote center details div dl figure header hgroup ol section table ul".split())
_NEVER = frozenset(
    "script style head title noscript template iframe object svg canvas math audio video nav footer aside form button select"
    " option textarea input label dialog menu".split()
)
#: Words in a class, id or role that are usual for branches outside the article.
_MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored sponsors promo promotion promoted nav navbar navigation"
    " menu menus breadcrumb breadcrumbs sidebar aside footer copyright notice notices cookie cookies consent gdpr alert banner"
    " newsletter subscribe subscription signup login search share sharing social related recommended recommendations popular"
    " trending popup modal overlay widget widgets toolbar pager pagination complementary contentinfo dialog disclaimer skip"
    " hidden".split()
)
#: Words that only say where or how a branch is shown.
_LAYOUT = frozenset("area bar block bottom box button buttons container inner left link links list outer panel right slot top wrap wrapper".split())
_COMMENTS = frozenset("comment comments commentlist disqus".split())
#: Words for comments that are also usual for parts of an article.
_MAYBE_COMMENTS = frozenset("respond reply replies reviews discussion".split())
_PAGE_HEAD = frozenset("header masthead topbar".split())
_CONTROLS = frozenset("button form input select textarea".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that matter even without attributes.
_TELLING = _NEVER | {"article", "main", "html", "body", "header"}
#: Elements that a new one of the same kind ends, up to the nearest element that can hold both.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_ARTICLE, _CUT, _CUT_ALL = 1, 2, 3
_NO_BRANCH = -1
_OUTSIDE = ("", "", 0, _NO_BRANCH, False, _NO_BRANCH)


def _words(name: str | None) -> set[str]:
    return {word.lower() for word in _NAME_PARTS.findall(name or "")}


@dataclass
class Branch:
    """A part of a page that may not belong to the article."""

    node: str
    named: bool
    tags: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    linked: int = 0
    controls: bool = False
    above: int = _NO_BRANCH
    only_headings: bool = True

    @property
    def formed(self) -> bool:
        return self.controls or 2 * self.linked >= sum(map(len, self.texts))


class PageReader(HTMLParser):
    """Collects a page's text ``blocks`` as (in article, number of the doubtful branch, innermost whole branch, text).

    ``branches`` are the doubtful ones, ``wholes`` those of all elements that hold others.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int, int, bool, int]] = []  # tag, style, state of what is inside, branch, in a link, whole
        self.blocks: list[tuple[bool, int, int, str]] = []
        self.branches: list[Branch] = []
        self.wholes: list[Branch] = []
        self.whole_numbers: dict[tuple[int, str], int] = {}
        self.numbers: dict[tuple[str, bool], int] = {}
        self.parts: list[str] = []
        self.linked = 0
        self.place: tuple[bool, int, int] = (False, _NO_BRANCH, _NO_BRANCH)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _ENDS:
            same, holders = _ENDS[tag]
            self._end_nearest(same, holders)
        if tag in _BLOCKS:
            self._finish_block()
            self._end_nearest({"p"}, {"button", "table", "td", "th", "article", "main", "div", "section"})
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        _, _, above, branch, linked, whole = self.open[-1] if self.open else _OUTSIDE
        if branch != _NO_BRANCH:
            self.branches[branch].tags.append(tag)
            self.branches[branch].controls |= tag in _CONTROLS
        if whole != _NO_BRANCH:
            self.wholes[whole].tags.append(tag)
        if tag in _VOID:
            return
        values = dict(attrs)
        style = f"{tag}.{'.'.join(sorted((values.get('class') or '').split()))}" if values.get("class") else tag
        state, doubtful = self._state(tag, values, above) if attrs or tag in _TELLING else (above, False)
        if state == _ARTICLE != above:
            branch = whole = _NO_BRANCH
        elif tag in _HOLDERS and state < _CUT:
            whole = self._whole(whole, style)
        self.open.append((tag, style, state, branch, linked or tag == "a", whole))
        if doubtful:
            self.open[-1] = (tag, style, state, self._branch(named=True), linked or tag == "a", whole)

    def _state(self, tag: str, values: dict, above: int) -> tuple[int, bool]:
        """What an element does to the text inside, and whether its names cast doubt on it."""
        names = [_words(name) for name in f"{values.get('class') or ''} {values.get('role') or ''}".split()]
        # An id is often made from a heading's text, so inside an article its words say little.
        ids = set() if tag in _HEADINGS else _words(values.get("id"))
        marks = ids.union(*names)
        if above == _CUT_ALL or tag not in ("html", "body") and marks & (_COMMENTS if above == _ARTICLE else _COMMENTS | _MAYBE_COMMENTS):
            return _CUT_ALL, False
        if tag in ("article", "main"):
            return _ARTICLE, False  # also inside an advert that was never closed
        if tag in ("html", "body"):
            return 0, False
        hides = "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in (values.get("style") or "").replace(" ", "")
        page_head = above != _ARTICLE and (tag == "header" or marks & _PAGE_HEAD)
        plain = any(words & _MARKS and words <= _MARKS | _LAYOUT for words in (names if above == _ARTICLE else [*names, ids]))
        if above == _CUT or tag in _NEVER or hides or page_head or plain:
            return _CUT, False
        return above, bool(marks & (_MARKS | _MAYBE_COMMENTS))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._finish_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def _end_nearest(self, same: set[str], holders: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in same:
                if self.open[i][0] in _BLOCKS:
                    self._finish_block()
                del self.open[i:]
                return
            if self.open[i][0] in holders:
                return

    def handle_data(self, data: str) -> None:
        _, _, state, branch, linked, whole = self.open[-1] if self.open else _OUTSIDE
        if state < _CUT:
            if not any(p != " " for p in self.parts):
                self.place = (state == _ARTICLE, branch, whole)
            self.parts.append(data)
            if linked:
                self.linked += len(data)

    def _branch(self, named: bool) -> int:
        """The number of the open element's branch; elements with the same path of tags and classes share one."""
        node = "/".join([style for tag, style, *_ in self.open if tag in _BLOCKS][-12:])
        number = self.numbers.setdefault((node, named), len(self.branches))
        if number == len(self.branches):
            self.branches.append(Branch(node, named))
        return number

    def _whole(self, above: int, style: str) -> int:
        """The number of the whole branch of a style below another; its elements on a page count together."""
        number = self.whole_numbers.setdefault((above, style), len(self.wholes))
        if number == len(self.wholes):
            path = self.wholes[above].node if above != _NO_BRANCH else "whole:"
            self.wholes.append(Branch(f"{path}/{style}", False, above=above))
        return number

    def _finish_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            article, branch, whole = self.place
            heading = bool(self.open) and self.open[-1][0] in _HEADINGS
            if branch == _NO_BRANCH and 2 * self.linked >= len(text) and not heading:
                branch = self._branch(named=False)
            if branch != _NO_BRANCH:
                self.branches[branch].texts.append(text)
                self.branches[branch].linked += self.linked
            self.blocks.append((article, branch, whole, text))
            while whole != _NO_BRANCH:
                self.wholes[whole].texts.append(text)
                self.wholes[whole].only_headings &= heading
                whole = self.wholes[whole].above
        self.parts, self.linked = [], 0


def read_page(html: str | None) -> tuple[list[tuple[int, int, str]], dict[int, Branch], list[Branch]]:
    """Doubtful branch, whole branch and text of each block that can be main text, the branches that only the site can judge, and all whole ones.

    Where a page has articles, only their blocks count.
    """
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader._finish_block()
    blocks = [block for block in reader.blocks if block[0]] or reader.blocks
    kept = [block[1:] for block in blocks if block[1] == _NO_BRANCH or not (reader.branches[block[1]].named and reader.branches[block[1]].formed)]
    return kept, {branch: reader.branches[branch] for branch, *_ in kept if branch != _NO_BRANCH}, reader.wholes


def page_blocks(html: str | None) -> list[str]:
    """The text blocks of a page, judged without its site."""
    return [text for *_, text in read_page(html)[0]]


def unimportant_nodes(branches: DataFrame, importance: float, damping: float = 0.9) -> DataFrame:
    """``host`` and ``node`` of the style nodes whose importance is below ``importance``.

    ``branches`` has ``host``, ``node``, ``page``, ``layout`` and ``content``.  Both
    entropies are shares of the most that a node's number of pages allows; the
    more presentations a node has, the more theirs counts.  A node on a single
    page is important.  Pages that share all undoubted text count as one, so that
    an article which a site serves many times stays content.
    """
    here = branches.select("host", "node", "page", "layout", "content").distinct()

    def entropy(column: str, name: str) -> DataFrame:
        counts = here.groupBy("host", "node", column).agg(F.count("*").alias("n"))
        total = F.sum("n")
        even = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
        return counts.groupBy("host", "node").agg(F.try_divide(even, F.log(total)).alias(name), F.count("*").alias(f"{name}_kinds"), total.alias(f"{name}_all"))

    both = entropy("layout", "shown").join(entropy("content", "said"), ["host", "node"])
    fade = F.pow(F.lit(damping), F.col("shown_kinds"))
    pages = here.groupBy("host", "node").agg(F.countDistinct("page").alias("pages")).where("pages > 1")
    combined = (1 - fade) * F.col("shown") + fade * F.col("said")
    return both.join(pages, ["host", "node"]).where(combined < importance).select("host", "node")


def digest(text: str) -> int:
    """A signed 64-bit digest of a text, the same in every process."""
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


_BLOCK_LIST = "array<struct<branches: array<int>, text: string>>"
_BRANCH_LIST = "array<struct<branch: int, node: string, whole: boolean, page: bigint, layout: bigint, content: bigint>>"


def described(html: str | None) -> tuple[list[dict], list[dict]]:
    """A page's blocks with the numbers of all branches they are in, and these branches as the style tree takes them.

    For whole branches, pages with the same longest block count as one: they are versions of one text.
    """
    found, doubtful, wholes = read_page(html)
    blocks, used = [], set()
    for branch, whole, text in found:
        inside = [branch] if branch != _NO_BRANCH else []
        while whole != _NO_BRANCH:
            used.add(whole)
            inside.append(-2 - whole)
            whole = wholes[whole].above
        blocks.append({"branches": inside, "text": text})
    page = digest("\n".join(text for branch, _, text in found if branch == _NO_BRANCH)) if doubtful else 0
    version = digest(max((text for *_, text in found), key=len)) if used else 0
    listed = [(i, b, False, page) for i, b in doubtful.items()]
    listed += [(-2 - i, wholes[i], True, version) for i in sorted(used) if not wholes[i].only_headings]
    return blocks, [
        {"branch": i, "node": b.node, "whole": whole, "page": of, "layout": digest(" ".join(b.tags)), "content": digest("\n".join(b.texts))}
        for i, b, whole, of in listed
    ]


def extract_text(pages: DataFrame, html: str = "html", url: str = "url", key: str = "page_id", importance: float = 0.2) -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` of every page.

    The text is that of the article, without menus, headers, footers,
    sidebars, notices, adverts, forms, comments and code.  White space inside
    a block becomes one space; blocks are joined by an empty line.  A null or
    empty page gives an empty text.  Repeated rows each get a row.  Branches
    that only the site can judge stay on pages without a host.
    """
    host = F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    blocks_type, branches_type = (to_arrow_type(StructType.fromDDL(f"x {kind}")["x"].dataType) for kind in (_BLOCK_LIST, _BRANCH_LIST))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, doubts = [], []
            for body in batch.column(3):
                found, branches = described(body.as_py())
                blocks.append(found)
                doubts.append(branches)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(blocks, blocks_type), pa.array(doubts, branches_type)],
                names=["key", "url", "host", "blocks", "doubts"],
            )

    kinds = [f"{name} {pages.schema[c].dataType.simpleString()}" for name, c in (("key", key), ("url", url))]
    parsed = pages.select(F.col(key), F.col(url), F.nullif(host, F.lit("")).alias("_host"), F.col(html)).mapInArrow(
        read, f"{', '.join(kinds)}, host string, blocks {_BLOCK_LIST}, doubts {_BRANCH_LIST}"
    )
    parsed = stored(parsed.withColumn("row", F.monotonically_increasing_id()), "page-blocks")
    doubts = parsed.where("host is not null").select("row", "host", F.inline("doubts"))
    dull = beside(stored(unimportant_nodes(doubts, importance), "style-tree"))
    unlike = doubts.join(dull, ["host", "node"])
    contents = unlike.where("whole").groupBy("host", "node", "content").agg(F.countDistinct("page").alias("pages"))
    common = beside(stored(contents.where("pages > 2").drop("pages"), "boilerplate"))
    gone = unlike.where("not whole").select("row", "branch").union(
        unlike.where("whole").join(common, ["host", "node", "content"]).select("row", "branch")
    )
    cut = gone.groupBy("row").agg(F.collect_set("branch").alias("cut"))
    left = F.expr("transform(filter(blocks, b -> cut is null or not arrays_overlap(cut, b.branches)), b -> b.text)")
    texts = parsed.join(beside(stored(cut, "cut-branches")), "row", "left").select(
        F.col("key").alias(key), F.col("url").alias(url), F.array_join(left, "\n\n").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
