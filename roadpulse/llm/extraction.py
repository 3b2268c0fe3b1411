"""Main text of web pages by consensus on where each host keeps it.

Every page names the containers that hold its running text, written as paths
of tags and classes without numbers. A host's pages vote, and the deepest
container that most of them name wins. Only an ``article`` or ``main`` may leave
text outside; any other container has to hold all that is not a menu, an advert,
a comment or the like. Each page is then read again at the winning path, or
around it where the page has more text beside it; a page without that path uses
its own best container.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import keep, whole_row, with_fields

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title)\b.*?(?:</\1\s*>|\Z)"""
                 r"""|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][a-z0-9-]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""", re.S | re.I)
#: Elements that hold other blocks.
CONTAINERS = frozenset("html body main article section div table tbody tr td center blockquote form".split())
#: Elements that never hold a page's own text.
APART = frozenset("head nav header footer aside button select dialog menu iframe object".split())
#: Elements that stand inside a line; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub "
                   "sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold the page or its text, whatever their class says about the layout.
TEXT = frozenset("html body main article".split())
#: Blocks that end an open paragraph.
BLOCKS = frozenset("address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
                   "h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements whose end tag is optional: those that a new one ends, and those around it beyond which it ends none.
SIBLINGS = {tag: (frozenset(ended.split()), frozenset(around.split())) for tag, ended, around in (
    ("li", "li", "ul ol menu"), ("dt", "dt dd", "dl"), ("dd", "dt dd", "dl"), ("td", "td th", "tr table"),
    ("th", "td th", "tr table"), ("tr", "tr", "table"), ("tbody", "tbody thead tfoot", "table"))}
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Names in class, id or role of what surrounds the text, alone or with others and with words for a part of a page.
NOISE = (r"ads?|advert[a-z]*|sponsor[a-z]*|banner|promo[a-z]*|sidebar|menu|nav|navbar|navigation|breadcrumbs?|cookies?|consent|"
         r"notices?|popup|modal|comments?|disqus|repl(?:y|ies)|share|social|related|newsletter|subscribe|footer|header|"
         r"complementary|contentinfo")
PART = r"area|bar|block|box|buttons?|container|form|links?|list|posts?|articles?|section|widgets?|wrapper|[0-9]+"
NOISY = re.compile(rf"(?:(?:site|main|top|bottom|widget)[-_]+)?(?:{NOISE})(?:[-_]+(?:{NOISE}|{PART}))*", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*["']?([^"'>]*)""", re.I)
#: How much of the leading container's votes a deeper one needs to replace it.
NEARLY = 0.8
READABLE = re.compile(r"/(?:article|main)\b[^/]*$")
FORM = re.compile(r"/form(?![a-z-])")
#: A text on this share of a host's pages, and on so many, belongs to none of them.
REPEATED, LEAST = 0.3, 3


@lru_cache(4096)
def noisy(attributes: str) -> bool:
    """Whether a whole name in class, id or role is one of what surrounds the text."""
    return any(NOISY.fullmatch(name) for m in NAMED.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split())


def _ended(stack: list[tuple[str, str]], tag: str) -> int:
    """How many open elements stay open when a ``tag`` begins, by the rules for optional end tags."""
    if tag in SIBLINGS:
        ended, around = SIBLINGS[tag]
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in ended:
                return k
            if stack[k][0] in around:
                break
    elif tag in BLOCKS:
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] == "p":
                return k
            if stack[k][0] not in INLINE:
                break
    return len(stack)


def pieces(html: str) -> list[tuple[str, str, bool]]:
    """(container path, text, whether it is a link) of a page's text in order; a blank stands for a block's end."""
    found: list[tuple[str, str, bool]] = []
    stack: list[tuple[str, str]] = []  # open elements with their path, which is empty in parts set apart
    path, linked, at = "page", False, 0

    def text(end: int) -> None:
        if path and end > at:
            piece = html[at:end]
            found.append((path, unescape(piece) if "&" in piece else piece, linked))

    for m in TAG.finditer(html):
        text(m.start())
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            linked = not m[2]
        if tag not in INLINE:
            found.append((path, " ", False))
        if m[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    path = stack[-1][1] if stack else "page"
                    break
            continue
        if (left := _ended(stack, tag)) < len(stack):
            del stack[left:]
            path = stack[-1][1] if stack else "page"
        headline = tag == "header" and READABLE.search(path)  # of the text itself, not of the site
        apart = (tag in APART and not headline) or (tag not in TEXT and tag != "form" and m[4] and noisy(m[4]))
        if (apart or tag not in INLINE) and tag not in VOID and not m[4].endswith("/"):
            if not path or apart:
                path = ""
            elif tag == "form" or (tag in CONTAINERS and not READABLE.search(path)):  # those are never split further
                name = CLASS.search(m[4])
                own = re.sub(r"[0-9]+", "", ".".join(name[1].lower().split())) if name else ""
                path = f"{path}/{tag}{'.' + own if own else ''}"
            stack.append((tag, path))
    text(len(html))
    return _without_small_forms(found)


def _size(found: list[tuple[str, str, bool]]) -> int:
    return sum(len(x.strip()) for _, x, _ in found)


def _without_small_forms(found: list[tuple[str, str, bool]]) -> list[tuple[str, str, bool]]:
    """Without the text of forms, unless they hold most of the page, as where one is wrapped around it."""
    rest = [f for f in found if not FORM.search(f[0])]
    return rest if len(rest) < len(found) and 2 * _size(rest) >= _size(found) else found


def blocks(found: list[tuple[str, str, bool]]) -> Iterator[tuple[int, int, str]]:
    """Where each block's pieces begin and end, and its text with white space made single."""
    start = 0
    for k in range(len(found) + 1):
        if k == len(found) or found[k][1] == " ":
            if text := " ".join("".join(x for _, x, _ in found[start:k]).split()):
                yield start, k, text
            start = k + 1


def _key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def without_repeated(found: list[tuple[str, str, bool]], repeated: frozenset[int]) -> list[tuple[str, str, bool]]:
    """The pieces without the blocks that other pages repeat."""
    out = {k for start, end, text in blocks(found) if _key(text) in repeated for k in range(start, end)}
    return [f for k, f in enumerate(found) if k not in out] if out else found


def shares(found: list[tuple[str, str, bool]]) -> dict[str, float]:
    """The containers that hold all of a page's text outside links, and the share in each article or main part."""
    own: Counter[str] = Counter()
    for path, piece, linked in found:
        if path and not linked:
            own[path] += len(piece.strip())
    inside: Counter[str] = Counter()
    for path, n in own.items():
        while path:
            inside[path] += n
            path = path.rpartition("/")[0]
    total = sum(own.values())
    return {path: n / total for path, n in inside.items() if n == total or READABLE.search(path)} if total else {}


def deepest(votes: dict[str, float]) -> str | None:
    """The deepest container with nearly as many votes as the leading one."""
    enough = NEARLY * max(votes.values(), default=0)
    return max((p for p, v in votes.items() if v >= enough), key=lambda p: (p.count("/"), votes[p], p), default=None)


def main_text(found: list[tuple[str, str, bool]], path: str | None) -> str:
    """The text at a container path, white space made single.

    Where the page has text beside that container, the one around both is
    read. A page without that path uses its own best container.
    """
    own = shares(found)
    if path is None or not any(p == path or p.startswith(path + "/") for p, _, _ in found):
        path = deepest(own)
    if path is None:
        return ""
    while own and path not in own and "/" in path:
        path = path.rpartition("/")[0]
    return " ".join("".join(x for p, x, _ in found if p == path or p.startswith(path + "/")).split())


def _repeated(body: DataFrame) -> DataFrame:
    """For each host the ``repeated`` blocks of its pages without an article or main part.

    Equal pages count once. Each page holds few blocks that so many others
    share, so a host's list is no longer than a few pages.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, pages, keys = [], [], []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                own = {_key(text) for _, _, text in blocks(pieces(page.as_py()))}
                hosts += [host] * len(own)
                pages += [_key(" ".join(map(str, sorted(own))))] * len(own)
                keys += own
            yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(pages, pa.int64()), pa.array(keys, pa.int64())], ["host", "page", "key"])

    plain = body.where(~F.col("html").rlike(r"(?i)<(article|main)[\s/>]")).select("host", "html")
    held = keep(plain.mapInArrow(split, "host string, page bigint, key bigint").distinct(), "page-blocks")
    sizes = held.groupBy("host").agg(F.countDistinct("page").alias("pages"))
    often = held.groupBy("host", "key").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST)
    return keep(often.join(sizes, "host").where(F.col("n") >= REPEATED * F.col("pages")).groupBy("host").agg(
        F.collect_list("key").alias("repeated")), "repeated-blocks")


def extract(pages: DataFrame, html: str = "html", url: str = "url", carry: list[str] | None = None) -> DataFrame:
    """The main text of every page: ``row`` (the carried columns, all by default) and ``text``.

    One row for each input row. A null or empty page has an empty text; pages
    without a host vote together. Votes are summed in Spark, so no task sees
    all pages of a host.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(f"`{url}`"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    body = pages.select(whole_row(pages, carry).alias("row"), host.alias("host"),
                        F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: Counter[tuple[str, str]] = Counter()
            for own, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                for path, share in shares(pieces(page.as_py())).items():
                    votes[own, path] += share
            yield pa.record_batch([pa.array([h for h, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.string()),
                                   pa.array(list(votes.values()), pa.float64())], ["host", "path", "votes"])

    votes = body.select("host", "html").mapInArrow(vote, "host string, path string, votes double").groupBy("host", "path").agg(
        F.round(F.sum("votes"), 6).alias("votes"))
    leading = votes.groupBy("host").agg(F.max("votes").alias("most"))
    depth = F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))
    winners = keep(votes.join(leading, "host").where(F.col("votes") >= NEARLY * F.col("most")).groupBy("host").agg(
        F.max_by("path", F.struct(depth, "votes", "path")).alias("path")), "host-paths")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, path, own in zip(batch.column("html"), *[batch.column(c).to_pylist() for c in ("path", "repeated")], strict=True):
                found = pieces(page.as_py())
                if own and not any(READABLE.search(p) for p, _, _ in found):
                    found = without_repeated(found, frozenset(own))
                texts.append(main_text(found, path))
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    # Written, so that its true size decides how it is joined: many pages can be of one host.
    hosts = keep(winners.join(_repeated(body), "host", "left"), "hosts")
    placed = body.join(hosts, "host", "left").select("row", "html", "path", "repeated")
    return placed.mapInArrow(read, with_fields(placed, ["row"], "text string"))
