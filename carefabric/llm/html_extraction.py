"""Main text of web pages, from where a host's pages agree that it stands.

Each page votes for the smallest container that holds all of its article, named by the
generalised path of tags and classes that leads to it.  Spark counts the votes per host.  A page
follows the winning path if no part of its own article lies outside, so that a page with a long
comment beside the article, or with a quoted article in its text, is read like the others.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carefabric.llm.columns import pack, unpack
from carefabric.session import materialize

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|select|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTAINERS = frozenset("article body div main section table tbody td".split())
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote caption dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr html legend li nav ol p pre summary th thead tr ul".split())
ALONE = {"p": "p", "li": "li", "dt": "dt", "dd": "dd", "tr": "tr", "td": "td", "th": "th", "option": "option"}
UNREAD = frozenset("aside button footer form head header label menu nav".split())
# Roles, and class and id names or their first or last parts, that mark what is not the article.
UNREAD_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer header login menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted related replies respond search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
COMMENTS = frozenset("comment comments disqus replies respond".split())   # may well be longer than the article
LAYOUT = re.compile(r"(?:has|no|with|without)[-_]")   # such names tell what stands beside the element
ROOT = re.compile(r"/(?:article|main)(?=/|\Z)")
GROUPING = frozenset("aside details div dl fieldset figure footer form header nav ol section table ul".split())
MOST = 0.75  # of the readable text in article or main elements makes these the page's article


def _marks(tag: str, names: dict[str, str]) -> set[str]:
    """The unread names among class names, ids and roles and their last parts.

    Of an element that groups others the first part counts too, as in `comment-list` or `ad-slot`.
    """
    found = set()
    for name in " ".join(names.values()).split():
        if not LAYOUT.match(name):
            parts = [part for part in re.split(r"[^a-z]+", name) if part] or [""]
            found.update((parts[0], parts[-1]) if tag in GROUPING else parts[-1:])
    return found & UNREAD_NAMES


def _readable(blocks: list[tuple[str, str, tuple[int, ...], bool]], comments: set[int]) -> list[tuple[str, str]]:
    """(path, text) of the blocks outside unread elements.

    A block comes with the numbers of the elements around it that look unread, and whether it is a
    paragraph.  Such an element is read after all if it holds most of the page's paragraphs, or
    the only text in an article or main element.
    """
    sizes: Counter[int] = Counter()
    total = 0
    for _, text, around, paragraph in blocks:
        if paragraph and comments.isdisjoint(around):
            total += len(text)
            sizes.update(dict.fromkeys(around, len(text)))
    read = {element for element, size in sizes.items() if 2 * size > total}
    rooted = [set(around) - read for path, _, around, _ in blocks if ROOT.search(path)]
    fewest = min(map(len, rooted), default=0)
    read = read.union(*(around for around in rooted if len(around) == fewest))
    return [(path, text) for path, text, around, _ in blocks if read.issuperset(around)]


def text_blocks(page: str) -> list[tuple[str, str]]:
    """(path of the container, text) of every readable block in page order."""
    found: list[tuple[str, str, tuple[int, ...], bool]] = []
    pieces: list[str] = []
    elements, comments = 0, set()   # blocks that look unread, and those of them with comments
    stack: list[tuple[str, str, tuple[int, ...], bool]] = [("", "", (), False)]   # tag, container path, such blocks around, unread inline

    def flush() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                found.append((stack[-1][1], text, stack[-1][2], any(entry[0] == "p" for entry in stack)))
            pieces.clear()

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at and not stack[-1][3]:
            pieces.append(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            pieces.append(" ")
        if m["close"]:
            if any(entry[0] == tag for entry in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in VOID:
            continue
        if tag in BLOCKS:   # a new block ends an open paragraph, a new item the open item
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in ("p", ALONE.get(tag)):
                    del stack[depth:]
                    break
                if stack[depth][0] in CONTAINERS or stack[depth][0] in ("ul", "ol", "dl"):
                    break
        _, path, around, unread = stack[-1]
        names = {a[1].lower(): (a[2] or a[3] or a[4] or "").lower() for a in ATTRIBUTE.finditer(m["rest"])} if m["rest"] else {}
        if not unread and tag not in ("html", "body", "main", "article"):
            marks = _marks(tag, names) if names else set()
            if tag in UNREAD or marks:
                if tag in BLOCKS:
                    elements += 1
                    around = (*around, elements)
                    if marks & COMMENTS:
                        comments.add(elements)
                else:
                    unread = True
        if tag in ("article", "main"):   # whatever their classes, those side by side belong together
            path = f"{path}/{tag}"
        elif tag in CONTAINERS:
            classes = sorted(re.sub(r"\d+", "#", names.get("class", "").replace("/", "|")).split())
            path = f"{path}/{'.'.join([tag, *classes])}"
        stack.append((tag, path, around, unread))
    if not stack[-1][3]:
        pieces.append(page[at:])
    flush()
    return _readable(found, comments)


def _article_paths(blocks: list[tuple[str, str]]) -> list[str]:
    """Paths of the outermost article and main elements with text."""
    return list({path[:root.end()] for path, _ in blocks if (root := ROOT.search(path))})


def _within(path: str, container: str) -> bool:
    return path == container or path.startswith(f"{container}/")


def main_container(blocks: list[tuple[str, str]]) -> str | None:
    """The deepest path that holds all article and main elements, or all text where they hold too little."""
    if not blocks:
        return None
    paths = _article_paths(blocks)
    if sum(len(text) for path, text in blocks if ROOT.search(path)) < MOST * sum(len(text) for _, text in blocks):
        paths = [path for path, _ in blocks]
    first, last = min(parts := [path.split("/") for path in paths]), max(parts)
    same = next((k for k, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))
    return "/".join(first[:same])


def main_text(page: str | None, path: str | None) -> str:
    """Text below the path, one line per block; below the page's own choice if the path misses a part of its article."""
    blocks = text_blocks(page or "")
    article = _article_paths(blocks) or [at for at, _ in blocks]
    if path is None or not all(_within(at, path) for at in article):
        path = main_container(blocks)
    return "\n".join(text for at, text in blocks if _within(at, path or ""))


def extract_text(pages: DataFrame) -> DataFrame:
    """pages (url, html, ...) with `text`; a column of that name is replaced.

    Null, empty and text-free pages get an empty text.  Pages without url share one host.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    source, pages = pages, pack(pages, "url", "html").withColumn("_host", host)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [text_blocks(page.as_py() or "") for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_host"), pa.array([main_container(b) for b in blocks], pa.string()),
                 pa.array([sum(len(text) for _, text in b) for b in blocks], pa.int64())], ["_host", "_path", "chars"])

    votes = (pages.select("_host", "html").mapInArrow(vote, "_host string, _path string, chars long").filter("_path is not null")
             .groupBy("_host", "_path").agg(F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars")))
    winners = materialize(votes.groupBy("_host").agg(F.max_by("_path", F.struct("n", "chars", "_path")).alias("_path")), "host-paths")
    schema = T.StructType([*(f for f in pages.schema.fields if f.name != "_host"), T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py(), path.as_py()) for p, path in zip(batch.column("html"), batch.column("_path"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in schema.names[:-1]), pa.array(texts, pa.string())], schema.names)

    return unpack(pages.join(winners, "_host", "left").mapInArrow(extract, schema), source, "text")
