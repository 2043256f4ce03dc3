"""Main text of web pages by consensus on where each host keeps its articles.

One page alone can mislead: an article may be shorter than the text around it. So every
page first scores its containers and finds the innermost one that holds most of its running
text. So that titles and intros beside it stay, it proposes the whole article or main element
around that container or, without one, the whole part of the body, written as a path of tags
and classes with numbers generalised. The proposals are counted per host, and all pages are
extracted again at their host's winning path. A page that has no container there, or next to
nothing in it, uses its own proposal, as do pages without a host. Titles and intros may have
containers of their own before the winning one: these belong to the text if most of the host's
pages have running text there that differs from page to page. Further articles, and running text
that stands in the body itself where no article or main element marks the text, belong to it too.

Menus, headers, footers, sidebars, notices, adverts, forms, reader comments, scripts and
styles are recognised by tag, role or class and never count as text. A ``header`` inside an
article belongs to it.

Defined results for odd rows: null, empty or textless pages give an empty text; unclosed
elements end where an enclosing one does; repeated rows vote and are returned as often as
they occur.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.llm.common import read_table, saved

#: A comment, declaration or tag. Quoted attribute values may hold ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+>|[^>]*>)""", re.S)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "xmp"}
#: Those of them that can close themselves, and that end where the page's own markup goes on if they are never closed.
DRAWN = {"svg", "math"}
#: Elements that don't end a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center", "blockquote"}
#: Elements that say themselves that they hold main text, and those that hold the page as a whole.
ARTICLES, WHOLE_PAGE = {"article", "main"}, {"", "html", "body"}
#: Elements, roles and first or last words of class names or ids that mark what isn't main text.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form"}
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie",
               "cookies", "consent", "gdpr", "notice", "notices", "popup", "modal", "sidebar", "menu", "nav", "navbar",
               "navigation", "breadcrumb", "breadcrumbs", "footer", "comment", "comments", "disqus", "respond", "share",
               "sharing", "social", "related", "newsletter", "subscribe"}
#: Words in a name that tell what an element lacks or has beside it, and first words of names that tell its subject.
STATE_WORDS, SUBJECT_WORDS = {"has", "with", "no", "without"}, {"category", "cat", "tag", "topic", "subject"}
#: Lists, and words in their names that mark them as asides inside an article.
LISTS, LIST_NAMES = {"ul", "ol", "dl"}, {"nav", "navigation", "breadcrumb", "breadcrumbs", "comments", "share", "sharing", "social", "related"}
#: Containers nested deeper than this count as their parent's text.
DEEPEST = 100
#: The least part of its own proposal's running text that a page must have at the host's path to be read there.
LEAST = 0.1
#: Share of a page's running text that the container on which a proposal rests holds at least.
MOST = 0.6


@dataclass
class Page:
    """Containers as (parent, path), and blocks of text as (container, text, characters outside links)."""
    containers: list[tuple[int, str]] = field(default_factory=lambda: [(-1, "")])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def _attributes(text: str) -> dict[str, str]:
    return {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(text)} if "=" in text or "hidden" in text else {}


def _is_aside(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if "hidden" in attributes or attributes.get("role", "").lower() in ASIDE_ROLES:
        return True
    if tag == "article" or in_article and tag in INLINE:  # an article's names tell its subject
        return False
    names = LIST_NAMES if in_article and tag in LISTS else ASIDE_NAMES
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = [p.lower() for p in NAME_PART.findall(name)]
        if not parts or parts[0] in SUBJECT_WORDS or not STATE_WORDS.isdisjoint(parts):
            continue
        ends = {parts[0], parts[-1]}
        if ends & names or not in_article and "header" in ends:
            return True
    return False


def parse(source: str) -> Page:
    """Split a page into blocks of main-text candidates and the containers around them."""
    page = Page()
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, container, aside, in an article
    pieces: list[str] = []
    outside, links, at = 0, 0, 0
    opened: Counter[str] = Counter()  # of the elements on the stack
    endless: set[str] = set()         # raw elements that no later tag closes

    def end_block() -> None:
        nonlocal outside
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            page.blocks.append((stack[-1][1], text, outside))
        pieces.clear()
        outside = 0

    while True:
        found = MARKUP.search(source, at)
        if not stack[-1][2]:
            piece = source[at:found.start() if found else None]
            if piece:
                pieces.append(piece)
                outside += 0 if links else len(piece.strip())
        if not found:
            break
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            links = 0 if closing else 1
        inline = tag in INLINE and stack[-1][0] != tag
        if tag == "br" or inline and (closing or not _is_aside(tag, _attributes(found[3]), stack[-1][3])):
            continue
        end_block()
        if closing:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
            continue
        if tag in DRAWN and found[3].endswith("/>"):
            continue
        if tag in RAW:
            end = None if tag in endless else re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
            if not end:
                endless.add(tag)
            at = end.end() if end else at if tag in DRAWN else len(source)
            continue
        if tag in VOID or found[3].endswith("/>") and tag not in CONTAINERS:
            continue
        _, container, aside, in_article = stack[-1]
        attributes = _attributes(found[3])
        aside = aside or _is_aside(tag, attributes, in_article)
        if tag in CONTAINERS and not aside and len(stack) <= DEEPEST:
            name = re.sub(r"[\d/]+", "#", (attributes.get("class") or attributes.get("id") or "").split(" ")[0])
            page.containers.append((container, f"{page.containers[container][1]}/{tag}{'.' + name if name else ''}"))
            container = len(page.containers) - 1
        if aside or tag in CONTAINERS or tag == "header":
            stack.append((tag, container, aside, in_article or tag in ARTICLES))
            opened[tag] += 1
    end_block()
    return page


def _tags(path: str) -> list[str]:
    return [step.split(".")[0] for step in path.split("/")]


def widened(path: str) -> str:
    """Path of the outermost article or main element on ``path``; without one, of the outermost container in the body."""
    tags = _tags(path)
    ends = [i for i, tag in enumerate(tags) if tag in ARTICLES] or [i for i, tag in enumerate(tags) if tag not in WHOLE_PAGE]
    return "/".join(path.split("/")[:ends[0] + 1]) if ends else path


def proposal(page: Page) -> str | None:
    """Path of the article around the innermost container that holds most of the running text; None without text."""
    held = [0] * len(page.containers)
    for container, _, outside in page.blocks:
        path = page.containers[container][1]
        held[container] += outside * (3 if "/article" in path or "/main" in path else 1)
    for i in range(len(held) - 1, 0, -1):  # a container comes after its parent
        held[page.containers[i][0]] += held[i]
    if not held[0]:
        return None
    return widened(page.containers[max(i for i in range(len(held)) if held[i] >= MOST * held[0])][1])


def chosen(page: Page, path: str, leading: list[str]) -> list[tuple[str, int]] | None:
    """The blocks (text, characters outside links) that belong to the text at ``path``; None without such a container.

    These are all blocks in containers at ``path`` or at a path of ``leading``. If ``path`` leads
    into an article or main element, further ones that aren't mostly links are among them, otherwise
    running text directly in the body.
    """
    paths, in_article = {path, *leading}, not ARTICLES.isdisjoint(_tags(path))
    inside, outermost = [], []  # by container; outermost: the first article or main element around it, or -1
    for i, (parent, own) in enumerate(page.containers):
        inside.append(own in paths or parent >= 0 and inside[parent])
        around = outermost[parent] if parent >= 0 else -1
        outermost.append(i if around < 0 and own.rsplit("/", 1)[-1].split(".")[0] in ARTICLES else around)
    if not any(own == path for _, own in page.containers):
        return None
    running, whole = Counter(), Counter()
    for c, text, outside in page.blocks:
        running[outermost[c]] += outside
        whole[outermost[c]] += len(text)

    def belongs(c: int, outside: int) -> bool:
        if inside[c]:
            return True
        if in_article:
            return outermost[c] >= 0 and 2 * running[outermost[c]] > whole[outermost[c]]
        return outside > 0 and WHOLE_PAGE.issuperset(_tags(page.containers[c][1]))

    return [(text, outside) for c, text, outside in page.blocks if belongs(c, outside)]


def page_text(page: Page, path: str | None, leading: list[str]) -> str:
    """The page's text at its host's ``path``, or at its own proposal if there is next to nothing."""
    own = proposal(page)
    if own is None:
        return ""
    blocks, at_host = chosen(page, own, []), chosen(page, path, leading) if path else None
    if at_host and sum(n for _, n in at_host) >= LEAST * sum(n for _, n in blocks):
        blocks = at_host
    return "\n\n".join(text for text, _ in blocks)


def leads(page: Page, path: str) -> dict[str, int]:
    """Paths of the outermost containers before the one at ``path`` that hold running text, with a checksum of that text."""
    found: dict[str, int] = {}
    for c, text, outside in page.blocks:
        own = widened(page.containers[c][1])
        if own == path:
            return found
        if outside and not WHOLE_PAGE.issuperset(_tags(own)):
            found[own] = zlib.crc32(text.encode("utf-8", "replace"), found.get(own, 0))
    return found


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][\w+.\-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))


def winning_paths(pages: DataFrame) -> DataFrame:
    """(host, path, leading): the container path that most pages of a host propose, ties to the smaller path, and what leads it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = parse(source or "")
                path = proposal(page)
                if path is not None:
                    rows.append((host, path, None, None))
                    if ARTICLES.isdisjoint(_tags(path)):
                        rows += [(host, path, lead, text) for lead, text in leads(page, path).items()]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns[:3]), pa.array(columns[3], pa.int64())],
                                             ["host", "path", "lead", "text"])

    votes = (pages.select(host_of(F.col("url")).alias("host"), "html").where("host <> ''")
             .mapInArrow(run, "host string, path string, lead string, text bigint")
             .groupBy("host", "path", "lead", "text").count()
             .groupBy("host", "path", "lead").agg(F.sum("count").alias("n"), F.count("*").alias("texts")))
    votes = saved(votes, "host-votes")
    best = Window.partitionBy("host").orderBy(F.desc("n"), "path")
    winners = votes.where("lead is null").withColumn("place", F.row_number().over(best)).where("place = 1").select("host", "path", "n")
    leading = (votes.where("lead is not null").withColumnRenamed("n", "seen").join(winners, ["host", "path"])
               .where("2 * seen > n and 2 * texts > seen").groupBy("host").agg(F.sort_array(F.collect_list("lead")).alias("leading")))
    return winners.drop("n").join(leading, "host", "left")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of ``pages`` (page_id, url, html)."""
    winners = saved(winning_paths(pages), "host-paths")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(parse(source or ""), path, leading or [])
                     for source, path, leading in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(winners, "host", "left")
            .select("page_id", "url", "html", "path", "leading").mapInArrow(run, f"page_id {kind}, url string, text string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page of ``pages``: its main text and the text's length."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
