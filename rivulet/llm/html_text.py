"""Main text of web pages by consensus host paths.

Each page names the container that holds all of its text but menus and the like, as a path of tags and classes without
numbers.  The pages of a host vote, and every page is then read again by its host's winning path.  A page
whose own best path is not within that one, such as a page of a rarer template, is read by its own.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import read_table
from rivulet.plans.io import materialize

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""",
    re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
LETTERS = re.compile(r"[a-z]+")
LINK = re.compile(r"\bhref\s*=", re.IGNORECASE)
WORD = re.compile(r"[^\W_]")
# The start of a copyright line, and the most characters that such a line has.
COPYRIGHT = re.compile(r"(?:copyright\s*)?(?:©|\(c\))", re.IGNORECASE)
COPYRIGHT_LENGTH = 200

# Elements whose content is not text.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in RAW}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "th", "ul", "ol", "dl",
              "blockquote", "figure", "center", "nav", "header", "footer", "aside", "form", "dialog", "menu", "select"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "hr", "figcaption",
                       "caption", "address", "summary", "details", "head"}
VOID = {"hr", "br", "img", "input", "meta", "link"}
# Parts of a page that are not its article: by element always, by words of class, id and role unless they hold it.
ASIDE_TAGS = {"nav", "footer", "aside", "dialog", "menu", "select", "button", "head"}
ASIDE_WORDS = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent
    disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup
    promo promoted related reply replies respond search share sharing sidebar social sponsor sponsored subscribe
    toolbar widget""".split())
# Blocks and inline elements are left out only if their names say so plainly; in code, "comment" marks a comment of the code.
SMALL_BLOCKS = BLOCKS - CONTAINERS - VOID - {"head"}
ADVERT_WORDS = {"ad", "ads", "advert", "advertisement", "promo", "sponsored"}
SMALL_ASIDE_WORDS = ADVERT_WORDS | {"comment", "comments", "cookie", "cookies", "newsletter"}
INLINE = {"span", "small", "strong", "em", "b", "i", "ins", "label", "font"}
# After these words the next one says what a layout has or lacks, as in "has-sidebar".
STATE_WORDS = {"has", "hide", "no", "with", "without"}
ARTICLE = re.compile(r"(?:^|/)(?:article|main)\b|\b(?:article|content|post|story|entry)\b")


@dataclass(slots=True, eq=False)
class Step:
    """A container in the paths of a page; containers with the same path share it."""

    name: str = ""
    around: Step | None = None
    inside: dict[str, Step] = field(default_factory=dict)

    def enter(self, name: str) -> Step:
        return self.inside.setdefault(name, Step(name, self))

    def path(self) -> str:
        steps, step = [], self
        while step.around:
            steps.append(step.name)
            step = step.around
        return "".join(f"/{name}" for name in reversed(steps))


class Block(NamedTuple):
    step: Step
    text: str
    plain: int  # characters outside links; 0 if they hold no word or the text is a copyright line


@dataclass(slots=True, eq=False)
class Box:
    """A container whose name says that it may be an aside (``doubtful``) or that it is an article."""

    around: Box | None = None
    doubtful: bool = False
    named_aside: bool = False  # it or a container around it has an aside's name
    article: bool = False
    held: int = 0  # characters outside links
    own: int = 0  # the same without articles inside
    in_article: bool = False
    aside: bool = False


def _labels(rest: str) -> list[str]:
    return LETTERS.findall(" ".join("".join(found) for found in ATTRIBUTE.findall(rest)).lower()) if "=" in rest else []


def _names_aside(labels: list[str], words: set[str] = ASIDE_WORDS) -> bool:
    return any(word in words and before not in STATE_WORDS
               for before, word in zip(["", *labels], labels, strict=False))


def _mark_asides(boxes: list[Box]) -> None:
    """Decide which doubtful boxes are asides; ``boxes`` has the whole page first and outer ones before inner ones.

    A box around the page's article, the one with most text, is none.  Neither is one with most of the page's text,
    unless the article stands beside it; inside the article it must hold nearly all.
    """
    for box in reversed(boxes[1:]):
        box.around.held += box.held
        if not box.article:
            box.around.own += box.own
    article = max((box for box in boxes if box.article), key=lambda box: box.own, default=None)
    holders, box = set(), article
    while box:
        holders.add(id(box))
        box = box.around
    for box in boxes[1:]:
        box.in_article = box.around.in_article or box is article
        share = 0.5 if article is None else 0.9 if box.in_article else 1.0
        box.aside = box.around.aside or (
            box.doubtful and id(box) not in holders and box.held <= share * boxes[0].held)


class PageReader:
    """Reads a page once from start to end and collects its blocks of text.

    Unclosed elements end with the container around them.  The work grows with the length of the page, however deep
    its elements lie.
    """

    def __init__(self):
        self.blocks: list[tuple[Block, Box]] = []
        self.boxes = [Box()]
        self.root = Step()
        # tag, path, whether it is left out, whether its path names an article, innermost box
        self.stack: list[tuple[str, Step, bool, bool, Box]] = [("", self.root, False, False, self.boxes[0])]
        self.open: Counter[str] = Counter()
        self.text: list[str] = []
        self.plain = 0
        self.link = 0  # how many containers are open around the open link, and 1
        self.muted, self.depth = "", 0  # a small element that is left out, and how many of its kind are open in it

    def end_block(self) -> None:
        words = " ".join(html.unescape("".join(self.text)).split()) if self.text else ""
        if words:
            _, step, _, _, box = self.stack[-1]
            if len(words) <= COPYRIGHT_LENGTH and COPYRIGHT.match(words):
                self.plain = 0
            self.blocks.append((Block(step, words, self.plain), box))
            box.held += self.plain
            box.own += self.plain
        self.text.clear()
        self.plain = 0

    def read_text(self, piece: str) -> None:
        if piece and not self.muted and not self.stack[-1][2]:
            self.text.append(piece)
            if not self.link and WORD.search(html.unescape(piece)):
                self.plain += len(piece.strip())

    def mute(self, tag: str, close: bool, rest: str) -> None:
        """Start or end a small element that its name leaves out; a block also ends where the next one begins."""
        if self.muted:
            if tag == self.muted:
                self.depth += -1 if close else 1
            if not self.depth or tag in BLOCKS and (self.muted not in INLINE or close and tag in CONTAINERS):
                self.muted = ""
        if not self.muted and not close and (tag in SMALL_BLOCKS and _names_aside(_labels(rest), SMALL_ASIDE_WORDS)
                                             or tag in INLINE and _names_aside(_labels(rest), ADVERT_WORDS)):
            self.muted, self.depth = tag, 1

    def close(self, tag: str) -> None:
        while self.open[tag]:
            closed = self.stack.pop()[0]
            self.open[closed] -= 1
            if closed == tag:
                self.link = self.link if self.link <= len(self.stack) else 0
                break

    def enter(self, tag: str, rest: str) -> None:
        labels = _labels(rest)
        _, step, outside, in_article, box = self.stack[-1]
        name = ".".join([tag, *labels])
        if not (outside := outside or tag in ASIDE_TAGS) and tag not in ("html", "body"):
            named = _names_aside(labels)
            element = tag in ("article", "main")
            doubtful = not element and (named or tag == "form" or tag == "header" and not in_article)
            article = not named and (element or not box.named_aside and ARTICLE.search(name) is not None)
            if doubtful or article:
                box = Box(box, doubtful, named or box.named_aside, article)
                self.boxes.append(box)
        in_article = in_article or ARTICLE.search(f"/{name}") is not None
        self.stack.append((tag, step.enter(name), outside, in_article, box))
        self.open[tag] += 1

    def read(self, page: str) -> list[Block]:
        at, last_end, endless = 0, page.rfind(">"), set()
        while at < len(page):
            token = TOKEN.search(page, at) if at <= last_end else None
            self.read_text(page[at:token.start() if token else len(page)])
            if not token:
                break
            at = token.end()
            tag, close, rest = (token["tag"] or "").lower(), bool(token["close"]), token["rest"] or ""
            if tag in RAW and not close:
                # a drawing can end in its own tag, and one without an end holds no text to skip
                if tag != "svg" or not rest.endswith("/"):
                    end = None if tag in endless else RAW_END[tag].search(page, at)
                    if not end:
                        endless.add(tag)
                    at = end.end() if end else at if tag == "svg" else len(page)
            elif tag == "a":
                self.link = len(self.stack) if not close and LINK.search(rest) else 0
            elif tag == "br":
                self.text.append(" ")
            elif tag in BLOCKS or tag == "button":
                self.end_block()
                self.mute(tag, close, rest)
                if close:
                    self.close(tag)
                elif tag in CONTAINERS or tag in ASIDE_TAGS:
                    self.enter(tag, rest)
            elif tag in INLINE:
                self.mute(tag, close, rest)
        self.end_block()
        _mark_asides(self.boxes)
        return [block for block, box in self.blocks if not box.aside]


def best_step(root: Step, blocks: list[Block]) -> Step:
    """The innermost container that holds all text outside links.

    Lists of links and copyright lines around it are left out, unless an element that calls itself an article
    holds them too.  A page of nothing but links is taken whole.
    """
    steps = [root]
    for step in steps:  # grows while it is read, outer steps first
        steps.extend(step.inside.values())
    held = Counter(id(block.step) for block in [b for b in blocks if b.plain] or blocks)
    for step in reversed(steps[1:]):
        held[id(step.around)] += held[id(step)]
    step, everything, named = root, held[id(root)], None
    while inner := [inner for inner in step.inside.values() if everything and held[id(inner)] == everything]:
        step = inner[0]
        if ARTICLE.search(step.name):
            named = step
    return named or step


def text_below(root: Step, blocks: list[Block], path: str) -> str:
    """The text of all blocks in the container with this path."""
    step = root
    for name in path.split("/")[1:]:
        step = step.inside[name]
    below, inner = {id(step)}, [step]
    for step in inner:
        inner.extend(step.inside.values())
        below.add(id(step))
    return " ".join(b.text for b in blocks if id(b.step) in below)


def best_path(page: str) -> tuple[str, float]:
    """The path of the page's best container, and how much text outside links the page has."""
    reader = PageReader()
    blocks = reader.read(page)
    return best_step(reader.root, blocks).path(), float(sum(b.plain for b in blocks))


def article_text(page: str, host_path: str | None) -> str:
    """The text below the host's path if that holds the page's own best path, else below the latter."""
    reader = PageReader()
    blocks = reader.read(page)
    own = best_step(reader.root, blocks).path()
    return text_below(reader.root, blocks, host_path if host_path and f"{own}/".startswith(f"{host_path}/") else own)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = [best_path(page or "") for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array([v[0] for v in votes], pa.string()),
                                          pa.array([v[1] for v in votes], pa.float64())], ["host", "path", "score"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [article_text(page or "", path) for page, path in zip(
            batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Null and broken pages give an empty text if they hold none.  Pages without a host vote together.  The winners,
    one row per host, are written first, so Spark knows their size and sends them to the pages only if small.
    """
    hosted = pages.select("page_id", "url", "html", F.lower(F.coalesce(
        F.regexp_extract("url", r"^\w+://([^/?#]*)", 1), F.lit(""))).alias("host"))
    votes = (hosted.select("host", "html").mapInArrow(_vote, "host string, path string, score double")
             .where("path <> ''").groupBy("host", "path").agg(F.sum("score").alias("score")))
    first = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("score"), "path"))
    winners = materialize(spark, votes.withColumn("place", first).where("place = 1").select("host", "path"), "host_paths")
    schema = pages.select("page_id", "url").withColumn("text", F.lit("")).schema
    return (hosted.join(winners, "host", "left").select("page_id", "url", "html", "path")
            .mapInArrow(_extract, schema).withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark, read_table(spark, folder, "pages"))
