"""Main text of web pages by the consensus of their host.

Pages of one host share a layout. Each page votes for the path of the smallest
container that holds its heading and all its prose; the path with most votes is the
host's, and every page is then read again at that path. A page on which its
own best container is misleading, such as one with a long advert, is thus
corrected by the others.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyloom.session import checkpoint_root

#: Elements that are never part of an article, and elements without an end tag.
OUTSIDE = frozenset("nav header footer aside form script style noscript template iframe svg button select textarea "
                    "title dialog menu head".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a block of text, and those of them that can hold an article.
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure "
                   "h1 h2 h3 h4 h5 h6 hr li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = frozenset("article body div main section td".split())
#: Elements around all content, whose classes describe the whole page.
WHOLE = frozenset(("html", "body", "main"))
#: Elements whose start ends an open element of the same or the named kind.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
          "tr": ("td", "th", "tr")}
#: Words in a class, id or role that name what is not the article; those that name reader comments.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo copyright cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
COMMENTS = frozenset("comment comments disqus replies".split())
#: Words that only say what kind of box something is: ``share-buttons`` is about sharing, ``share-price`` is not.
BOXES = frozenset(
    "area bar block body bottom box button buttons center col column container content desktop form frame grid group "
    "head heading holder icon icons inner item items label layer leaderboard left link links list main message mobile "
    "module outer overlay panel placeholder post posts primary right row secondary section site slot sticky stories "
    "text thread title top unit wrap wrapper zone".split())
#: Least length of a block of prose that does not end like a sentence.
PROSE = 80
#: Copies of each host's path among which its pages are spread, where there
#: are more paths than ``SENT_BYTES``, the most that every task is sent.
SPREAD, SENT_BYTES = 16, 32 << 20


@lru_cache(1 << 14)
def boilerplate(label: str) -> tuple[bool, bool, bool]:
    """Whether names mark boilerplate, whether they do so for certain, and whether they mark comments.

    A name is certain if nothing but words for boxes, numbers and single
    letters follows its word for boilerplate.
    """
    found, certain, comments = False, False, False
    for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", label).lower().split():
        words = [w for w in re.split(r"[_-]+", name) if w]
        at = max((n for n, w in enumerate(words) if w in BOILERPLATE), default=None)
        if at is not None:
            found = True
            certain |= all(w in BOXES or len(w) == 1 or w[0].isdigit() for w in words[at + 1:])
            comments |= words[at] in COMMENTS
    return found, certain, comments


class PageReader(HTMLParser):
    """Collects the text blocks of a page with the containers they lie in.

    Elements whose names mark boilerplate are numbered from 1 and left out,
    except those in ``kept``.
    """

    def __init__(self, kept: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        # tag, container, outside the article, marked element around, inside an element of OUTSIDE
        self.open: list[tuple[str, int, bool, int, bool]] = []
        # of marked elements: the next one out, characters outside and inside links, certainty, comments
        self.kept, self.around, self.held, self.linking = kept, [0], [0], [0]
        self.certain, self.comments = [False], [False]
        self.title_marks: list[int] | None = None  # marked elements around the first main heading
        self.headings: list[int] = []  # containers of main headings
        self.paths, self.parents = ["/"], [0]
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters in links
        self.words: list[str] = []
        self.linked = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.open[-1][1] if self.open else 0, text, self.linked))
            if any(t == "h1" for t, *_ in self.open):
                self.headings.append(self.blocks[-1][0])
        self.words, self.linked = [], 0

    def marks_around(self, mark: int) -> list[int]:
        around = []
        while mark:
            around.append(mark)
            mark = self.around[mark]
        return around

    def outside(self) -> bool:
        return bool(self.open) and self.open[-1][2]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in OUTSIDE:
            self.end_block()
        elif tag == "br":
            self.words.append("\n")
        if tag in VOID:
            return
        if tag in BLOCKS:
            self.end(("p",), BLOCKS - {"p"})
            self.end(CLOSES.get(tag, ()), CONTAINERS | {"ul", "ol", "dl", "table"} - {tag})
        named = dict(attrs)
        label = " ".join(filter(None, (named.get("class"), named.get("id"), named.get("role"))))
        _, at, outside, mark, never = self.open[-1] if self.open else ("", 0, False, 0, False)
        never = never or tag in OUTSIDE
        found, certain, comments = boilerplate(label) if label and tag not in WHOLE else (False,) * 3
        if found and not never:
            self.around.append(mark)
            self.held.append(0)
            self.linking.append(0)
            self.certain.append(certain)
            self.comments.append(comments)
            mark = len(self.held) - 1
            outside = outside or mark not in self.kept
        if tag == "h1" and not never and self.title_marks is None:
            self.title_marks = self.marks_around(mark)
        outside = outside or never
        if tag in CONTAINERS and not outside:
            name = re.sub(r"\d+", "#", f"{tag}.{'.'.join(sorted((named.get('class') or '').split()))}".rstrip("."))
            self.parents.append(at)
            self.paths.append(f"{self.paths[at].rstrip('/')}/{name}")
            at = len(self.paths) - 1
        self.links += tag == "a"
        self.open.append((tag, at, outside, mark, never))

    def end(self, tags: tuple[str, ...], until: frozenset[str]) -> None:
        """End the innermost open element of ``tags``, looking no further than ``until``."""
        for n in range(len(self.open) - 1, -1, -1):
            if self.open[n][0] in tags:
                self.links -= sum(t == "a" for t, *_ in self.open[n:])
                del self.open[n:]
                return
            if self.open[n][0] in until:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in OUTSIDE:
            self.end_block()
        # A stray end tag does not end what lies around it.
        self.end((tag,), frozenset() if tag in CONTAINERS or tag in OUTSIDE else CONTAINERS | OUTSIDE)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][4]):
            counts = self.linking if self.links else self.held
            counts[self.open[-1][3] if self.open else 0] += len("".join(data.split()))
        if not self.outside():
            self.words.append(data)
            self.linked += len(data) * (self.links > 0)


def read_page(html: str | None, kept: frozenset[int] = frozenset()) -> PageReader:
    """The page without its boilerplate.

    An element is none, whatever its names, if it holds most of the page's
    text; comments can do so too, and must hold the main heading as well. Nor
    is one whose names are uncertain, unless most of its text is links.
    """
    reader = PageReader(kept)
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    held, linking = reader.held, reader.linking
    for n in range(len(held) - 1, 0, -1):
        held[reader.around[n]] += held[n]
        linking[reader.around[n]] += linking[n]
    most = frozenset(
        n for n in range(1, len(held))
        if (2 * held[n] > held[0] and (not reader.comments[n] or n in (reader.title_marks or ())))
        or (not reader.certain[n] and held[n] > linking[n]))
    return read_page(html, most) if most != kept else reader


def is_prose(text: str, linked: int) -> bool:
    return 2 * linked < len(text) and (len(text) >= PROSE or text.rstrip("\"'»”’)")[-1:] in tuple(".!?…。！？"))


def best_path(page: PageReader) -> str | None:
    """Path of the smallest container that holds all prose; None on a page without text.

    The container also holds the first main heading. On a page without prose
    it holds all text.
    """
    if not page.blocks:
        return None
    needed = {at for at, text, linked in page.blocks if is_prose(text, linked)} or {at for at, *_ in page.blocks}
    needed.update(page.headings[:1])
    while len(needed) > 1:  # a container's number is above those of the containers around it
        inner = max(needed)
        needed.remove(inner)
        needed.add(page.parents[inner])
    return page.paths[needed.pop()]


def text_at(page: PageReader, path: str | None) -> str:
    """Blocks inside the containers at ``path``, or else at the page's own best one."""
    if path not in page.paths:
        path = best_path(page)
    inside = [p == path for p in page.paths]
    for at in range(1, len(inside)):
        inside[at] |= inside[page.parents[at]]
    return "\n\n".join(text for at, text, _ in page.blocks if inside[at])


def host_column(url_col: str) -> Column:
    """Lower-case host of a web address; empty for null or anything else."""
    return F.coalesce(F.lower(F.regexp_extract(url_col, r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


@F.pandas_udf(StringType())
def page_vote(html: pd.Series) -> pd.Series:
    return html.map(lambda h: best_path(read_page(h)) if h else None)


@F.pandas_udf(StringType())
def text_at_path(html: pd.Series, path: pd.Series) -> pd.Series:
    return pd.Series([text_at(read_page(h), p) if h else "" for h, p in zip(html, path)], dtype="object")


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, path): where most pages of each host hold their text."""
    votes_once = page_vote.asNondeterministic()  # else the filter on the votes reads each page again
    votes = (pages.select(host_column(url_col).alias("host"), votes_once(html_col).alias("path"))
             .where("path is not null").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes")))
    return votes.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main ``text`` of each whole page.

    Blocks are separated by an empty line and have single blanks inside. Null
    and empty pages, and pages without text, give an empty text. Pages
    without a host count as one host. Repeated rows stay; other columns pass
    through, and one named like ``text`` is replaced. Headers are left out,
    those of articles too.

    The hosts' paths are sent to every task if they are few enough, so that no
    page moves. Otherwise pages and paths are shuffled, each path in
    ``SPREAD`` copies, so that many tasks read the pages of a busy host.
    """
    checkpoint_root(pages.sparkSession)
    free = "_" * max(map(len, pages.columns))  # longer names than any column has
    page, at, copy = f"{free}page", f"{free}at", f"{free}copy"
    host = host_column(url_col)
    paths = host_paths(pages, url_col, html_col).checkpoint()
    size = paths.agg(F.sum(F.octet_length("host") + F.octet_length("path") + 64)).first()[0] or 0
    found = paths.select(F.col("host").alias(page), F.col("path").alias(at))
    if size <= SENT_BYTES:
        joined = pages.join(F.broadcast(found), host == F.col(page), "left")
    else:
        found = found.withColumn(copy, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        spread = F.pmod(F.xxhash64(url_col, html_col), F.lit(SPREAD))
        joined = pages.join(found, (host == F.col(page)) & (spread == F.col(copy)), "left")
    return joined.withColumn(text, text_at_path(html_col, at)).drop(page, at, copy)
