"""The main text of web pages, told from menus and notices block by block.

A page is cut into blocks at its block-level tags.  A first pass decides the
clear ones: many links mean a menu, long runs of text with ordinary function
words mean prose.  Short blocks say little by themselves, so a second pass gives
them the label of the nearest decided blocks; the edges of an article count as
text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is it that for on with as was by be are this from at or an have not but which "
    "der die das und ist nicht ein eine mit von zu auf für im den dem des sich auch wie "
    "le la les de des du et est un une que qui dans pour pas sur au par avec ce ne "
    "el los las y del se por con para una no es lo como más su al en".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style noscript template svg math iframe object textarea canvas audio video select".split())
AROUND = frozenset("nav footer aside form menu dialog button".split())
#: Words in an element's class, id or role that mark what surrounds an article.
AROUND_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer "
    "menu nav navbar navigation newsletter notice popup promo promoted related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Those of them, and the elements, in which even an article isn't the page's own.
APART_NAMES = frozenset("ad ads advert advertisement comment comments disqus promo promoted related replies sponsor sponsored".split())
APART = AROUND - {"form"}

#: What may stand in a head; anything else begins the body, even without an end tag.
HEAD = frozenset("base link meta noscript script style template title".split())

LINKS, SHORT, LONG, PROSE, SOME_PROSE = 0.35, 70, 200, 0.30, 0.20
SENTENCE_MARKS = re.compile(r"[^\W\d_][.,;:!?…。、，！？؟،।]")
#: Prose in a language without stop words here has this many sentence marks a word.
MARKS = 0.06


@dataclass
class Block:
    """A run of text between block-level tags."""

    around: bool
    article: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0


class PageBlocks(HTMLParser):
    """Collects the blocks of a page with what surrounds them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Tag, whether it surrounds an article (2: and holds none of the page's own), number of its article, unseen.
        self.open: list[tuple[str, int, int, bool]] = []
        self.blocks: list[Block] = []
        self.count, self.articles = Counter(), 0
        self.fresh = True

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers, which the parser would keep, aren't needed."""
        return j

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.count["head"] and tag not in HEAD:
            self.handle_endtag("head")
        if tag in BLOCKS:
            self.fresh = True
        elif tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        _, around, article, unseen = self.open[-1] if self.open else ("", 0, 0, False)
        if tag in ("article", "main") and around < 2 and (not article or around and not self.count["article"]):
            # Wrappers of a whole page are often named after the sidebar or menu that they hold as well.
            self.articles += 1
            around, article = 0, self.articles
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        marks = AROUND_NAMES.intersection(re.split(r"[^a-z]+", names)) if names and tag not in ("html", "body", "article", "main") else frozenset()
        if tag in APART or marks & APART_NAMES:
            around = 2
        elif marks or tag in AROUND or (tag == "header" and not article):
            around = max(around, 1)
        self.count[tag] += 1
        self.open.append((tag, around, article, unseen or tag in UNSEEN))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.fresh = True
        # Only tags that are open close anything, so every element is looked at once.
        while self.count[tag]:
            name = self.open.pop()[0]
            self.count[name] -= 1
            if name == tag:
                return

    def handle_data(self, data: str) -> None:
        _, around, article, unseen = self.open[-1] if self.open else ("", 0, 0, False)
        if unseen:
            return
        if self.fresh:
            self.blocks.append(Block(around > 0, article))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        if self.count["a"]:
            self.blocks[-1].linked += len(data.strip())


def decide(block: Block, text: str) -> bool | None:
    """Whether a block is main text, or None if it doesn't tell by itself."""
    if block.around:
        return False
    if block.linked > LINKS * len(text):
        return None if block.article else False  # an article's own links are part of it
    words = text.lower().split()
    prose = sum(map(STOP_WORDS.__contains__, words)) / len(words)
    if len(text) >= LONG and (prose >= PROSE or not prose and len(SENTENCE_MARKS.findall(text)) >= MARKS * len(words)):
        return True
    if block.article or len(text) < SHORT or prose >= SOME_PROSE:
        return None
    return False


def settle(labels: list[bool | None], articles: list[int]) -> list[bool]:
    """Give undecided blocks the label of their nearest decided neighbours; on a tie text wins."""

    def nearest(order: range) -> list[tuple[int, bool]]:
        found, last, article = {}, (len(labels) + 1, False), 0
        for i in order:
            if articles[i] != article:  # the edge of an article is text inside it, and nothing outside
                article, last = articles[i], (0, True) if articles[i] else (len(labels) + 1, False)
            last = (0, labels[i]) if labels[i] is not None else (last[0] + 1, last[1])
            found[i] = last
        return [found[i] for i in range(len(labels))]

    before, after = nearest(range(len(labels))), nearest(range(len(labels) - 1, -1, -1))
    return [b[1] or a[1] if b[0] == a[0] else min(b, a)[1] for b, a in zip(before, after)]


def main_text(html: str) -> str:
    """The main text of a page, one line per block."""
    page = PageBlocks()
    page.feed(html)
    page.close()
    texts = [" ".join("".join(block.parts).split()) for block in page.blocks]
    kept = [(block, text) for block, text in zip(page.blocks, texts) if text]
    labels = settle([decide(block, text) for block, text in kept], [block.article for block, _ in kept])
    return "\n".join(text for (_, text), good in zip(kept, labels) if good)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page (``page_id, url, text, n_chars``), with its length in code points.

    Character references are decoded; white space within a block becomes one
    space.  Null and empty pages, and pages without main text, give an empty text;
    broken markup is read as browsers do; repeated rows stay; other columns are
    not read.  Each page is read alone, without a shuffle.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.record_batch(columns, ["page_id", "url", "text", "n_chars"])

    kinds = [pages.schema[c].dataType.simpleString() for c in (id_col, url_col)]
    return pages.select(id_col, url_col, html_col).mapInArrow(extract, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars bigint")
