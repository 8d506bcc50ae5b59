"""Main text of web pages by the distribution of text over their lines.

Markup is stripped and every block of a page becomes a line; menus, adverts and
other furniture leave empty lines behind. The text lengths of a few lines in a
row are added up along the page. The article starts where this sum surges and
ends where it dives, and all text between such a pair of points is kept.
"""

from __future__ import annotations

from html.parser import HTMLParser
import re

from pyspark.sql import DataFrame, SparkSession

from pricetide.llm.columns import with_python_columns

# Lines that are added up, and the characters in them that make a surge.
WINDOW, SURGE = 3, 80

# Elements whose text is never part of an article.
FURNITURE = frozenset("""aside button canvas dialog footer form iframe menu nav noscript object script select style svg
    template textarea title""".split())
# Words in a class, id or role that name such a part of a page.
FURNITURE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice
    notices popup promo related replies search share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split())
# Elements that start a line of their own, and those that an empty line sets apart from what lies around them.
LINES = frozenset("""address blockquote center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr
    legend li ol p pre summary table tbody td th tr ul""".split())
GROUPS = frozenset("article aside body dialog div footer form header main menu nav section".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class _Lines(HTMLParser):
    """Lines of a page as [text parts, whether furniture, whether marked as the article, characters in links]."""

    def __init__(self, by_name: bool):
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.lines: list[list] = [[[], False, False, 0]]
        self.open: list[tuple[str, bool, bool]] = []  # tag, furniture, article
        self.counts: dict[str, int] = {}

    def _line(self, apart: bool = False) -> None:
        """Start a line, with an empty one before it if it is to stand apart."""
        if self.lines[-1][0]:
            self.lines.append([[], False, False, 0])
        if apart and len(self.lines) > 1 and self.lines[-2][0]:
            self.lines.append([[], False, False, 0])
        _, furniture, article = self.open[-1] if self.open else ("", False, False)
        self.lines[-1][1:3] = furniture, article

    def _close(self, tag: str) -> None:
        while self.open:
            closed = self.open.pop()[0]
            self.counts[closed] -= 1
            if closed == tag:
                return

    def _named(self, attributes) -> bool:
        named = " ".join(v for k, v in attributes if k in ("class", "id", "role") and v)
        return not FURNITURE_NAMES.isdisjoint(re.split(r"[^a-z]+", named.lower()))

    def handle_starttag(self, tag, attributes):
        breaks = tag in LINES or tag in GROUPS
        if breaks and self.counts.get("p"):
            self._close("p")  # a paragraph ends where the next block starts
        if tag in EMPTY:
            if tag == "br":
                self.handle_data(" ")
            elif breaks:
                self._line()
            return
        _, furniture, article = self.open[-1] if self.open else ("", False, False)
        article = article or tag in ("article", "main") or ("role", "main") in attributes \
            or ("itemprop", "articleBody") in attributes
        furniture = furniture or tag in FURNITURE or tag == "header" and not article \
            or any(k == "hidden" for k, _ in attributes) \
            or self.by_name and tag not in ("html", "body", "main") and bool(attributes) and self._named(attributes)
        self.open.append((tag, furniture, article))
        self.counts[tag] = self.counts.get(tag, 0) + 1
        if breaks:
            self._line(tag in GROUPS)

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)  # in HTML a slash closes nothing

    def handle_endtag(self, tag):
        if self.counts.get(tag):
            self._close(tag)
            if tag in LINES or tag in GROUPS:
                self._line(tag in GROUPS)

    def handle_data(self, data):
        inside = bool(self.open) and self.open[-1][1]
        if inside and not self.lines[-1][1]:
            return  # furniture within a line, such as a script
        if self.lines[-1][1] and not inside:
            self._line()
        line = self.lines[-1]
        if line[0] or not data.isspace():
            line[0].append(data)
            line[3] += len(data) if self.counts.get("a") else 0


def page_lines(html: str, by_name: bool = True) -> tuple[list[str], list[int], bool]:
    """(text, length that counts, whether the page marks its article) of every line.

    White space within a line becomes one space. Furniture and lines that are
    mostly links count as empty; where markup names the article, so does all
    that lies outside.
    """
    parser = _Lines(by_name)
    parser.feed(html)
    parser.close()
    texts = [" ".join("".join(parts).split()) for parts, *_ in parser.lines]
    marked = any(text and article and not furniture for text, (_, furniture, article, _) in zip(texts, parser.lines))
    lengths = [0 if furniture or marked and not article or not marked and 2 * linked > len(text) else len(text)
               for text, (_, furniture, article, linked) in zip(texts, parser.lines)]
    return texts, lengths, marked


def text_spans(lengths: list[int], surge: int = SURGE) -> list[tuple[int, int]]:
    """(start, end) of the runs of lines between a surge of text and the next dive.

    Text surges at a line from which `WINDOW` lines hold at least `surge`
    characters, or as many as any on the page if that is less. It dives at the
    next empty line.
    """
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    enough = max(1, min(surge, max(sums, default=0)))
    spans, start = [], None
    for i, length in enumerate([*lengths, 0]):
        if start is None and length and sums[i] >= enough:
            start = i
        elif start is not None and not length:
            spans.append((start, i))
            start = None
    return spans


def main_text(html: str | None) -> str:
    """The article of a page, a line per block; empty if there is none.

    Where a page marks its article, any text there is a surge, however short.
    Where only the names of elements speak against all of the text, they are
    not heeded.
    """
    for by_name in (True, False):
        texts, lengths, marked = page_lines(html or "", by_name)
        spans = text_spans(lengths, 1 if marked else SURGE)
        if spans:
            break
    return "\n".join(line for start, end in spans for line in texts[start:end])


def extract_articles(pages: DataFrame) -> DataFrame:
    """`pages` (with html) plus `text`, its main text, and `n_chars`, the number of characters of that.

    Null html counts as empty. Columns of these names are replaced.
    """
    def start():
        def extract(values):
            texts = [main_text(html) for html in values]
            return [texts, [len(t) for t in texts]]
        return extract

    return with_python_columns(pages, "html", "text string, n_chars long", start)


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_articles(spark.read.parquet(f"{base_dir}/pages.parquet")).select("page_id", "url", "text", "n_chars")
