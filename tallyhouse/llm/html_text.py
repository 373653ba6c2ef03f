"""Main text of web pages by template deduction over pages of the same host.

Each page is a sequence of tokens: its elements and its pieces of text, each with the path of
elements it stands in. Tokens of a host that occur equally often on every page (the same occurrence
vector) form an equivalence class. Classes that span almost all pages are written by the host's
template; they are kept if they nest, that is, if what encloses them belongs to the template too.
What is left on a page are the slots that the template was filled with. Those that stand in the
page's article, outside of parts that serve other ends, are its main text.

Occurrence vectors are never held: each distinct article adds one hash of (article, count) to its
tokens, so a host with very many pages is summed up like any other.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.store import read_columns, stored
from tallyhouse.llm.words import text_slices

#: A template token stands on this share of a host's pages with distinct articles, of which there must be so many.
MIN_SHARE, MIN_PAGES = 0.9, 10


def _token(path: int, text: str) -> int:
    """A token of a page: an element or a text, with the path of elements around it."""
    return xxhash.xxh64_intdigest(f"{path}\n{text}") - (1 << 63)


_ROOT = _token(0, "root")

# Elements that hold no text of the page's own.
_SILENT = {"script", "style", "noscript", "template", "iframe", "svg", "title", "textarea", "select", "object", "canvas"}
# Parts of a page that aren't its article.
_ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "head"}
# The same by class, id or role.
_ASIDE_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|comments?|disqus|replies|"
    r"sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|share|sharing|social|related|newsletter|subscribe|"
    r"signup|login|search|widget|contentinfo|complementary)(?![a-z])")
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
           "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_START = re.compile(r"<(?:(?P<comment>!--)|[!?/](?![a-z])|(?P<close>/?)(?P<name>[a-z][^\s/>]*))", re.I)
_STOP = re.compile("[>\"']")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

# Path of elements (as a hash, so that deep nesting stays cheap), text, inside an article, outside of other parts.
Block = tuple[int, str, bool, bool]


def _tags(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it closes, and attributes of each tag; comments and such have no name.

    An element that holds no text of the page's own is one tag from start to end. Each character is
    looked at a bounded number of times, also where tags, quotes or elements are never closed.
    """
    last, at = page.rfind(">"), 0
    paired = {"\"", "'"}  # quotes that may still have a partner further on

    def end_of_tag(place: int) -> int:
        while (stop := _STOP.search(page, place)) and stop[0] != ">":
            place = stop.end()
            if stop[0] in paired:
                partner = page.find(stop[0], place)
                if partner < 0:
                    paired.remove(stop[0])
                else:
                    place = partner + 1
        if stop:
            return stop.end()
        paired.clear()  # the quotes of this page don't match; from here on they count as text
        return page.find(">", start) + 1

    while tag := _START.search(page, at):
        start = tag.start()
        name = (tag["name"] or "").lower()
        if tag["comment"]:
            end = page.find("-->", tag.end())
            at = end + 3 if end >= 0 else len(page)
        elif start > last:  # no tag ends here any more; only a comment may follow
            comment = page.find("<!--", tag.end())
            if comment < 0:
                return
            at = comment
            continue
        else:
            inside = tag.end()
            at = end_of_tag(inside)
            if name in _SILENT and not tag["close"]:
                end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                name = ""
            yield start, at, name, bool(tag["close"]), page[inside:at - 1] if name else ""
            continue
        yield start, at, "", False, ""


def page_blocks(page: str) -> tuple[list[Block], Counter]:
    """The blocks of text of a page, and how often each element path occurs, with the path around it.

    A block has the path of elements it stands in, its text, and whether it is inside an article
    and outside of all parts that aren't.
    """
    blocks: list[Block] = []
    elements: Counter = Counter()
    open_now = [("", _ROOT, False, False)]  # name, path, in an article, in another part
    names_open: Counter = Counter()
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((open_now[-1][1], text, open_now[-1][2], not open_now[-1][3]))

    at = 0
    for start, end, name, closes, attributes in _tags(page):
        parts.append(page[at:start])
        at = end
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                parts.append("\n")
            continue
        end_block()
        if closes:
            while names_open[name]:
                closed = open_now.pop()[0]
                names_open[closed] -= 1
                if closed == name:
                    break
            continue
        if name == "p" and open_now[-1][0] == "p":
            open_now.pop()
            names_open["p"] -= 1
        _, around, article, aside = open_now[-1]
        names = " ".join(x.strip("\"'").lower() for x in _NAMED.findall(attributes))
        path = _token(around, f"{name}.{names}")
        elements[path, around] += 1
        if name not in _VOID:
            names_open[name] += 1
            open_now.append((name, path, article or name in ("article", "main"),
                             aside or name in _ASIDE or name not in ("body", "html", "article", "main") and bool(_ASIDE_NAMES.search(names))))
    parts.append(page[at:])
    end_block()
    return blocks, elements




def _article(blocks: list[Block]) -> list[Block]:
    """The blocks of the page's article; without an article element, those of its body."""
    own = [block for block in blocks if block[3]]
    return [block for block in own if block[2]] or own


def _occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token occurs on pages with the same article, and the token that encloses it."""
    for part in text_slices(batches, "html"):
        found: dict[tuple[str, int, int], list[int]] = {}
        for host, text in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
            blocks, counts = page_blocks(text or "")
            article = _token(0, "\n".join(block[1] for block in _article(blocks)))
            tokens = Counter(counts)
            tokens.update((_token(path, f"text {text}"), path) for path, text, *_ in blocks)
            tokens[_ROOT, _ROOT] = 1
            for (token, above), n in tokens.items():
                row = found.setdefault((host, token, article), [above, 0])
                row[1] = max(row[1], n)
        rows = [(*key, *row) for key, row in found.items()]
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                                         ["host", "token", "article", "above", "times"])


def templates(pages: DataFrame) -> DataFrame:
    """The template of each host: ``host`` and ``tokens``. ``pages`` has ``host`` and ``html``.

    Pages with the same article count as one, so an article that is copied often isn't a template.
    """
    tokens = pages.mapInArrow(_occurrences, "host string, token long, article long, above long, times long") \
        .groupBy("host", "token", "article").agg(F.first("above").alias("above"), F.max("times").alias("times")) \
        .groupBy("host", "token").agg(F.first("above").alias("above"), F.bit_xor(F.xxhash64("article", "times")).alias("vector"),
                                      F.count("*").alias("pages"))
    common = stored(tokens.where(F.col("pages") >= MIN_SHARE * MIN_PAGES), "common-tokens")
    # The root is on every page.
    totals = common.where((F.col("token") == _ROOT) & (F.col("pages") >= MIN_PAGES)).select("host", F.col("pages").alias("total"))
    frequent = stored(common.join(totals, "host").where(F.col("pages") >= MIN_SHARE * F.col("total")), "frequent-tokens")
    classes = frequent.groupBy("host", "vector").agg(F.collect_set("token").alias("members"), F.collect_set("above").alias("around"))
    known = frequent.groupBy("host").agg(F.collect_set("token").alias("all"))
    nested = classes.join(known, "host").where(F.size(F.array_except("around", "all")) == 0)
    return nested.groupBy("host").agg(F.flatten(F.collect_list("members")).alias("tokens"))


def _main_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "html"):
        texts = []
        for page, template in zip(part.column("html").to_pylist(), part.column("tokens").to_pylist()):
            fixed = set(template or ())
            article = _article(page_blocks(page or "")[0])
            # What recurs inside an article element, such as a heading, is still the article's.
            slots = [block for block in article if block[2] or _token(block[0], f"text {block[1]}") not in fixed]
            texts.append("\n".join(text for _, text, *_ in slots or article))
        yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page, from its whole HTML.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by line breaks in page order. Returns one row per page: its id, the URL and
    ``text``, which is empty if there is none, as for NULL and empty pages. A page without an
    article element has the text of its body without what the host's template wrote; of hosts
    with few distinct articles no template is deduced. Pages without a host are one host. If a page is
    nothing but template text, it stays whole. An empty table gives no rows.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_column, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))
    kind = pages.schema[id_column].dataType.simpleString()
    found = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), host.alias("host"))
    template = stored(templates(found.select("host", "html")), "templates")
    return found.join(template, "host", "left").select("id", "url", "html", "tokens") \
        .mapInArrow(_main_text, f"id {kind}, url string, text string") \
        .withColumnsRenamed({"id": id_column, "url": url_column})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    return extract_text(read_columns(spark, data_dir, "pages", "page_id", "url", "html")) \
        .withColumn("n_chars", F.length("text").cast("long"))
