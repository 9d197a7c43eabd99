"""Main text of web pages by deducing the template of each host.

Pages of one host are filled into a template.  A template token is an opening tag
of a structural element with its place in the page (the structural elements around
it).  Its occurrence vector says how often it occurs in each page of the host.
Tokens with the same vector form an equivalence class: they were written by the
same part of the template.

1. Each page sends its tokens; per host and token, a sum of hashes identifies the
   vector without storing it, so a host may have any number of pages.
2. Tokens with equal vectors are grouped.  A class is valid if it occurs in at
   least a tenth of the host's pages.  Classes whose tokens lie inside the tokens
   of another class are nested in it; the outermost elements are the slots.
3. Slots for menus, headers, footers, sidebars, notices, adverts, forms and comments are
   known by the names of their elements.  Of the remaining slots, those of the class
   with the most text, nested places included, hold the article.  An article or main
   element goes first if it holds at least half of the text of its pages.
4. A block of text that is the same wherever its place occurs, on at least half of the
   host's pages, belongs to the template as well and is left out where no other text is near.

A page with less than half of its text in its host's article slots is read by its own
elements: all text outside the slots that are known by name.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from servicerlake.operators.materialize import materialize
from servicerlake.shipping import ship_package
from servicerlake.sources.tables import read_table

# Elements that structure a page; they make up the places of tokens.
STRUCTURE = frozenset("body main article section div nav header footer aside form table ul ol dl figure".split())
# Elements whose content is never text of the page.
HIDDEN = frozenset("script style head noscript template iframe svg textarea select button title object".split())
BOILERPLATE_ELEMENTS = frozenset("nav header footer aside form".split())
HOLDERS = frozenset("body main article".split())
# Words in class and id attributes that name such parts.
BOILERPLATE_NAMES = frozenset((
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget ad ads advert adverts "
    "advertisement banner sponsor sponsored promo cookie cookies consent notice popup modal newsletter subscribe signup "
    "login search share social related comment comments disqus reply replies copyright legal toolbar pagination").split())
BLOCKS = STRUCTURE | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre br hr figcaption address caption".split())
_EMPTY = frozenset("br hr img input meta link area base col embed source track wbr".split())

_PART = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"""|<[/!?a-zA-Z](?:"[^"]*"|'[^']*'|[^'">])*+>|<[/!?a-zA-Z][^>]*(?:>|\Z)|[^<]+|<""", re.S | re.I)
_NAME = re.compile(r"</?\s*([a-zA-Z][a-zA-Z0-9]*)")
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _named(tag: str) -> tuple[str, bool]:
    """The class and id of an opening tag, and whether they name a part outside the article."""
    labels = " ".join("".join(found) for found in _LABEL.findall(tag)).lower()
    return labels, not BOILERPLATE_NAMES.isdisjoint(re.split(r"[^a-z]+", labels))


def read_page(page: str, trusted: frozenset[int] = frozenset()) -> Iterator[tuple[str, bool, int | None, str | None]]:
    """The page's parts in order: (place, whether it is outside any article, by whose name, text or None at the edge of a block).

    A part is named by the tag at the given offset; tags in ``trusted`` are not taken by their names.
    """
    stack: list[tuple[str, str, bool, int | None]] = [("", "", False, None)]
    for found in _PART.finditer(page):
        part = found[0]
        if part[0] != "<" or part == "<":
            yield *stack[-1][1:], part
            continue
        name = _NAME.match(part)
        if not name or found[1]:
            continue
        element = name[1].lower()
        if part[1] == "/":
            if element in STRUCTURE or element in HIDDEN:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == element:
                        del stack[depth:]
                        break
        elif (element in STRUCTURE or element in HIDDEN) and element not in _EMPTY:
            labels, named = _named(part)
            place = f"{stack[-1][1]}/{element}" + (f"[{labels}]" if labels else "")
            # The header of an article is part of it.
            inside_article = element == "header" and any(e[0] in ("article", "main") for e in stack)
            outside = element in HIDDEN or (element in BOILERPLATE_ELEMENTS and not inside_article)
            # The elements that hold articles are what they are, whatever their classes say.
            named = named and not outside and element not in HOLDERS and found.start() not in trusted
            _, _, before, source = stack[-1]
            stack.append((element, place, before or outside or named, source if before else found.start() if named else None))
        if element in BLOCKS:
            yield *stack[-1][1:], None


def _misnamed(page: str) -> frozenset[int]:
    """Tags whose names put most of the page's text outside the article, which no menu or notice does."""
    trusted: frozenset[int] = frozenset()
    while True:
        chars: dict[int | None, int] = {None: 0}
        for _, outside, source, text in read_page(page, trusted):
            if text and (source is not None or not outside):
                chars[source] = chars.get(source, 0) + len(text.strip())
        wrong = {tag for tag, n in chars.items() if tag is not None and 2 * n > sum(chars.values())}
        if not wrong:
            return trusted
        trusted |= wrong


def _host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1), F.lit("")))


def _blocks(page: str) -> Iterator[tuple[str, str]]:
    """(place, text) of each block outside the named parts; each entry into a place also gives an empty text."""
    held: list[str] = []
    at = last = ""
    for place, outside, _, text in read_page(page, _misnamed(page)):
        if text is None:
            if joined := " ".join("".join(held).split()):
                yield at, joined
            held.clear()
        if not outside:
            if place != last:
                yield place, ""
            if text:
                held.append(text)
                at = place
        last = place
    if joined := " ".join("".join(held).split()):
        yield at, joined


def _text_token(place: str, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{place}\0{text}".encode(), digest_size=8).digest(), "little", signed=True)


def _page_tokens(page: str) -> tuple[dict[str, list[int]], dict[str, set[int]], int]:
    """Occurrences and characters of text (nested places included) and own texts of each place; characters of the page.

    The named parts are left out.
    """
    page_chars = 0
    counts: dict[str, list[int]] = {}
    texts: dict[str, set[int]] = {}
    for place, text in _blocks(page):
        if not text:
            if place:
                counts.setdefault(place, [0, 0])[0] += 1
            continue
        page_chars += len(text)
        texts.setdefault(place, set()).add(_text_token(place, text))
        end = len(place)
        while end > 0:
            if own := counts.get(place[:end]):
                own[1] += len(text)
            end = place.rfind("/", 0, end)
    return counts, texts, page_chars


def template_slots(pages: DataFrame) -> DataFrame:
    """(host, slots array<string>, repeated array<long>): the places of the article and the texts of each host's template.

    ``pages`` has (host, html).  Hosts without text outside the named parts have no row.
    """
    ship_package(pages.sparkSession)
    names = ["host", "place", "text", "pages", "times", "vector", "chars", "page_chars", "different"]

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[tuple[str, str], list[int]] = {}
            common: dict[tuple[str, str], set[int]] = {}
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                which = zlib.crc32((page or "").encode())
                counts, texts, page_chars = _page_tokens(page or "")
                for place, (times, chars) in counts.items():
                    key, own = (host, place), texts.get(place, set())
                    common[key] = common[key] & own if key in common else own
                    total = totals.setdefault(key, [0] * 6)
                    for k, value in enumerate((1, times, zlib.crc32(b"%d" % times, which), chars, page_chars)):
                        total[k] += value
                    total[5] |= 1 << which % 63
            # A text that all pages of the batch have in a place is a token with the number of these pages.
            rows = [(*key, None, *total) for key, total in totals.items()]
            rows += [(*key, text, totals[key][0], 0, 0, 0, 0, 0) for key, own in common.items() for text in own]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.string() if k < 2 else pa.int64())
                                              for k, column in enumerate(columns)], names=names)

    schema = "host string, place string, " + ", ".join(f"{name} long" for name in names[2:])
    found = materialize(pages.select("host", "html").mapInArrow(tokens, schema).groupBy("host", "place", "text").agg(
        *(F.sum(name).alias(name) for name in names[3:8]), F.bit_or("different").alias("different")))
    places = found.where("text is null").drop("text")
    most = places.groupBy("host").agg(F.max("pages").alias("host_pages"))
    valid = places.join(most, "host").where(10 * F.col("pages") >= F.col("host_pages"))
    # A valid token is on a tenth of the pages, so a template has no more of them than ten pages do.
    by_name = F.col("place").rlike(r"/(article|main)(\[[^/]*\])?$") & (2 * F.col("chars") >= F.col("page_chars"))
    classes = valid.groupBy("host", "pages", "times", "vector").agg(
        F.collect_list("place").alias("places"), F.max("chars").alias("chars"), F.max(by_name).alias("named"))
    best = F.max_by("places", F.struct("named", "chars", F.array_join(F.array_sort("places"), " ")))
    slots = classes.where("chars > 0").groupBy("host").agg(best.alias("slots"))
    # A place inside another place of the class is nested in that slot.
    outermost = F.filter("slots", lambda place: ~F.exists("slots", lambda other: F.startswith(place, F.concat(other, F.lit("/")))))
    # Copies of one page do not make its text a template: at least three different pages must have it.
    shared = valid.where((2 * F.col("pages") >= F.col("host_pages")) & (F.bit_count("different") >= 3)).select("host", "place", "pages")
    repeated = (found.where("text is not null").select("host", "place", "pages", "text").join(shared, ["host", "place", "pages"])
                .groupBy("host").agg(F.collect_list("text").alias("repeated")))
    return materialize(slots.select("host", outermost.alias("slots")).join(repeated, "host", "left"))


def _extract(page: str, slots: list[str], repeated: set[int]) -> str:
    """The blocks of the page inside the slots, or outside the named parts if the slots have less than half of its text.

    Texts of the template are left out, unless the page has no other text.  A heading that many
    articles share is none: text of the page's own stands beside it, or below it within a slot.
    """
    found = [(place, text) for place, text in _blocks(page) if text]
    if repeated:
        places = {place for place, text in found if _text_token(place, text) not in repeated}
        beside = places | {place for place in {place for place, _ in found} if any(place.startswith(slot + "/") for slot in slots)
                           and any(other.startswith(place + "/") for other in places)}
        found = [(place, text) for place, text in found if place in beside] or found
    inside = [text for place, text in found if any(place == slot or place.startswith(slot + "/") for slot in slots)]
    texts = [text for _, text in found]
    chosen = inside if 2 * sum(map(len, inside)) >= sum(map(len, texts)) else texts
    decoded = (" ".join(html.unescape(text).split()) if "&" in text else text for text in chosen)
    return "\n".join(text for text in decoded if text)


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html",
                      text_column: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page as ``text_column``; an existing column of that name is replaced.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one line feed.  A null or empty page gives an
    empty text.  Pages with a null URL or one without a host are treated as one host.
    """
    spark = pages.sparkSession
    slots = template_slots(pages.select(_host(F.col(url_column)).alias("host"), F.col(html_column).alias("html")))
    kept = pages.drop(text_column)
    # Spark broadcasts the slots only if they turn out small; otherwise both sides are shuffled and large hosts split.
    joined = kept.withColumn("_host", _host(F.col(url_column))).join(
        slots.withColumnRenamed("host", "_host"), "_host", "left").select(*kept.columns, F.struct("slots", "repeated").alias("_template"))
    place = kept.columns.index(html_column)
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_extract(page or "", own["slots"] or [], set(own["repeated"] or ())) for page, own in
                     zip(batch.column(place).to_pylist(), batch.column(len(batch.schema) - 1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             names=[*batch.schema.names[:-1], text_column])

    return joined.mapInArrow(run, StructType([*kept.schema.fields, StructField(text_column, StringType())]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
