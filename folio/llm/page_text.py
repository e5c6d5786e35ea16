"""The main text of web pages, found with wrappers that are inferred for each host.

Pages of one host come from few templates. A wrapper is a regular expression
without unions for what these templates have in common: a sequence of text slots,
each named by the tags around it, of which some are optional and some stand in
groups that repeat. It is inferred by aligning the token streams of the host's
pages one after the other. Where two streams differ, the difference becomes an
optional group, or a repeated one if it says again what stands before it.

The slots that hold the article are chosen on the wrapper, from their tags and
from what all pages of the host have in them: text that never changes belongs to
the template. A page's text is what its own tokens have in those slots.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..session import materialize
from .texts import text_bytes

# Tags whose content is no text of the page and has no tags, and tags that never enclose anything.
RAW = "script style textarea title iframe"
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Tags within a block of text; they neither end a block nor name a slot.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# A start tag that ends the open element of its kind, and the tags beyond which that element isn't looked for.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "aside", "nav", "body", "blockquote"}
# Blocks that end an open paragraph.
ENDS_PARAGRAPH = SCOPES | {"h1", "h2", "h3", "h4", "h5", "h6", "pre", "form", "header", "footer", "figure", "address", "hr"}

ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "noscript", "template", "svg", "select", "button", "object"}
# Words in a class, id or role that mark what isn't the article.
ASIDE_WORDS = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
                  "consent disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo "
                  "related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
MAIN = {"article", "main"}

TOKEN = re.compile(rf"<!--.*?(?:-->|$)|<({'|'.join(RAW.split())})\b[^>]*(?:/>|>.*?(?:</\1\s*>|$))|</?[a-z!?][^>]*(?:>|$)",
                   re.S | re.I)
TAG = re.compile(r"<(/?)([a-z][a-z0-9:-]*)", re.I)
MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# The longest group of slots that is recognised as repeated.
LONGEST_GROUP = 200
# Text that is the same on so many pages of a host, and on no page different, belongs to the template.
LEAST_PAGES = 3
# Wrappers of one host that a task aligns at a time.
WRAPPERS_AT_A_TIME = 256

STREAMS = "host string, stream string, slots array<struct<slot string, repeated boolean, text long>>"


class Block(NamedTuple):
    """A block of text and the slot it stands in: the tags around it, outermost first."""
    slot: str
    text: str


def blocks(html: str) -> list[Block]:
    """The blocks of a page in their order, with references decoded and white space made single."""
    found: list[Block] = []
    path: list[tuple[str, str]] = []
    parts: list[str] = []

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block("/".join(label for _, label in path), text))
        parts.clear()

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at:token.start()])
        at = token.end()
        tag = None if token[1] else TAG.match(token[0])
        if not tag:
            continue
        name = tag[2].lower()
        if name == "br":
            parts.append(" ")
        elif name in INLINE:
            continue
        elif tag[1]:
            flush()
            if any(name == open_ for open_, _ in path):
                while path.pop()[0] != name:
                    pass
        else:
            flush()
            _close(path, CLOSES.get(name, ()), name)
            if name in ENDS_PARAGRAPH:
                _close(path, {"p"}, name)
            if name not in EMPTY and not token[0].endswith("/>"):
                path.append((name, _label(name, token[0])))
    parts.append(html[at:])
    flush()
    return found


def _close(path: list[tuple[str, str]], names, by: str) -> None:
    for i in range(len(path) - 1, -1, -1):
        if path[i][0] in names:
            del path[i:]
            return
        if path[i][0] in SCOPES:
            return


def _label(name: str, tag: str) -> str:
    """The tag's name with the words of its class, id and role that tell it from the article."""
    words = {w for found in MARK.findall(tag) for w in re.split(r"[^a-z]+", "".join(found).lower())}
    return ".".join([name, *sorted(words & (ASIDE_WORDS | MAIN))])


def fold(stream: list[str]) -> tuple[list[str], list[int], list[bool]]:
    """A stream with each repeated group written once.

    Also returns, for every token of the stream, where it is in the result, and
    which tokens of the result repeat.
    """
    codes: dict[str, str] = {}
    text = "".join(codes.setdefault(s, chr(0x4E00 + len(codes))) for s in stream)
    at, repeated = list(range(len(text))), [False] * len(text)
    group = re.compile(r"(.{1,%d}?)\1+" % LONGEST_GROUP, re.S)
    while True:
        moved, kept, end = [0] * len(text), [], 0
        for m in group.finditer(text):
            for i in range(end, m.start()):
                moved[i] = len(kept)
                kept.append(repeated[i])
            width, first = len(m[1]), len(kept)
            for i in range(m.start(), m.end()):
                moved[i] = first + (i - m.start()) % width
            kept += [True] * width
            end = m.end()
        if not end:
            names = {c: s for s, c in codes.items()}
            return [names[c] for c in text], at, repeated
        for i in range(end, len(text)):
            moved[i] = len(kept)
            kept.append(repeated[i])
        text, at, repeated = group.sub(r"\1", text), [moved[i] for i in at], kept


class Slot(NamedTuple):
    """A text slot of a wrapper; ``text`` is the hash of the one text it always had, or empty if it varies."""
    slot: str
    repeated: bool
    pages: int
    text: str
    optional: bool = False


def align(wrapper: list[Slot], other: list[Slot]) -> list[Slot]:
    """The wrapper of both: slots that only one of them has become optional, or repeated."""
    merged: list[Slot] = []
    matcher = SequenceMatcher(None, [s.slot for s in wrapper], [s.slot for s in other], autojunk=False)
    for kind, i, j, k, n in matcher.get_opcodes():
        if kind == "equal":
            merged += [Slot(a.slot, a.repeated or b.repeated, a.pages + b.pages, a.text if a.text == b.text else "",
                            a.optional or b.optional) for a, b in zip(wrapper[i:j], other[k:n])]
        else:
            merged += [s._replace(optional=True) for s in (*wrapper[i:j], *other[k:n])]
    names, at, repeated = fold([s.slot for s in merged])
    if len(names) == len(merged):
        return merged
    whole: list[Slot | None] = [None] * len(names)
    for slot, i in zip(merged, at):
        seen = whole[i]
        whole[i] = slot._replace(repeated=slot.repeated or repeated[i]) if seen is None else Slot(
            slot.slot, True, max(seen.pages, slot.pages), "", seen.optional and slot.optional)
    return whole


def expression(wrapper: list[Slot]) -> str:
    """The wrapper written as a regular expression over its slots."""
    signs = {(False, False): "", (False, True): "?", (True, False): "+", (True, True): "*"}
    return " ".join(f"({s.slot}){signs[s.repeated, s.optional]}" for s in wrapper)


def _is_aside(slot: str) -> bool:
    labels = [label.split(".") for label in slot.split("/")]
    if any(name in ASIDE or ASIDE_WORDS & {*marks} for name, *marks in labels):
        return True
    names = [name for name, *_ in labels]
    return "header" in names and not MAIN & {*names[:names.index("header")]}


def _is_main(slot: str) -> bool:
    return any(MAIN & {*label.split(".")} for label in slot.split("/"))


def article_slots(wrapper: list[Slot]) -> list[bool]:
    """Which slots of a wrapper hold the article.

    If a slot stands in a main element, these are the slots in main elements.
    If none does, they are those whose text changes from page to page, or all if
    no text does. Slots whose tags mark them as something else never count.
    """
    good = [not _is_aside(s.slot) for s in wrapper]
    for rule in (lambda s: _is_main(s.slot), lambda s: not s.text or s.pages < LEAST_PAGES):
        chosen = [ok and rule(s) for ok, s in zip(good, wrapper)]
        if any(chosen):
            return chosen
    return good


def _read(wrapper: str) -> list[Slot]:
    return [Slot(s["slot"], s["repeated"], s["pages"], s["text"], s.get("optional", False)) for s in json.loads(wrapper)]


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(host, wrapper)``: a wrapper for each host, from all of its pages.

    Equal token streams of a host are counted first. Different ones are aligned,
    the most frequent first, in groups of bounded size, and then what these
    groups gave, until each host has one wrapper. Pages without a URL count as
    those of one more host, ``''``. A host whose pages have no text has no wrapper.
    """
    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_stream(html) for html in text_bytes(batch.column("html"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array([r[0] for r in rows], pa.string()),
                 pa.array([r[1] for r in rows], pa.list_(pa.struct([("slot", pa.string()), ("repeated", pa.bool_()),
                                                                    ("text", pa.int64())])))],
                names=["host", "stream", "slots"])

    same = (F.min("text") == F.max("text")) & (F.count("text") == F.count("*"))
    slots = (_hosted(pages, url_col, html_col).select("host", "html").mapInArrow(streams, STREAMS)
             .select("host", "stream", F.posexplode("slots")).select("host", "stream", "pos", "col.*")
             .groupBy("host", "stream", "pos", "slot", "repeated")
             .agg(F.count("*").alias("pages"), F.when(same, F.min("text").cast("string")).otherwise("").alias("text")))
    listed = F.array_sort(F.collect_list(F.struct("pos", "slot", "repeated", "pages", "text")))
    wrappers = materialize(slots.groupBy("host", "stream").agg(F.to_json(listed).alias("wrapper")), "page-streams")
    while True:
        counts = wrappers.groupBy("host").agg(F.count("*").alias("n"))
        if counts.filter("n > 1").isEmpty():
            return wrappers.select("host", "wrapper")
        part = F.pmod(F.xxhash64("wrapper"), F.ceil(F.col("n") / WRAPPERS_AT_A_TIME))
        wrappers = materialize(wrappers.join(counts, "host").select("host", part.alias("part"), "wrapper")
                               .groupBy("host", "part").applyInPandas(_aligned, "host string, wrapper string"), "wrappers")


def _stream(html: bytes) -> tuple[str, list[dict]]:
    """A page's token stream: its name, and its slots with the hash of each text that isn't repeated."""
    found = blocks(html.decode("utf-8", "replace"))
    names, at, repeated = fold([b.slot for b in found])
    texts = {i: xxhash.xxh3_64_intdigest(b.text.encode("utf-8", "replace")) >> 1 for i, b in zip(at, found)}
    return (xxhash.xxh3_128_hexdigest("\n".join(names).encode()),
            [{"slot": n, "repeated": r, "text": None if r else texts[i]} for i, (n, r) in enumerate(zip(names, repeated))])


def _aligned(group: pd.DataFrame) -> pd.DataFrame:
    ordered = sorted(map(_read, group["wrapper"]), key=lambda w: (-max(s.pages for s in w), w))
    wrapper = reduce(align, ordered)
    return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [json.dumps([s._asdict() for s in wrapper])]})


def _hosted(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    url, html = F.col(f"`{url_col}`").cast("string"), F.col(f"`{html_col}`").cast("string")
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/?#]*//([^/?#]*)", 1))
    return pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text")]).alias("row"),
                        host.alias("host"), html.alias("html"))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None, url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``pages`` with the article's ``text`` in place of the html.

    ``wrappers`` comes from :func:`infer_wrappers`, by default over the same
    pages. Blocks of text are joined by a space in the order of the page, white
    space within a block is made single and character references are decoded. A
    page that is NULL or empty, or has no article, gets an empty text. Repeated
    rows each get theirs. A column of the input named ``text`` is replaced.
    """
    if wrappers is None:
        wrappers = infer_wrappers(pages, url_col, html_col)
    hosted = _hosted(pages, url_col, html_col).join(wrappers.select("host", "wrapper"), "host", "left")
    row = hosted.schema["row"]

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Article] = {}
        for batch in batches:
            found = []
            for wrapper, html in zip(batch.column("wrapper").to_pylist(), text_bytes(batch.column("html"))):
                if wrapper not in known:
                    known.clear() if len(known) >= WRAPPERS_AT_A_TIME else None
                    known[wrapper] = Article(_read(wrapper or "[]"))
                found.append(known[wrapper].text(blocks(html.decode("utf-8", "replace"))))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.string())], names=["row", "text"])

    schema = StructType([row, StructField("text", StringType())])
    return hosted.select("row", "wrapper", "html").mapInArrow(texts, schema).select("row.*", "text")


class Article:
    """The article's slots of one wrapper, and how the token streams met so far fit them."""

    def __init__(self, wrapper: list[Slot]):
        self.slots, self.chosen = [s.slot for s in wrapper], article_slots(wrapper)
        self.fits: dict[tuple[str, ...], list[bool]] = {}

    def text(self, found: list[Block]) -> str:
        names, at, _ = fold([b.slot for b in found])
        key = tuple(names)
        if key not in self.fits:
            if len(self.fits) >= WRAPPERS_AT_A_TIME:
                self.fits.clear()
            self.fits[key] = self._fit(names)
        return " ".join(b.text for b, i in zip(found, at) if self.fits[key][i])

    def _fit(self, names: list[str]) -> list[bool]:
        """Whether each slot of a page belongs to the article: as the wrapper's slot in its place, or of its name."""
        by_name = dict(zip(self.slots, self.chosen))
        fit = [by_name.get(name, False) for name in names]
        for i, k, n in SequenceMatcher(None, self.slots, names, autojunk=False).get_matching_blocks():
            fit[k:k + n] = self.chosen[i:i + n]
        return fit
