"""Flattening HTML into a run of text blocks. No tree is built, and broken markup is tolerated."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from creditroll.llm.arrow_tasks import arrow_column
from creditroll.llm.tables import text_or_empty

# What the markup around a block says about it.
ARTICLE = "article"
FURNITURE = "furniture"
UNMARKED = "unmarked"

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that begin and end a block.
_BREAKING = _HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
# Elements without an end tag.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not read as text.
_UNREAD = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Elements that the next one of their kind ends.
_SELF_ENDING = frozenset("a dd dt li td th tr".split())
# Tags and ARIA roles, then words in ids and classes, that mark the furniture around an article.
_FURNITURE_ROLES = frozenset(
    """alert aside banner complementary contentinfo dialog footer menu nav navigation
    search""".split()
)
_FURNITURE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright foot footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share side sidebar social sponsor sponsored
    subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Classes such as "has-sidebar" or "tag-cookies" do not say what the element itself is.
_INCIDENTAL_CLASS = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*|\b(?:has|with)-\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Marked sections and endless numbers in references make the standard parser raise.
_MARKED_SECTION = re.compile(r"<!\[")
_ENDLESS_REFERENCE = re.compile(r"&#[0-9]{100,}")
# Gives scripts that are written without spaces a fair word count.
_MOST_BYTES_PER_WORD = 12


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    is_heading: bool
    region: str


_BLOCKS_KIND = (
    "array<struct<text: string, words: bigint, link_density: double, is_heading: boolean,"
    " region: string>>"
)
_FIELD_TYPES = (pa.string(), pa.int64(), pa.float64(), pa.bool_(), pa.string())
_BLOCKS_TYPE = pa.list_(pa.struct(zip(Block._fields, _FIELD_TYPES)))


def text_blocks(html: Column | str) -> Column:
    """The `Block`s of a whole page in order; none for a null page."""
    return arrow_column(_flatten_all, _BLOCKS_KIND, text_or_empty(html))


def flatten(html: str) -> list[Block]:
    """References are decoded, white space becomes one space, and empty blocks are left out."""
    reader = _BlockReader()
    reader.feed(_ENDLESS_REFERENCE.sub("&#0", _MARKED_SECTION.sub("<! ", html)))
    reader.close()
    return reader.blocks


def _flatten_all(pages: pa.Array) -> pa.Array:
    return pa.array([flatten(html) for html in pages.to_pylist()], _BLOCKS_TYPE)


class _Open(NamedTuple):
    """An open element, with what its content inherits."""

    tag: str = ""
    region: str = UNMARKED
    is_settled: bool = False
    is_unread: bool = False
    is_link: bool = False
    is_heading: bool = False

    def child(self, tag: str, attributes: dict[str, str | None]) -> "_Open":
        is_marking = tag in _BREAKING and tag != "body"
        region = (
            self._region(tag, attributes)
            if is_marking
            else (self.region, self.is_settled)
        )
        style = (attributes.get("style") or "").replace(" ", "")
        is_hidden = tag in _UNREAD or "hidden" in attributes or "display:none" in style
        is_link = self.is_link or (tag == "a" and "href" in attributes)
        is_heading = tag in _HEADINGS or (self.is_heading and not is_marking)
        return _Open(tag, *region, self.is_unread or is_hidden, is_link, is_heading)

    def _region(self, tag: str, attributes: dict[str, str | None]) -> tuple[str, bool]:
        """A child's region, and whether that is settled for all inside it, as for comments."""
        roles = {tag, attributes.get("role")}
        names = f"{attributes.get('id') or ''} {attributes.get('class') or ''}"
        words = set(
            map(str.lower, _NAME_WORD.findall(_INCIDENTAL_CLASS.sub("", names)))
        )
        if "main" in roles:
            return ARTICLE, False
        if self.is_settled or roles & _FURNITURE_ROLES or words & _FURNITURE_WORDS:
            return FURNITURE, True
        if "article" in roles or words & _ARTICLE_WORDS:
            return ARTICLE, False
        if tag == "form" or ("header" in roles | words and self.region != ARTICLE):
            return FURNITURE, False
        return self.region, False


class _BlockReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Open()]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._linked_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BREAKING and not self._open[-1].is_unread:
            self._end_block()
            if tag != "br" and self._open_tags["p"]:
                self.handle_endtag("p")
        if tag in _SELF_ENDING and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        if tag not in _VOID:
            self._open.append(self._open[-1].child(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """End the innermost such element, if there is one, and all that was left open inside it."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            if self._open[-1].tag in _BREAKING and not self._open[-1].is_unread:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._texts.append(data)
            if self._open[-1].is_link:
                self._linked_chars += sum(map(len, data.split()))

    def close(self) -> None:
        """A tag or comment that the end of the page cuts off is no text."""
        if self.rawdata.startswith("<"):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if words := "".join(self._texts).split():
            text, around = " ".join(words), self._open[-1]
            count = max(len(words), len(text.encode()) // _MOST_BYTES_PER_WORD)
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, count, link_density, around.is_heading, around.region)
            )
        self._texts, self._linked_chars = [], 0
