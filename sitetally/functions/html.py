"""Extract result cards from stored HTML pages.

Spark's built-in expressions cannot match nested elements, and its XPath functions reject ordinary HTML, so tags
are parsed in Python. Cards are returned verbatim, without decoding entities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_replace

from sitetally.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
# Comments, scripts and styles match as a whole, so that markup inside them is skipped. A tag truncated at
# the end of the page also matches, without its closing bracket.
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|(?P<raw>script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?:</(?P=raw)(?=[\s/>])|\Z)"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?P<bracket>>?))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_WORD = re.compile(r"\S+", re.ASCII)
_REST_OF_TAG = re.compile(rf"{_ATTRIBUTES}>?", re.ASCII)
# Exclude the separators U+001C-001F, which Python treats as whitespace but Unicode does not.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
# A decimal character reference longer than any valid code point. Python's int conversion rejects very long ones.
_LONG_REFERENCE = re.compile(r"&#([0-9]{8,})")
# Tags that produce a line break in the extracted text.
_LINE_BREAK_TAGS = frozenset(
    "br div p li ul ol table tr td th h1 h2 h3 h4 h5 h6".split()
)

_CARDS_TYPE = pa.list_(
    pa.struct([("card_html", pa.string()), ("card_name", pa.string())])
)


def _parse_classes(attributes: str) -> set[str]:
    for name, *value in _ATTRIBUTE.findall(attributes):
        if name.lower() == "class":
            return set(_WORD.findall("".join(value)))
    return set()


def _extract_inner_html(html: str, tag: str, start: int) -> str:
    """Return the HTML from `start` to the matching closing tag, or to the end of the page if it is unclosed."""
    depth = 1
    for match in _MARKUP.finditer(html, start):
        if match["bracket"] and match["tag"].lower() == tag:
            depth += -1 if match["end"] else 1
            if depth == 0:
                return html[start : match.start()]
    return html[start:]


def iter_inner_html(html: str, classes: Sequence[str]) -> Iterator[str]:
    """Yield the inner HTML of each element that has all the given classes, in document order."""
    if classes[0] not in html:
        return
    for match in _MARKUP.finditer(html):
        attributes = match["attributes"]
        if (
            attributes
            and classes[0] in attributes
            and match["bracket"]
            and not match["end"]
        ):
            if _parse_classes(attributes).issuperset(classes):
                yield _extract_inner_html(html, match["tag"].lower(), match.end())


def extract_result_cards(
    html: Column,
    card_classes: Sequence[str],
    name_classes: Sequence[str],
    first_only: bool = False,
) -> Column:
    """Extract a page's cards as an array of (`card_html`, `card_name`) structs; empty for a null page."""

    def parse_cards(page: str | None) -> list[tuple[str, str | None]]:
        cards = islice(
            iter_inner_html(page or "", card_classes), 1 if first_only else None
        )
        return [
            (card, next(iter_inner_html(card, name_classes), None)) for card in cards
        ]

    @arrow_udf("array<struct<card_html:string,card_name:string>>")
    def extract_cards_udf(pages: pa.Array) -> pa.Array:
        return pa.array([parse_cards(page) for page in pages.to_pylist()], _CARDS_TYPE)

    return extract_cards_udf(html)


def _decode_entities(text: str) -> str:
    """Decode character references. Long ones are truncated to eight digits, enough to detect an out-of-range value."""
    return unescape(
        _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def html_to_text(html: str) -> str:
    """Return the visible text: strip tags, comments, scripts and styles, decode entities once, collapse whitespace."""
    lines, position = [[]], 0
    while match := _MARKUP.search(html, position):
        lines[-1].append(_decode_entities(html[position : match.start()]))
        position = (
            _REST_OF_TAG.match(html, match.end()).end() if match["raw"] else match.end()
        )
        if (match["tag"] or "").lower() in _LINE_BREAK_TAGS:
            lines.append([])
    lines[-1].append(_decode_entities(html[position:]))
    return "\n".join(
        filter(
            None, (_WHITE_SPACE.sub(" ", "".join(parts)).strip(" ") for parts in lines)
        )
    )


def extract_first_card_text(html: Column, card_classes: Sequence[str]) -> Column:
    """Apply `html_to_text` to a page's first card; null if the page has no cards."""

    @arrow_udf("string")
    def extract_text_udf(pages: pa.Array) -> pa.Array:
        cards = (
            next(iter_inner_html(page or "", card_classes), None)
            for page in pages.to_pylist()
        )
        return pa.array([card and html_to_text(card) for card in cards], pa.string())

    # Mark the UDF nondeterministic; otherwise a filter on the result makes Spark parse every page twice.
    return extract_text_udf.asNondeterministic()(html)


def strip_markup(html: Column) -> Column:
    """Replace each tag and entity in a short HTML fragment with a space."""
    return regexp_replace(html, r"<[^>]*>|&#?\w+;", " ")
