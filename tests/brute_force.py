"""Brute-force reference implementations that share no code with the library."""

import re
from collections import defaultdict
from fractions import Fraction
from functools import cache
from html.parser import HTMLParser
from itertools import accumulate

LOCAL_WORDS = set(
    "near hour hours location open mall today close closest closed area service my store atm branch".split()
)
QUESTION_WORDS = set(
    "who what where when how why mean meaning represent chart guide".split()
)


@cache
def ratio(left, right):
    if not left or not right:
        return 0
    prev_row = [0] * (len(right) + 1)
    for left_char in left:
        row = [0]
        for index, right_char in enumerate(right):
            row.append(
                prev_row[index] + 1
                if left_char == right_char
                else max(row[-1], prev_row[index + 1])
            )
        prev_row = row
    return int(Fraction(200 * prev_row[-1], len(left) + len(right)) + Fraction(1, 2))


def partial(left, right):
    shorter, longer = sorted((left, right), key=len)
    return max(
        ratio(shorter, longer[start : start + len(shorter)])
        for start in range(len(longer) - len(shorter) + 1)
    )


def tokens(text):
    return sorted("".join(c if c.isalnum() else " " for c in text.lower()).split())


def token_sort(left, right):
    return ratio(" ".join(tokens(left)), " ".join(tokens(right)))


def token_set(left, right):
    left, right = set(tokens(left)), set(tokens(right))
    common_tokens = sorted(left & right)
    common_text, left_text, right_text = (
        " ".join(common_tokens + sorted(diff))
        for diff in ((), left - right, right - left)
    )
    return max(
        ratio(common_text, left_text),
        ratio(common_text, right_text),
        ratio(left_text, right_text),
    )


def similarity_scores(left, right):
    return (
        ratio(left, right),
        partial(left, right),
        token_sort(left, right),
        token_set(left, right),
    )


def classify_query(query, brand_terms):
    score = max(
        (token_set(term, query) for term in brand_terms if term is not None), default=0
    )
    words = set(re.split(r"[ \t\n\v\f\r]", query.lower()))
    return (
        score,
        "Branded" if score >= 75 else "Not Branded",
        int(bool(words & LOCAL_WORDS)),
        int(bool(words & QUESTION_WORDS)),
    )


def clean_name(name):
    seen, cleaned_tokens = set(), []
    for token in name.replace("&", "&amp;").split():
        if token in seen or token not in ("/", "\\", "-", "!", "hotel", "Hotel"):
            cleaned_tokens.append(token)
        seen.add(token)
    return " ".join(cleaned_tokens)


def build_lookup_url(name, city_id):
    if name is None or city_id is None:
        return None
    encoded_name = clean_name(name).replace(" ", "%20")
    return f"https://stays.example/results/?rooms=1&adults=2&hotel_name={encoded_name}&city_id={city_id}"


class _ElementParser(HTMLParser):
    """Parse each HTML element into [classes, content start offset, content end offset]."""

    def __init__(self, html):
        super().__init__(convert_charrefs=False)
        self.line_starts = [0, *accumulate(len(line) + 1 for line in html.split("\n"))]
        self.elements = []
        self.unclosed = defaultdict(list)
        self.feed(html)

    def here(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def handle_starttag(self, tag, attrs):
        element = [
            set((dict(attrs).get("class") or "").split()),
            self.here() + len(self.get_starttag_text()),
            None,
        ]
        self.elements.append(element)
        self.unclosed[tag].append(element)

    def handle_endtag(self, tag):
        if self.unclosed[tag]:
            self.unclosed[tag].pop()[2] = self.here()


def _extract_inner_html(html, *classes):
    return [
        html[start:end]
        for element_classes, start, end in _ElementParser(html).elements
        if element_classes.issuperset(classes)
    ]


def parse_rating(card_html):
    icons = re.findall(
        r"rs_icon rs_diamond_(red|black) rs_diamond_\1--([1-5])",
        "".join(filter(str.isascii, card_html)),
    )
    if not icons:
        return "No Diamond Award Found"
    colour, level = max(icons)
    return f"{colour.title()} Diamond Award: {level}"


@cache
def cards(html):
    """Return (html, name, rating) for each listing card on a page."""
    return [
        (
            card_html,
            next(
                iter(_extract_inner_html(card_html, "rs_hotel_name", "rs_a_style")),
                None,
            ),
            parse_rating(card_html),
        )
        for card_html in _extract_inner_html(html or "", "rs_media_content")
    ]


def parse_first_card(html):
    return next(iter(cards(html)), (None, None, None))


def get_latest_pages(pages):
    sorted_pages = sorted(
        pages, key=lambda page: (page["fetched_at"], page["fetch_id"])
    )
    return {page["url"]: page for page in sorted_pages if page["html"] is not None}


def match(name, city_id, latest_pages):
    """Return (fetch_id, status, best_score, contains_match, fuzzy_match, rating) for a location."""
    url = build_lookup_url(name, city_id)
    if url not in latest_pages:
        return None, "no_url" if url is None else "no_page", None, False, False, None
    fetch_id, (html, card_name, rating) = latest_pages[url][
        "fetch_id"
    ], parse_first_card(latest_pages[url]["html"])
    if html is None:
        return fetch_id, "no_card", None, False, False, None
    name_variants = (name, clean_name(name))
    contains_match = any(
        variant in "".join(filter(str.isascii, html)) for variant in name_variants
    )
    if card_name is None:
        return fetch_id, "no_card_name", None, contains_match, False, rating
    best_score = max(
        max(similarity_scores(variant, card_name)) for variant in name_variants
    )
    return fetch_id, "compared", best_score, contains_match, best_score > 80, rating


def components(nodes, edges):
    """Map each node to its connected component, as a frozenset."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def trigram_similarity(left, right):
    left, right = (
        {text[start : start + 3] for start in range(len(text) - 2)}
        for text in (left, right)
    )
    return Fraction(len(left & right), len(left | right)) if left and right else 0


def area_under_roc(labelled_scores):
    positive_scores = [score for label, score in labelled_scores if label]
    negative_scores = [score for label, score in labelled_scores if not label]
    return sum(
        (p > n) + (p == n) / 2 for p in positive_scores for n in negative_scores
    ) / (len(positive_scores) * len(negative_scores))


def deduplicate(rows, id_column):
    return list({row[id_column]: row for row in rows}.values())


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def compute_search_metrics(rows):
    clicks = sum(row["clicks"] for row in rows)
    impressions = sum(row["impressions"] for row in rows)
    weighted_position_sum = sum(row["position"] * row["impressions"] for row in rows)
    return (
        (clicks, impressions, clicks / impressions, weighted_position_sum / impressions)
        if impressions
        else (clicks, impressions, None, None)
    )
