"""Extract reviews and the review counter from a crawled HTML page.

Real pages are not well-formed XML, which rules out Spark's XPath functions. An end tag closes the nearest
matching open element and all of its descendants. Any remaining elements are closed at the end of the page.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Selectors for the film site: an element's tag and class, or a pattern matching a list item's id.
COUNTER_SELECTOR = ("li", "all")
REVIEW_SELECTOR = ("div", "reviewItem")
TITLE_SELECTOR = ("p", "sub_title")
TEXT_TAG = "table"
MARK_ID_PATTERNS = {"good": re.compile("li_good_.*_a"), "bad": re.compile("li_bad.*_a")}

# HTML elements that have no content, and those whose content is code.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CODE_TAGS = frozenset(("script", "style"))

READ_AHEAD = 1_024


@dataclass(slots=True)
class _Element:
    tag: str
    styled: bool
    start: int
    end: int | None = None
    parts: dict[str, "_Element"] = field(default_factory=dict)


class _PageParser(HTMLParser):
    """Collects a page's text fragments and records the range spanned by the counter and by each review part."""

    def __init__(self):
        super().__init__()
        self.counter: _Element | None = None
        self.reviews: list[_Element] = []
        self._pieces: list[str] = []
        self._open: list[_Element] = []
        self._open_tags: Counter[str] = Counter()
        self._open_reviews: list[_Element] = []

    def text_of(self, element: _Element | None) -> str | None:
        return element and "".join(self._pieces[element.start : element.end])

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            return
        attributes = dict(attrs)
        element = _Element(tag, "style" in attributes, len(self._pieces))
        self._open.append(element)
        self._open_tags[tag] += 1
        selectors = [
            (tag, class_name) for class_name in (attributes.get("class") or "").split()
        ]
        if REVIEW_SELECTOR in selectors:
            self.reviews.append(element)
            self._open_reviews.append(element)
        elif TITLE_SELECTOR in selectors:
            self._offer("title", element)
        elif tag == TEXT_TAG:
            self._offer("text", element)
        elif tag == "li":
            if COUNTER_SELECTOR in selectors:
                self.counter = self.counter or element
            for part, pattern in MARK_ID_PATTERNS.items():
                if pattern.search(attributes.get("id") or ""):
                    self._offer(part, element)

    def handle_endtag(self, tag):
        closed = not self._open_tags[tag]
        while not closed:
            element = self._open.pop()
            element.end = len(self._pieces)
            self._open_tags[element.tag] -= 1
            if self._open_reviews and self._open_reviews[-1] is element:
                self._open_reviews.pop()
            closed = element.tag == tag

    def handle_data(self, data):
        if self._open and self._open[-1].tag not in CODE_TAGS:
            self._pieces.append(data)

    def _offer(self, part: str, element: _Element) -> None:
        for review in reversed(self._open_reviews):
            if review.parts.setdefault(part, element) is not element:
                break


def review_parts(html: str) -> list[dict]:
    """Return ``title``, ``text``, ``good_styled`` and ``bad_styled`` per review in page order, with None if missing."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    return [
        {
            **{
                part: parser.text_of(review.parts.get(part))
                for part in ("title", "text")
            },
            **{
                f"{mark}_styled": getattr(review.parts.get(mark), "styled", None)
                for mark in MARK_ID_PATTERNS
            },
        }
        for review in parser.reviews
    ]


def counter_text(html: str) -> str | None:
    """Return the text of the page's first review counter. Parsing stops once that element is closed."""
    parser = _PageParser()
    for offset in range(0, len(html), READ_AHEAD):
        parser.feed(html[offset : offset + READ_AHEAD])
        if parser.counter and parser.counter.end is not None:
            break
    parser.close()
    return parser.text_of(parser.counter)
