"""Text of HTML elements carrying a class, via the standard library's parser.

This is the one place where a page is parsed in Python: Spark has no HTML
parser, and ``xpath`` needs well-formed XML.  The UDF is Arrow-batched and
returns one array of strings per page; everything else stays in Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingscope.tasks import ship_by_value

ship_by_value(__name__)

# Elements that never have content or an end tag.
VOID_ELEMENTS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}


class _ClassTextParser(HTMLParser):
    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.open: list[tuple[str, int | None]] = []
        self.found: list[list[str]] = []

    def _matches(self, attrs) -> bool:
        for name, value in attrs:
            if name == "class":
                return value is not None and self.css_class in value.split()
        return False

    def handle_starttag(self, tag, attrs):
        index = None
        if self._matches(attrs):
            self.found.append([])
            index = len(self.found) - 1
        if tag not in VOID_ELEMENTS:
            self.open.append((tag, index))

    def handle_startendtag(self, tag, attrs):
        if self._matches(attrs):
            self.found.append([])

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        for _, index in self.open:
            if index is not None:
                self.found[index].append(data)


def class_texts(html: str | None, css_class: str) -> list[str] | None:
    """Text of every element whose class list contains ``css_class`` exactly,
    in document order (nested elements where they open).  Tags are removed
    without adding anything, entities are decoded and nothing is trimmed."""
    if html is None:
        return None
    parser = _ClassTextParser(css_class)
    parser.feed(html)
    parser.close()
    return ["".join(parts) for parts in parser.found]


def class_text(html: Column, css_class: str) -> Column:
    """Column version of :func:`class_texts`: ``array<string>`` per page."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _texts(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: class_texts(page, css_class))

    return _texts(html)
