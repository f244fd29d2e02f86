"""Cuts HTML pages into their leaf blocks of text, each with the elements around it."""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that begin and end a block; text in all others runs on.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol
    optgroup option p pre search section select summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is never shown as text of the page.
HIDDEN = frozenset("script style title template noscript textarea iframe object svg math audio video canvas".split())
#: An element of the first kind ends open ones of the second, up to the nearest one of the third.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "option": ({"option"}, {"select"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, {"html"})}
#: So many of the elements around a block are kept, the innermost ones.
DEPTH = 64
_TAG_START = re.compile("<[A-Za-z/!?]")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A text with the elements around it, outermost first, each as its tag and the words of its class, id and role."""

    text: str
    path: tuple
    linked: int


@lru_cache(65536)
def _name_words(names: str) -> tuple[str, ...]:
    return tuple(dict.fromkeys(word.lower() for word in _PARTS.findall(names)))


class _Cutter(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple] = []
        self.parts: list[str] = []
        self.hidden: list[str] = []
        self.links = self.linked = 0

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers aren't needed

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, 0)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden or tag in HIDDEN:
            if tag in HIDDEN:
                self.hidden.append(tag)
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            if tag != "hr":
                if tag in ENDS:
                    self._end_open(*ENDS[tag])
                if self.open and self.open[-1][0] == "p":
                    self.open.pop()
                names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
                self.open.append((tag, _name_words(names)))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in HIDDEN:  # such an element written as empty hides nothing
            self.handle_starttag(tag, attrs)

    def _end_open(self, ended: set[str], within: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in within:
                return
            if self.open[i][0] in ended:
                del self.open[i:]

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag):]
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.end_block()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append(Block(text, tuple(self.open[-DEPTH:]), min(self.linked, len(text))))
            self.parts = []
        self.linked = 0


def cut_blocks(html: str) -> list[Block]:
    """The page's blocks that hold text, in order; character references are decoded, white space is a single space.

    A tag that the end of the page cuts off is left out.
    """
    tail = _TAG_START.search(html, html.rfind(">") + 1)
    cutter = _Cutter()
    cutter.feed(html[:tail.start()] if tail else html)
    cutter.close()
    cutter.end_block()
    return cutter.blocks
