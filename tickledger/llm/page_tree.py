"""The block tree of an HTML page: elements, and the runs of text between their tags.

Tags that only mark up words within a line do not make blocks. Pages need not
be well formed: missing end tags are implied as browsers do for paragraphs, list
items and table cells, stray ones are passed over, and a page may break off
anywhere. Of a hidden element without an end tag only the tag is skipped, unless
browsers too read all that follows as its content.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)>|<[a-zA-Z/!?][^>]*(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    # Formulas
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup "
    "msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements whose content is plain characters up to their end tag, or the end of the page.
_RAW = frozenset("iframe script style textarea title".split())
#: Elements whose content is no page text. Of formulas, what is not shown: annotations repeat them in another notation.
HIDDEN = _RAW | frozenset("annotation annotation-xml mphantom noscript object svg template".split())
_EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: An element that begins ends an open one of these, up to the element that must surround it.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}


@dataclass
class Node:
    """An element, or a run of text if ``text`` is set."""

    parent: int
    tag: str
    names: tuple[str, ...] = ()
    text: str | None = None
    linked: int = 0
    """Characters of the text that are links."""
    attributes: str = field(default="", repr=False)


def _element_ends(html: str, tag: str) -> dict[int, int]:
    """Where each element ``tag`` that has an end tag of its own ends, by where its content starts."""
    ends, begun = {}, []
    for m in re.finditer(rf"""<(/?){re.escape(tag)}(?![^\s/>])(?:[^>"']|"[^"]*"|'[^']*')*>""", html, re.I):
        if not m[1]:
            if not m[0].endswith("/>"):
                begun.append(m.end())
        elif begun:
            ends[begun.pop()] = m.end()
    return ends


def parse(html: str) -> list[Node]:
    """The page's nodes, each after its parent; the first is the page itself."""
    nodes, stack = [Node(-1, "page")], [0]
    run: list[str] = []
    linked = in_link = at = 0
    ends: dict[str, dict[int, int]] = {}

    def end_run() -> None:
        nonlocal run, linked
        if run:
            text = _SPACE.sub(" ", unescape("".join(run))).strip()
            if text:
                nodes.append(Node(stack[-1], "text", text=text, linked=linked))
            run, linked = [], 0

    def close(tags: set[str], until: set[str] = frozenset()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = nodes[stack[depth]].tag
            if tag in tags:
                del stack[depth:]
                return
            if tag in until:
                return

    while m := _MARKUP.search(html, at):
        if m.start() > at:
            run.append(html[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = int(not m["end"])
            elif tag == "br":
                run.append(" ")
            continue
        if tag in HIDDEN:
            if m["end"] or m["rest"].endswith("/"):
                continue
            if tag in _RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            else:
                if tag not in ends:
                    ends[tag] = _element_ends(html, tag)
                at = ends[tag].get(at, at)
            continue
        end_run()
        in_link = 0
        if m["end"]:
            close({tag})
            continue
        close({"p"}, {"table", "td", "th", "button"})
        if tag in _ENDS:
            close(*_ENDS[tag])
        if tag in _EMPTY:
            continue
        rest = m["rest"]
        names = tuple(dict.fromkeys(p.lower() for n in _NAMES.findall(rest) for p in _NAME_PART.findall(n))) if rest else ()
        nodes.append(Node(stack[-1], tag, names, attributes=rest))
        stack.append(len(nodes) - 1)
    if at < len(html):
        run.append(html[at:])
        linked += in_link * (len(html) - at)
    end_run()
    return nodes
