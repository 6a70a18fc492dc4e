"""Split raw HTML into its blocks of text, each with the elements around it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([A-Za-z][A-Za-z0-9:-]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HINT = re.compile("class|id|role", re.I)
#: Their content is no text of the page, and ends only at their own end tag.
HIDDEN = frozenset("script style title template noscript textarea iframe".split())
#: Their content is no text of the page either, but they also end with the element around them.
CONTROLS = frozenset("select button svg object".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand in a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: What closes an open element of the same kind, up to the nearest of its containers.
CONTAINERS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "button": set(), "select": set()}


@dataclass(frozen=True)
class Block:
    """A block's text, the elements around it from the outermost on, each with the words of
    its class, id and role, and how many characters are inside links."""
    path: tuple[str, ...]
    text: str
    linked: int


def _described(name: str, attributes: str) -> str:
    words = [name]
    for found in NAMING.finditer(attributes) if HINT.search(attributes) else ():
        words += re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", found[1] or found[2] or found[3] or "").lower())
    return " ".join(words)


def blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order, without empty ones.

    Character references are decoded, and white space becomes single spaces. Broken markup
    is read leniently: unclosed paragraphs end where the next block begins.
    """
    html = html or ""
    found: list[Block] = []
    names: list[str] = []
    path: list[str] = []
    parts: list[str] = []
    around: tuple[str, ...] = ()
    at = linked = 0

    def add(raw: str) -> None:
        nonlocal around, linked
        if not CONTROLS.isdisjoint(names):
            return
        text = unescape(raw) if "&" in raw else raw
        if text.strip():
            around = around or tuple(path)
            linked += len(text) if "a" in names else 0
        parts.append(text)

    def end_block() -> None:
        nonlocal around, linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(around, text, linked))
        parts.clear()
        around, linked = (), 0

    def close(name: str, inside: set[str] = frozenset()) -> None:
        for i in range(len(names) - 1, -1, -1):
            if names[i] == name:
                del names[i:], path[i:]
                return
            if names[i] in inside:
                return

    text_from = 0
    while (at := html.find("<", at)) >= 0:
        tag = TAG.match(html, at)
        if not tag:  # a lone < is text
            at += 1
            continue
        if at > text_from:
            add(html[text_from:at])
        at = text_from = tag.end()
        ending, name, attributes = (tag[1], tag[2], tag[3]) if tag[2] else (tag[4], tag[5], tag[6])
        if not name:
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            end_block()
        if ending:
            close(name)
        elif name in HIDDEN:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            at = text_from = end.end() if end else len(html)
        elif name not in VOID and not attributes.endswith("/"):
            if name in CONTAINERS:
                close(name, CONTAINERS[name])
            elif name not in INLINE and name not in CONTROLS and "p" in names:
                unclosed = {"p", "button", "select", "svg"} if name == "p" else {"p"}
                close("p", {n for n in names if n not in INLINE and n not in unclosed})
            names.append(name)
            path.append(_described(name, attributes))
    add(html[text_from:])
    end_block()
    return found
