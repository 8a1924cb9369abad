"""Reading a web page as a tree of blocks with their texts."""

from __future__ import annotations

import html
import re

#: Elements that form blocks; all others are inline and only add to the text of the block around them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th"
    " thead tr ul".split()
)
#: Elements whose content is no text of the page. In the first ones tags don't count.
_RAW = frozenset("script style noscript title textarea iframe".split())
HIDDEN = _RAW | frozenset("template select button object svg math audio video canvas".split())
#: The open elements that a start tag ends, and those beyond which it ends none.
_PARAGRAPH = frozenset({"p"}), frozenset("table caption td th".split())
_ROW, _CELL = frozenset("tr td th caption p".split()), frozenset("td th p".split())
_ENDS = (
    {"li": (frozenset("li p".split()), frozenset("ul ol menu dir table td th".split()))}
    | dict.fromkeys(("dd", "dt"), (frozenset("dd dt p".split()), frozenset("dl table td th".split())))
    | dict.fromkeys(("tbody", "thead", "tfoot"), (_ROW | {"tbody", "thead", "tfoot"}, frozenset({"table"})))
    | {"tr": (_ROW, frozenset({"table"}))}
    | dict.fromkeys(("td", "th"), (_CELL, frozenset("tr table".split())))
)
#: Elements may nest this deep; what lies deeper counts as text of the deepest one.
DEPTH = 100
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/<>]*)((?:[^"'<>]|"[^"]{0,1000}"|'[^']{0,1000}')*+|[^<>]*+)>""", re.S
)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


class Block:
    """A block element: its tag, its symbol (tag and first word of its class or id), and all words of its names.

    ``parts`` holds, in order, the blocks within it and its own texts as (text, number of characters in links).
    """

    __slots__ = ("tag", "symbol", "names", "parts", "shape")

    def __init__(self, tag: str, attributes: str = ""):
        found = {k.lower(): (a or b or c).lower() for k, a, b, c in _NAMED.findall(attributes)} if attributes else {}
        first = _WORD.search(found.get("class") or found.get("id") or "")
        self.tag, self.symbol = tag, f"{tag}.{first[0]}" if first else tag
        self.names = frozenset(_WORD.findall(" ".join(found.values())))
        self.parts: list[Block | tuple[str, int]] = []
        self.shape = 0

    @property
    def children(self) -> list[Block]:
        return [p for p in self.parts if isinstance(p, Block)]


def _behind(page: str, at: int, name: str) -> int | None:
    """Where the page goes on behind a hidden element that starts before ``at``; None if it has no end tag."""
    depth = 1
    for tag in re.compile(rf"<(/?){name}\b[^>]*>", re.I).finditer(page, at):
        depth += -1 if tag[1] else name not in _RAW
        if not depth:
            return tag.end()
    return None


def parse(page: str) -> Block:
    """The blocks of a page, with tags that are left out put in as browsers do: a new block ends an open paragraph, a new item
    the one before, and an end tag everything opened within.

    Character references are decoded, and white space within a text becomes one blank. Markup, comments, scripts, styles and
    form fields are left out.
    """
    root = Block("root")
    stack, text, linked, in_link, endless = [root], [], 0, False, set()

    def close(at: int) -> None:
        nonlocal linked
        found = " ".join(html.unescape("".join(text)).split())
        if found:
            stack[-1].parts.append((found, min(linked, len(found))))
        text.clear()
        linked = 0
        del stack[at:]

    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        end = tag.start() if tag else len(page)
        text.append(page[at:end])
        linked += (end - at) * in_link
        at = tag.end() if tag else end
        if not tag or not tag[2]:
            continue
        name, ending = tag[2].lower(), bool(tag[1])
        if name in HIDDEN and not ending and name not in endless and not tag[3].endswith("/"):
            behind = _behind(page, at, name)
            if behind is None:
                endless.add(name)
            at = behind or (len(page) if name in _RAW else at)
        elif name == "br":
            text.append(" ")
        elif name == "a":
            in_link = not ending
        elif name in BLOCKS and ending:
            # One that ends nothing still parts the texts around it.
            close(next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), len(stack)))
        elif name in BLOCKS:
            ends, until = _ENDS.get(name, _PARAGRAPH)
            first = len(stack)
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in until:
                    break
                if stack[i].tag in ends:
                    first = i
            close(first)
            if name != "hr" and len(stack) < DEPTH:
                block = Block(name, tag[3])
                stack[-1].parts.append(block)
                stack.append(block)
    close(len(stack))
    return root
