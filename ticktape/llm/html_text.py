"""Text lines of an HTML page, each with what the markup says about it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|template|noscript|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?/][^a-zA-Z][^>]*>|<![^>]*>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>", re.S | re.I)
#: Elements that begin and end a line of their own.
BLOCKS = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary "
             "table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of the same list begins beside them.
ENDS_ITSELF = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
               "th": ("td", "th"), "option": ("option",)}
#: Elements around the page's own text, and names of classes or ids of such parts.
FURNITURE = set("nav footer aside form menu dialog button head".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|modal|nav|navbar|navigation|newsletter|"
    r"notice|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
TEXT_ROOTS = ("article", "main")


class Line(NamedTuple):
    """``furniture``: the markup names a part around the text. ``root``: inside an article or main
    element. ``slot``: the elements that lead to the line."""

    text: str
    furniture: bool
    root: bool
    slot: str


def page_lines(page: str | None) -> list[Line]:
    """The non-empty lines of a page in order. Unclosed elements end with the one around them."""
    page, lines, parts, at = page or "", [], [], 0
    stack: list[tuple[str, bool, bool, str]] = [("", False, False, "")]  # element, furniture, root, slot

    def end_line() -> None:
        text = "".join(parts)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            lines.append(Line(text, *stack[-1][1:]))
        parts.clear()

    for token in TOKEN.finditer(page):
        parts.append(page[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append("\n")
        elif token["end"]:
            depth = len(stack) - 1
            while depth and stack[depth][0] != name:
                depth -= 1
            if depth:
                if stack[-1][3] != stack[depth - 1][3]:  # a block ends
                    end_line()
                del stack[depth:]
        else:
            if name in BLOCKS:
                end_line()
                if stack[-1][0] == "p" or stack[-1][0] in ENDS_ITSELF.get(name, ()):
                    stack.pop()
            more = token["more"]
            if name not in VOID and not more.endswith("/"):
                _, furniture, root, slot = stack[-1]
                named = more and any(FURNITURE_NAMES.search(" ".join(x)) for x in NAMES.findall(more))
                own = name in FURNITURE or name == "header" and not root or bool(named) and name not in ("html", "body", *TEXT_ROOTS)
                stack.append((name, furniture or own, root or name in TEXT_ROOTS and not furniture,
                              f"{slot}/{name}" if name in BLOCKS else slot))
    parts.append(page[at:])
    end_line()
    return lines


def common_lines(a: list, b: list) -> list[tuple[int, int]]:
    """Positions of a longest common subsequence of two lists.

    Rows of the length table are whole numbers whose bits say where the length does not grow,
    so a row takes one addition. Items that only one list has are left out first.
    """
    shared = set(a) & set(b)
    left, right = ([i for i, x in enumerate(y) if x in shared] for y in (a, b))
    places: dict = {}
    for bit, i in enumerate(left):
        places[a[i]] = places.get(a[i], 0) | 1 << bit
    flat, rows, ones = (1 << len(left)) - 1, [], (1 << len(left)) - 1
    for j in right:
        grown = flat & places[b[j]]
        flat = (flat + grown | flat - grown) & ones
        rows.append(flat)
    found, i, j = [], len(left) - 1, len(right) - 1
    while i >= 0 and j >= 0:
        if rows[j] >> i & 1:
            i -= 1
        elif j and not rows[j - 1] >> i & 1:
            j -= 1
        else:
            found.append((left[i], right[j]))
            i, j = i - 1, j - 1
    return found[::-1]
