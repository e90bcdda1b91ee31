"""Parse an HTML page into a tree of the content a browser would display.

The parser follows the HTML standard where it affects the text: omitted start and end tags are
implied, misplaced table content is moved before the table (foster parenting), scripts are treated
as raw text, and any input produces a tree. Non-displayed elements are parsed but never attached.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Elements nested deeper than this become siblings, as in browsers. Their text is kept.
MAX_DEPTH = 200


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard's parsing and rendering rules.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("ul ol menu dir")
PREFORMATTED = _tag_set("pre listing xmp textarea")
PARAGRAPHS = (
    HEADINGS | LISTS | PREFORMATTED | _tag_set("p blockquote dl figure hr table")
)
BLOCKS = PARAGRAPHS | _tag_set(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form "
    "header hgroup legend li main nav search section summary"
)
CELLS = _tag_set("td th")
_SECTIONS = _tag_set("thead tbody tfoot")
_TABLE_FRAME = _SECTIONS | _tag_set("table tr")
_TABLE_PARTS = _SECTIONS | CELLS | _tag_set("tr caption")
_SCOPE = CELLS | _tag_set("table caption template button object")
_ITEM_SCOPE = _SCOPE | BLOCKS - _tag_set("address div p")
_VOID = _tag_set(
    "area base br embed frame hr img input link meta param source track wbr"
)
_IGNORED = _tag_set("html head body col colgroup")
_NOT_DISPLAYED = _tag_set(
    "script style title template noscript noframes noembed iframe datalist rp "
    "svg canvas audio video"
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I | re.A)
    for tag in _tag_set(
        "script style title textarea xmp noscript noframes noembed iframe"
    )
}

# Matches a tag, comment or declaration. If unclosed, the match extends to the end of the page.
_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.S | re.A,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_STYLE = re.compile(r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]+)")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Element:
    """An HTML element whose children are elements or text strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    displayed: bool = True
    visible: bool = True
    children: list = field(default_factory=list)
    # For tables: foster-parented content that is outside any cell and rendered before the table.
    strays: list = field(default_factory=list)


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


class _TreeBuilder:
    def __init__(self):
        self.root = Element("body")
        self._stack, self._open = [self.root], Counter()

    def text(self, text: str) -> None:
        parent = self._stack[-1]
        if parent.visible and (parent.tag not in _TABLE_FRAME or text.strip()):
            self._attach(text)

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _IGNORED or (tag in _TABLE_PARTS and not self._open["table"]):
            return
        self._imply_tags_before(tag)
        matches = reversed(_ATTRIBUTE.findall(raw_attrs)) if raw_attrs else ()
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        is_foreign = tag in ("svg", "math") or self._open["svg"] or self._open["math"]
        self._insert(
            tag,
            attributes,
            tag in _VOID or bool(is_foreign and raw_attrs.endswith("/")),
        )

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._open["p"]):
            self._insert(tag, {}, empty=True)
        elif tag == "template":
            self._close({tag}, frozenset())
        elif tag in _TABLE_PARTS or tag == "table":
            self._close({tag}, {"table", "template"})
        elif tag in BLOCKS or tag in _NOT_DISPLAYED or tag in _SCOPE:
            self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPE)
        else:
            # Blocks stay open when their enclosing inline element closes: <b><p>one</b> line</p>.
            for element in self._close({tag}, _SCOPE):
                if element.tag in BLOCKS and element.displayed:
                    self._push(element)

    def in_drawing(self) -> bool:
        return self._open["svg"] > 0

    def _imply_tags_before(self, tag: str) -> None:
        if tag in _TABLE_PARTS:
            self._close(CELLS | {"caption"}, {"table"})
            while self._stack[-1].tag not in _TABLE_FRAME | {"template"}:
                self._pop()
            if tag not in CELLS:
                self._close({"tr"} if tag == "tr" else _SECTIONS, {"table", "template"})
            if (tag in CELLS or tag == "tr") and self._stack[-1].tag == "table":
                self._insert("tbody", {})
            if tag in CELLS and self._stack[-1].tag in _SECTIONS:
                self._insert("tr", {})
        elif tag in BLOCKS:
            if tag in ("li", "dt", "dd"):
                self._close({"li"} if tag == "li" else {"dt", "dd"}, _ITEM_SCOPE)
            self._close({"p"}, _SCOPE)
            if tag in HEADINGS and self._stack[-1].tag in HEADINGS:
                self._pop()
        elif tag in ("a", "option", "optgroup", "rt", "rp"):
            siblings = {"optgroup": {"option"}, "rt": {"rp"}, "rp": {"rt"}}.get(
                tag, set()
            )
            self._close(siblings | {tag}, BLOCKS | _SCOPE)

    def _insert(
        self, tag: str, attributes: dict[str, str], empty: bool = False
    ) -> None:
        style = dict(_STYLE.findall(attributes.get("style", "").lower()))
        displayed = not (
            tag in _NOT_DISPLAYED
            or "hidden" in attributes
            or style.get("display") == "none"
            or (tag == "dialog" and "open" not in attributes)
        )
        visibility_map = {"visible": True, "hidden": False, "collapse": False}
        parent = self._stack[-1]
        visible = visibility_map.get(style.get("visibility"), parent.visible)
        element = Element(tag, attributes, displayed and parent.displayed, visible)
        if displayed:
            self._attach(element)
        # Allow extra depth for non-displayed elements and table parts, since they determine how
        # their content is rendered.
        extra_depth = 4 if tag in _TABLE_PARTS else 0 if displayed else 5
        if not empty and len(self._stack) < MAX_DEPTH + extra_depth:
            self._push(element)

    def _attach(self, node: Element | str) -> None:
        if (
            self._stack[-1].tag in _TABLE_FRAME
            and getattr(node, "tag", "") not in _TABLE_PARTS
        ):
            container = next(
                e for e in reversed(self._stack) if e.tag in ("table", "template")
            )
            container.strays.append(node)
        else:
            self._stack[-1].children.append(node)

    def _close(self, tags: set[str], scope_tags: set[str]) -> list[Element]:
        """Close the innermost open element in ``tags``, stopping the search at ``scope_tags``.

        Return the closed element and its previously open descendants, outermost first.
        """
        if any(map(self._open.get, tags)):
            for depth, element in enumerate(reversed(self._stack), 1):
                if element.tag in tags:
                    return [self._pop() for _ in range(depth)][::-1]
                if element.tag in scope_tags:
                    break
        return []

    def _push(self, element: Element) -> None:
        self._stack.append(element)
        self._open[element.tag] += 1

    def _pop(self) -> Element:
        self._open[self._stack[-1].tag] -= 1
        return self._stack.pop()


def parse(html: str) -> tuple[Element, str | None]:
    """Parse a page and return its tree of displayed elements and its title, if any."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, title, pos = _TreeBuilder(), None, 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.text(_decode_entities(html[pos : markup.start()]))
        pos = markup.end()
        closing, tag, raw_attrs = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
            continue
        builder.start(tag, raw_attrs)
        if tag in PREFORMATTED and html.startswith("\n", pos):
            pos += 1
        if tag in _RAW_TEXT_END and not builder.in_drawing():
            end = _RAW_TEXT_END[tag].search(html, pos).start()
            if tag == "title" and title is None:
                title = " ".join(_decode_entities(html[pos:end]).split())
            elif tag in PREFORMATTED:
                builder.text(
                    _decode_entities(html[pos:end])
                    if tag == "textarea"
                    else html[pos:end]
                )
            pos = end
    builder.text(_decode_entities(html[pos:]))
    return builder.root, title
