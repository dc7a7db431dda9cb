"""A lenient HTML parser that builds a tree of block elements with text runs as leaves.

Parsing takes linear time and uses no recursion, even on malformed or deeply nested markup.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
LONG_NUMERIC_CHAR_REF = re.compile(r"&#([0-9]{9,})")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML element categories: not rendered as text, void (no content) and block-level. All others are inline.
NON_RENDERED_TAGS = "script style title textarea noscript template iframe select svg audio video canvas object".split()
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph or heading.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in NON_RENDERED_TAGS
}


class Node:
    """A block element, or a text run if ``tag`` is None. Inline elements add to their run's tag count."""

    def __init__(
        self, tag: str | None, parent: "Node | None", attributes: dict[str, str]
    ):
        self.tag = tag
        self.parent = parent
        self.attributes = attributes
        self.text = ""
        self.chars = self.link_chars = self.tags = self.link_tags = 0


def _parse_attributes(source: str) -> dict[str, str]:
    return (
        {name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(source)}
        if source
        else {}
    )


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden by its own ``hidden`` attribute or inline style."""
    return (
        "hidden" in attributes
        or HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric references to nine digits (already beyond Unicode) to stay within Python's int parsing limit.
    return html.unescape(
        LONG_NUMERIC_CHAR_REF.sub(lambda match: "&#0" + match[1].lstrip("0")[:9], text)
    )


def _iter_events(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ("text", content, ""), ("start", tag, attributes) and ("end", tag, "") events.

    Comments and non-rendered elements such as scripts are skipped.
    """
    position = 0
    while match := MARKUP.search(page, position):
        if match.start() > position:
            yield "text", _decode_entities(page[position : match.start()]), ""
        position = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in NON_RENDERED_END_PATTERNS:
            if not closing and not attributes.endswith("/"):
                position = NON_RENDERED_END_PATTERNS[tag].search(page, position).end()
        elif tag:
            yield "end" if closing else "start", tag, attributes
    yield "text", _decode_entities(page[position:]), ""


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", None, {})]
        self._block = self.nodes[0]
        self._open = Counter()
        self._link_block: Node | None = None
        # Tag and nesting depth of the open button or hidden inline element whose text is being skipped.
        self._muted_tag, self._muted_depth = "", 0
        self._start_run()

    def _start_run(self) -> None:
        self._parts, self._link_chars, self._tags, self._link_tags = [], 0, 0, 0

    def end_run(self) -> None:
        self._muted_depth = 0
        if self._parts or self._tags:
            run = Node(None, self._block, {})
            run.text = " ".join("".join(self._parts).split())
            run.chars, run.tags, run.link_tags = (
                len(run.text),
                self._tags,
                self._link_tags,
            )
            run.link_chars = min(self._link_chars, run.chars)
            self.nodes.append(run)
            self._start_run()

    def _close_block(self) -> str:
        """Close the innermost block, along with any unclosed link opened in it, and return the block's tag."""
        if self._link_block is self._block:
            self._link_block = None
        tag, self._block = self._block.tag, self._block.parent
        self._open[tag] -= 1
        return tag

    def text(self, content: str, _: str) -> None:
        if not self._muted_depth:
            self._parts.append(content)
            if self._link_block:
                self._link_chars += len(content.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_run()
            while (
                self._block.tag == "p"
                or self._block.tag in HEADING_TAGS
                or self._block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_block()
            if tag not in VOID_TAGS:
                self._block = Node(tag, self._block, _parse_attributes(attributes))
                self._open[tag] += 1
                self.nodes.append(self._block)
            return
        self._tags += 1
        if self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "button" or (
            tag not in VOID_TAGS and is_hidden(_parse_attributes(attributes))
        ):
            self._muted_tag, self._muted_depth = tag, 1
        elif tag == "a" and "href" in attributes.lower():
            self._link_block = self._block
            self._link_tags += 1

    def end(self, tag: str, _: str) -> None:
        if self._muted_depth and tag == self._muted_tag:
            self._muted_depth -= 1
        elif tag == "a":
            self._link_block = None
        elif self._open[tag]:
            self.end_run()
            while self._close_block() != tag:
                pass
        elif tag == "p":
            self.end_run()


def parse(page: str) -> list[Node]:
    """Parse an HTML page into nodes in document order, body first. Counts are populated only for text runs."""
    builder = _TreeBuilder()
    handlers = {"text": builder.text, "start": builder.start, "end": builder.end}
    for event_type, content, attributes in _iter_events(page):
        handlers[event_type](content, attributes)
    builder.end_run()
    return builder.nodes
