"""A lenient HTML parser that builds a tree of block elements and text nodes."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"
MAX_DEPTH = 100

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SECTIONS = frozenset(["article", "main", "section"])
_BOILERPLATE_TAGS = frozenset(
    "nav footer aside form menu dialog button select label audio video canvas object".split()
)
_BREAKS = frozenset(["br", "hr"])
_VOID = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disqus footer gdpr masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)>
        .*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,}")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|\b[a-z]++[-_](?:open|closed|enabled|disabled|free)\b"
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z][a-z]{2})")
_NAME_WORD = re.compile("(?<![a-z0-9])([a-z]+)[0-9]*(?![a-z0-9])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Node:
    """A block element or text node. ``label`` is the tag plus its class, id and role words."""

    tag: str
    label: str
    is_furniture: bool = False
    text: str = ""
    link_chars: int = 0
    children: list["Node"] = field(default_factory=list)

    def texts(self, outside: str | None = None) -> Iterator["Node"]:
        """Yield text nodes in document order, skipping boilerplate and the tag ``outside``."""
        if self.text:
            yield self
        for child in self.children:
            if not child.is_furniture and child.tag != outside:
                yield from child.texts(outside)

    def has_heading(self) -> bool:
        """Return whether this node or any descendant is a heading."""
        return self.tag in HEADINGS or any(
            child.has_heading() for child in self.children
        )


def parse(html: str) -> Node:
    """Parse possibly malformed HTML into a tree, dropping scripts, styles and comments."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(
        _OVERLONG_CHAR_REF.sub("&#0", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            builder.add_text(text)
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(parts[-1])
    builder.end_run()
    builder.settle_furniture()
    return builder.open[0]


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Node("body", "body")]
        self._blocks: list[Node] = []
        self._banners: list[Node] = []
        self._around_headlines: list[list[Node]] = []
        self._around_articles: list[list[Node]] = []
        self._run: list[str] = []
        self._link_chars, self._in_link = 0, False
        # Stack of open inline elements per tag. Boilerplate entries hold the number of
        # preceding blocks; other entries are None.
        self._inline: dict[str, list[int | None]] = defaultdict(list)
        self._muted_by: tuple[str, int] | None = None

    def add_text(self, text: str) -> None:
        if not self._muted_by:
            self._run.append(text := unescape(text))
            self._link_chars += len(text) if self._in_link else 0

    def end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self.open[-1].children.append(
                Node(TEXT, TEXT, False, text, min(self._link_chars, len(text)))
            )
        self._run, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._start_block(_make_element(tag, attributes))
        elif tag in _BREAKS:
            if not self._muted_by:
                self.end_run()
        elif tag not in _VOID and tag not in ("html", "body"):
            self._in_link |= tag == "a"
            is_boilerplate = _make_element(
                tag, attributes
            ).is_furniture and not attributes.endswith("/")
            self._inline[tag].append(len(self._blocks) if is_boilerplate else None)
            if is_boilerplate and not self._muted_by:
                self._muted_by = tag, len(self._inline[tag])

    def end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_run()
            self._muted_by = None
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag == tag:
                    del self.open[depth:]
                    break
        elif stack := self._inline.get(tag):
            if self._muted_by == (tag, len(stack)):
                self._muted_by = None
            if (start_index := stack.pop()) is not None and start_index < len(
                self._blocks
            ):
                self._discard_blocks(start_index)
        self._in_link &= tag != "a"

    def settle_furniture(self) -> None:
        """Correct boilerplate flags that can only be checked once the whole page is parsed.

        Some pages wrap all content in a form, or in a container named after its sidebar. These
        are detected by a headline inside them, or by an article if the page has no other text.
        """
        for banner in self._banners:
            banner.is_furniture |= not banner.has_heading()
        ancestor_chains = self._around_headlines
        if not ancestor_chains and not any(self.open[0].texts(outside="header")):
            ancestor_chains = self._around_articles
        for ancestor in min(ancestor_chains, key=len, default=()):
            ancestor.is_furniture = ancestor.tag not in {"form", "div", *_SECTIONS}

    def _start_block(self, element: Node) -> None:
        self.end_run()
        self._muted_by, tag = None, element.tag
        while (
            (open_tag := self.open[-1].tag) == "p"
            or open_tag in HEADINGS
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.open.pop()
        self.open[-1].children.append(element)
        self._blocks.append(element)
        if tag == "header" and not any(node.tag in _SECTIONS for node in self.open):
            self._banners.append(element)
        elif tag in ("h1", "main", "article"):
            boilerplate_nodes = [
                node for node in (*self.open, element) if node.is_furniture
            ]
            if tag != "article":
                self._around_headlines.append(boilerplate_nodes)
            elif not any("comment" in node.label for node in boilerplate_nodes):
                self._around_articles.append(boilerplate_nodes)
        if len(self.open) < MAX_DEPTH:
            self.open.append(element)

    def _discard_blocks(self, start_index: int) -> None:
        """Flag blocks nested in inline boilerplate. Only called once its end tag is seen."""
        nested_blocks = set(self._blocks[start_index:])
        del self._blocks[start_index:]
        for block in nested_blocks:
            block.is_furniture = True
        while self.open[-1] in nested_blocks:
            self.open.pop()
        self._run, self._link_chars = [], 0


def _make_element(tag: str, attributes: str) -> Node:
    if not attributes:
        return Node(tag, tag, tag in _BOILERPLATE_TAGS)
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    # Ignore a heading's id: it is an anchor derived from its text, such as "related-work".
    label_attrs = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    label_text = " ".join(attrs[name] for name in label_attrs if name in attrs)
    words = _NAME_WORD.findall(
        _STATE_CLASS.sub("", _CAMEL_CASE_BOUNDARY.sub("-", label_text).lower())
    )
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    return Node(tag, ".".join([tag, *words]), is_boilerplate)
