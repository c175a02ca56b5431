"""Parse a possibly malformed HTML page into block-level elements and text blocks."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# Elements that start a new text block. All others are inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is excluded from the extracted text.
_NON_TEXT_TAGS = """audio button canvas iframe noscript script select style svg template textarea title
    video""".split()
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Body text elements, which can repeat freely. Siblings with the same tag and class share a DOM path.
_TEXT_FLOW_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre th thead tr ul".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar
    social sponsor sponsored subscribe toolbar""".split()
)
# Content depth that a semantic tag or role gives to an element and its descendants.
_ARTICLE_DEPTH = 2
_CONTENT_DEPTH = {"main": 1, "article": _ARTICLE_DEPTH}
# Minimum fraction of a page's text that an inferred article must contain.
_MIN_ARTICLE_SHARE = 1 / 3

_TAG_RE = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_NON_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in _NON_TEXT_TAGS
}
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_HIDDEN_HINT_RE = re.compile("hidden|none", re.IGNORECASE)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's purpose.
_QUALIFIER_RE = re.compile(
    r"(?<!\S)(?:category|tag|(?:\S{1,40}[-_])?(?:has|no|with))[-_]\S*"
)
_MAX_LOOK_BACK = 32


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``step`` is the DOM path segment that identifies it under its parent."""

    tag: str
    step: str
    parent: "Element | None"
    is_plain: bool = False
    is_marked: bool = False
    is_furniture: bool = False
    depth_of_content: int = 0
    children: dict[str, int] = field(default_factory=dict)


@dataclass(slots=True)
class TextBlock:
    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's block-level elements (parents first) and text blocks, in document order."""
    parser, pos = _PageParser(), 0
    while tag_match := _TAG_RE.search(html, pos):
        if tag_match.start() > pos:
            parser.text(html[pos : tag_match.start()])
        pos = tag_match.end()
        closing_slash, name, attributes = tag_match.groups("")
        name = name.lower()
        if closing_slash:
            parser.close(name)
        elif name not in _NON_TEXT_END_PATTERNS:
            parser.open(name, attributes)
        elif name not in parser.unclosed and not attributes.endswith("/"):
            if end_match := _NON_TEXT_END_PATTERNS[name].search(html, pos):
                pos = end_match.end()
            elif name in ("script", "style", "title"):
                pos = len(html)
            else:
                parser.unclosed.add(name)
    parser.text(html[pos:])
    parser.end_block()
    _unmark_main_content(parser.elements, parser.blocks)
    for element in parser.elements[1:]:
        element.is_furniture = element.is_marked or element.parent.is_furniture
    return parser.elements, parser.blocks


def content_weights(blocks: list[TextBlock]) -> list[float]:
    """Weight each block by how strongly the markup indicates that it is main content.

    The weight is 0 for boilerplate and link lists, 0.25 outside the page's article, and 1
    otherwise. If no element declares the article, it is inferred from the title and paragraphs.
    """

    def is_candidate(block: TextBlock) -> bool:
        element = block.element
        is_prose = element.depth_of_content and (
            element.tag == "p" or element.tag in _HEADING_TAGS
        )
        return not element.is_furniture and (
            is_prose or block.link_chars < 0.6 * len(block.text)
        )

    depths = [
        block.element.depth_of_content if is_candidate(block) else -1
        for block in blocks
    ]
    max_depth = max(depths, default=0)
    if 0 <= max_depth < _ARTICLE_DEPTH:
        article = _infer_article_elements(
            [b for b, depth in zip(blocks, depths) if depth == max_depth]
        )
        depths = [
            d + (d == max_depth and b.element in article)
            for b, d in zip(blocks, depths)
        ]
        max_depth += bool(article)
    return [
        0.0 if depth < 0 else 1.0 if depth == max_depth else 0.25 for depth in depths
    ]


def _infer_article_elements(blocks: list[TextBlock]) -> set[Element]:
    """Return the smallest subtree containing all titles and the element with the most paragraph text.

    The result is empty if there is no title or paragraph, or if the subtree has too little of the text.
    """
    titles = {block.element for block in blocks if block.element.tag == "h1"}
    paragraph_chars = Counter()
    for block in blocks:
        if block.element.tag == "p":
            paragraph_chars[block.element.parent] += len(block.text)
    if not titles or not paragraph_chars:
        return set()
    target_counts = Counter([*titles, max(paragraph_chars, key=paragraph_chars.get)])
    num_targets = target_counts.total()
    elements = _with_ancestors(block.element for block in blocks)
    for root in reversed(elements):
        if target_counts[root] == num_targets:
            break
        target_counts[root.parent] += target_counts[root]
    subtree = {root.parent if _is_repeated_section(root) else root}
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    subtree_chars = sum(len(block.text) for block in blocks if block.element in subtree)
    return (
        subtree
        if subtree_chars
        >= _MIN_ARTICLE_SHARE * sum(len(block.text) for block in blocks)
        else set()
    )


def _is_repeated_section(element: Element) -> bool:
    """Check whether a section or labelled element has matching siblings that may continue its content."""
    selector = element.step.partition("[")[0]
    is_named = element.tag == "section" or not selector.endswith(".")
    return (
        element.parent is not None
        and is_named
        and element.parent.children[selector] > 0
    )


def _with_ancestors(elements: Iterable[Element]) -> list[Element]:
    """Return the given elements and all their ancestors, deduplicated, parents first."""
    seen = {}
    for element in elements:
        path = []
        while element and element not in seen:
            path.append(element)
            element = element.parent
        seen.update(dict.fromkeys(reversed(path)))
    return list(seen)


def _unmark_main_content(elements: list[Element], blocks: list[TextBlock]) -> None:
    """Clear the boilerplate flag on containers with a title and most of the page's paragraph text."""
    paragraph_chars = Counter()
    title_ancestors = set()
    for block in blocks:
        if block.element.tag == "p":
            paragraph_chars[block.element.parent] += len(block.text)
        elif block.element.tag == "h1":
            title_ancestors.add(block.element.parent)
    total_chars = paragraph_chars.total()
    for element in reversed(elements):
        if element in paragraph_chars:
            paragraph_chars[element.parent] += paragraph_chars[element]
        if element in title_ancestors:
            title_ancestors.add(element.parent)
            if 2 * paragraph_chars[element] > total_chars and element.tag in (
                "article",
                "div",
                "section",
                "td",
            ):
                element.is_marked = False


class _PageParser:
    def __init__(self):
        self.elements = [Element("body", "body", None)]
        self.blocks: list[TextBlock] = []
        self.unclosed: set[str] = set()
        self._stack = self.elements[:]
        self._open = dict.fromkeys(_BLOCK_TAGS, 0)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # Stack of the open hidden inline element and any nested elements with the same tag.
        self._hidden: list[str] = []

    def text(self, raw_text: str) -> None:
        if self._hidden:
            return
        self._pieces.append(unescape(raw_text))
        if self._in_link:
            self._link_chars += len(self._pieces[-1].strip()) + 1

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._hidden.clear()
        elif tag in self._hidden[:1] or (
            not self._hidden and _is_hidden(tag, attributes)
        ):
            self._hidden.append(tag)
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self._end_implied(tag)
            self.elements.append(_build_element(tag, attributes, self._stack[-1]))
            self._stack.append(self.elements[-1])
            self._open[tag] += 1
            if tag in ("main", "h1"):
                self._unmark_wrappers()

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._hidden.clear()
        elif tag in self._hidden[:1]:
            self._hidden.pop()
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()
            is_open = self._open[tag] > 0
            while is_open:
                closed_tag = self._stack.pop().tag
                self._open[closed_tag] -= 1
                self._in_link, is_open = False, closed_tag != tag

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(TextBlock(self._stack[-1], text, self._link_chars))
            self._pieces, self._link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        if self._stack[-1].tag == "p" or self._stack[-1].tag in _HEADING_TAGS:
            self.close(self._stack[-1].tag)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            for element in reversed(self._stack[-_MAX_LOOK_BACK:]):
                if element.tag in tags_to_close:
                    self.close(element.tag)
                if element.tag in tags_to_close or element.tag in scope_tags:
                    break

    def _unmark_wrappers(self) -> None:
        """Clear the boilerplate flag on layout wrappers around the main element or an article's title."""
        *wrappers, element = self._stack[-_MAX_LOOK_BACK:]
        is_content = element.tag == "main" or element.depth_of_content == _ARTICLE_DEPTH
        for wrapper in wrappers:
            if wrapper.tag == "form" or (
                is_content and wrapper.tag not in _BOILERPLATE_TAGS
            ):
                wrapper.is_marked = False


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }


def _is_hidden(tag: str, attributes: str) -> bool:
    """Check whether an element is hidden. ``body`` and ``html`` are exempt, as a script will reveal them."""
    if (
        not _HIDDEN_HINT_RE.search(attributes)
        or tag in _VOID_TAGS
        or tag in ("body", "html")
    ):
        return False
    attrs = _parse_attributes(attributes)
    return "hidden" in attrs or bool(_HIDDEN_STYLE_RE.search(attrs.get("style", "")))


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    label, words, is_hidden, role = "", (), False, ""
    if attributes:
        attrs = _parse_attributes(attributes)
        role = attrs.get("role", "")
        label = _QUALIFIER_RE.sub(
            "", f"{attrs.get('class', '')} {attrs.get('id', '')} {role}"
        )
        words = [
            word.lower()
            for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z\d]+", label)
        ]
        # Drop numeric tokens, such as the 17 in "post-17", because they vary between pages.
        label = ".".join(word for word in words if not word.isdigit())
        is_hidden = _is_hidden(tag, attributes)

    selector = f"{tag}.{label}"
    parent.children[selector] = sibling_idx = parent.children.get(selector, -1) + 1
    depth = max(
        parent.depth_of_content, _CONTENT_DEPTH.get(tag, 0), _CONTENT_DEPTH.get(role, 0)
    )
    is_page_header = not depth and (
        tag == "header" or label in ("header", "site.header")
    )
    is_comment = tag == "article" and parent.depth_of_content == _ARTICLE_DEPTH
    is_boilerplate = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(
        words
    )
    return Element(
        tag,
        selector if tag in _TEXT_FLOW_TAGS else f"{selector}[{sibling_idx}]",
        parent,
        is_plain=tag in _TEXT_FLOW_TAGS and not label,
        is_marked=is_boilerplate or is_hidden or is_page_header or is_comment,
        depth_of_content=depth,
    )
