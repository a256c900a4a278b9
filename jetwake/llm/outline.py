"""Parse a page's HTML into a tree of layout containers with text blocks at the leaves.

Paragraphs, headings and list items without a class are not containers. They contribute to the content and style of
their enclosing container, like the virtual leaves of a site style tree.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <[!?][^>]*>?
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML elements grouped by how they affect the surrounding text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
_IMPLICITLY_CLOSED_TAGS = set("dd dt li option td th tr".split())
_PAGE_LEVEL_TAGS = {"html", "head", "body"}

# Tags and class, id or role keywords that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar""".split()
)
# Inside these elements, a header contains the article title rather than the site title.
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}

# Containers nested deeper than this are merged into their ancestor to limit branch length.
_MAX_DEPTH = 48


@dataclass(eq=False)
class Node:
    """A container or leaf. ``branch`` is its key path from the root, identical across pages with the same layout.

    ``furniture`` flags boilerplate. ``table`` is the innermost enclosing table within the article.
    """

    tag: str
    parent: "Node | None"
    branch: list[int]
    furniture: bool = False
    in_article: bool = False
    has_title: bool = False
    style: list[str] = field(default_factory=list)
    children: dict[str, int] = field(default_factory=dict)
    leaf: "Node | None" = None
    table: "Node | None" = None


@dataclass
class Block:
    """The text between block-level tags, with the number of characters inside links."""

    leaf: Node
    text: str
    link_chars: int


class Outline:
    """A parsed page, with ``nodes`` listed parents first and ``blocks`` in document order. Accepts any string as HTML."""

    def __init__(self, site_key: int, html: str, trust_markup: bool):
        self.nodes = [Node("body", None, [site_key])]
        self.blocks = []
        self._trust_markup = trust_markup
        self._stack = [("", self.nodes[0], "")]
        self._open = Counter()
        self._pending, self._link_chars = [], 0
        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._add_tag(tag.lower(), attributes, closing)
            if text:
                self._add_text(text)
        self._end_block()
        self._settle_furniture()

    def _add_text(self, text: str) -> None:
        self._pending.append(unescape(text))
        if self._open.get("a"):
            self._link_chars += len(self._pending[-1])

    def _add_tag(self, tag: str, attributes: str, closing: str) -> None:
        is_inline = tag in _INLINE_TAGS
        if self._pending and not is_inline:
            self._end_block()
        if closing:
            self._close(tag)
        elif (
            tag not in _VOID_TAGS
            and tag not in _PAGE_LEVEL_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
        ):
            if not is_inline:
                self._close("p")
            if tag == "a" or (
                tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1][2] == tag
            ):
                self._close(tag)
            _, container, block_tag = self._stack[-1]
            self._stack.append(
                (
                    tag,
                    self._container(tag, attributes, container),
                    block_tag if is_inline else tag,
                )
            )
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open.get(tag) and closed_tag != tag:
            if self._stack[-1][1] is not self._stack[-2][1]:
                self._end_block()
            closed_tag = self._stack.pop()[0]
            self._open[closed_tag] -= 1

    def _container(self, tag: str, attributes: str, parent: Node) -> Node:
        """Return a new container for the element's content, or ``parent`` if the element is just part of its text."""
        keywords, is_hidden = (
            _parse_attributes(attributes)
            if attributes and (tag != "a" or "class" in attributes)
            else ([], False)
        )
        markers = _BOILERPLATE_KEYWORDS.intersection(
            keywords
        ) | _BOILERPLATE_TAGS.intersection([tag])
        in_article = (
            parent.in_article
            or not _ARTICLE_KEYWORDS.isdisjoint([tag, *keywords])
            or tag == "main"
        )
        is_boilerplate = is_hidden or (
            self._trust_markup and bool(markers - {"header"} if in_article else markers)
        )
        parent.has_title |= tag == "h1"
        if tag in _INLINE_TAGS and not is_boilerplate:
            return parent
        too_deep = len(parent.branch) >= _MAX_DEPTH and (
            parent.furniture or not is_boilerplate
        )
        if too_deep or (tag in _PROSE_TAGS and not keywords and not is_boilerplate):
            self._leaf(parent).style.append(tag)
            return parent
        self._end_block()
        label = ".".join([tag, *keywords])
        parent.style.append(label)
        parent.children[label] = ordinal = parent.children.get(label, 0) + 1
        node = self._child(parent, tag, f"{label}[{ordinal}]")
        node.furniture, node.in_article = is_boilerplate, in_article
        return node

    def _child(self, parent: Node, tag: str, path_segment: str) -> Node:
        key = (
            xxhash.xxh64_intdigest(f"{parent.branch[-1]}/{path_segment}".encode())
            - 2**63
        )
        self.nodes.append(Node(tag, parent, [*parent.branch, key]))
        return self.nodes[-1]

    def _leaf(self, container: Node) -> Node:
        container.leaf = container.leaf or self._child(container, "#text", "#text")
        return container.leaf

    def _end_block(self) -> None:
        text = " ".join("".join(self._pending).split())
        if text:
            self.blocks.append(
                Block(
                    self._leaf(self._stack[-1][1]),
                    text,
                    min(self._link_chars, len(text)),
                )
            )
        self._pending, self._link_chars = [], 0

    def _chars_below(self) -> Counter:
        """Count the characters in each node's subtree, excluding link text and leaves already marked as boilerplate."""
        char_counts = Counter()
        for block in self.blocks:
            char_counts[block.leaf] += (
                0 if block.leaf.furniture else len(block.text) - block.link_chars
            )
        for node in reversed(self.nodes[1:]):
            char_counts[node.parent] += char_counts[node]
        return char_counts

    def _settle_furniture(self) -> None:
        """Propagate boilerplate flags to descendants and mark text outside the article as boilerplate."""
        root, *descendants = self.nodes
        char_counts = self._chars_below()
        for node in reversed(descendants):
            node.parent.has_title |= node.has_title or node.tag == "main"
        for node in descendants:
            # Exempt page wrappers, such as a form around all the content or <div class="with-sidebar">.
            wraps_page = (node.has_title or node.tag == "main") and 2 * char_counts[
                node
            ] > char_counts[root]
            node.furniture = node.parent.furniture or (
                node.furniture and not wraps_page
            )

        article_nodes = set(self._article()) if self._trust_markup else {root}
        for node in descendants:
            if node.parent in article_nodes:
                article_nodes.add(node)
            in_article = node.in_article or (
                self._trust_markup and root.has_title and node in article_nodes
            )
            # A table that contains the title is a layout table.
            node.table = (
                node
                if node.tag == "table" and in_article and not node.has_title
                else node.parent.table
            )
            if node.tag == "#text" and (node.furniture or node not in article_nodes):
                # Use a separate key, since the same leaf may be boilerplate on only some pages with this layout.
                node.furniture, node.branch[-1] = True, ~node.branch[-1]

    def _article(self) -> list[Node]:
        """Return the nodes marked up as the article, or else the smallest containing the title and the longest text."""
        root = self.nodes[0]
        char_counts = self._chars_below()
        candidates = [node for node in self.nodes if not node.furniture]
        large_nodes = [
            node for node in candidates if 3 * char_counts[node] >= char_counts[root]
        ]
        fallback = max(
            (node for node in candidates if node.tag == "#text"),
            key=char_counts.__getitem__,
            default=root,
        )
        while fallback.parent and not fallback.has_title:
            fallback = fallback.parent
        return (
            [node for node in candidates if node.tag == "article" and node.has_title]
            or [node for node in large_nodes if node.tag == "article"]
            or [
                node
                for node in large_nodes
                if node.tag == "main" and not node.has_title
            ]
            or [fallback]
        )


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the keywords in an element's class, id and role, and whether the element is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    keywords = _NAME_PART.findall(
        " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    return [word.lower() for word in keywords], "hidden" in values or bool(
        _INVISIBLE.search(values.get("style", ""))
    )
