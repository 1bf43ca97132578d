"""Extract the leaf blocks of an HTML page in document order, with features for boilerplate detection."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Block-level elements, which delimit text blocks.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# Void elements have no content; the content of skipped elements is not page text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)

# Maps a start tag to (open elements it implicitly closes, ancestors that bound the search for them).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Elements that wrap one or a few text blocks, as opposed to layout containers.
_TEXT_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)

# Matches a tag, comment or declaration. Unterminated markup consumes the rest of the input to avoid rescanning.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_END_TAGS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in SKIPPED_TAGS
}
_NAME_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""", re.IGNORECASE
)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_FLAG = re.compile(r"\shidden(?:[\s=/]|$)", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_STATE_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")

# Keywords and symbols that are common in short boilerplate blocks.
_BOILERPLATE_CUE = re.compile(
    r"[©|»]|copyright|rights reserved|cookie|privacy"
    r"|subscri|newsletter|sign (?:in|up)|log ?in|advert|sponsor|share this",
    re.IGNORECASE,
)
_SHORT_BLOCK_LENGTH = 300

# Class name tokens are truncated to this length so that "comment" and "comments" map to the same feature.
_STEM_LENGTH = 6

# Tags and class names that usually indicate main content or boilerplate. The role of the nearest matching
# ancestor is a feature, which lets the model generalize across names with the same role.
_CONTENT_TAGS = "article main"
_CONTENT_NAMES = "article post entry story content main text prose"
_BOILERPLATE_TAGS = "nav aside footer dialog menu"
_BOILERPLATE_NAMES = """
    nav navbar navigation menu breadcrumb pagination tabs toc masthead topbar banner branding
    sidebar side widget related recommended popular trending complementary rail teaser
    footer foot bottom copyright legal colophon newsletter subscribe signup search login
    comment discussion disqus response reply replies thread feedback
    ad ads adsense advert sponsor promo cookie consent notice alert gdpr modal popup paywall disclaimer
    share sharing social tags toolbar byline meta author
"""

# Maximum number of ancestor tag and name features per block, innermost first.
_CONTEXT = 48

_ROLES = {
    feature: role
    for role, tags, names in (
        ("content", _CONTENT_TAGS, _CONTENT_NAMES),
        ("clutter", _BOILERPLATE_TAGS, _BOILERPLATE_NAMES),
    )
    for feature in [f"in:{tag}" for tag in tags.split()]
    + [f"name:{name[:_STEM_LENGTH]}" for name in names.split()]
}
# Some frameworks wrap the entire page in a form, so forms get a separate role.
_ROLES["in:form"] = "form"


@dataclass(slots=True)
class _Element:
    tag: str
    context: tuple[str, ...]
    names: tuple[str, ...] = ()
    block: _Element | None = None
    container: _Element | None = None
    role: str = ""
    outer_role: str = ""
    is_hidden: bool = False
    is_link: bool = False
    prose: int = 0


class Block(NamedTuple):
    """A text run between block tags, with character references decoded and whitespace collapsed.

    ``continues`` is true if the block is in the same container as the previous block.
    """

    text: str
    features: list[str]
    continues: bool


@dataclass
class _OpenElementStack:
    """The parser's stack of open elements. Infers omitted end tags as browsers do and ignores unmatched ones."""

    stack: list[_Element] = field(default_factory=list)
    depths: dict[str, list[int]] = field(default_factory=dict)

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0
        )

    def end(self, tags: set[str], scope_tags: set[str] = frozenset()) -> None:
        depth = self._innermost(tags)
        if depth > self._innermost(scope_tags):
            while len(self.stack) > depth:
                self.depths[self.stack.pop().tag].pop()

    def end_inline(self, tag: str) -> None:
        if self.stack[self._innermost({tag})].block is self.stack[-1].block:
            self.end({tag})

    def start(self, tag: str, attributes: str) -> None:
        parent = self.stack[-1] if self.stack else _Element("", ())
        names = (
            _extract_name_words(attributes)
            if attributes and tag not in ("html", "body")
            else ()
        )
        context = (f"in:{tag}", *names, *parent.context)[:_CONTEXT]
        element = _Element(tag, context, names, parent.block, parent.container)
        role = min(
            filter(None, map(_ROLES.get, element.context[: len(names) + 1])), default=""
        )
        element.role, element.outer_role = (
            (role, parent.role) if role else (parent.role, parent.outer_role)
        )
        element.is_hidden = parent.is_hidden or bool(
            attributes and tag not in ("html", "body") and _is_hidden(attributes)
        )
        element.is_link = (
            parent.is_link
            or tag in ("button", "label")
            or (tag == "a" and "href" in attributes.lower())
        )
        if tag in BLOCK_TAGS or not self.stack:
            element.block = element
            if tag not in _TEXT_TAGS:
                element.container = element
        self.depths.setdefault(tag, []).append(len(self.stack))
        self.stack.append(element)


def _is_hidden(attributes: str) -> bool:
    return bool(
        _HIDDEN_STYLE.search(attributes)
        or _HIDDEN_FLAG.search(_QUOTED.sub("", attributes))
    )


def _extract_name_words(attributes: str) -> tuple[str, ...]:
    """Extract name features, skipping modifiers like ``has-sidebar`` that do not identify the element itself."""
    words = _NAME_WORD.findall(
        _STATE_NAME.sub("", " ".join(_NAME_ATTRIBUTE.findall(attributes)))
    )
    return tuple(
        dict.fromkeys(f"name:{word[:_STEM_LENGTH].lower()}" for word in words)
    )[:8]


def _tokenize_html(page_html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` per markup token; ``tag`` is empty for non-tags."""
    offset = 0
    while match := _MARKUP.search(page_html, offset):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield page_html[offset : match.start()], bool(slash), tag, attributes
        offset = match.end()
        if tag in SKIPPED_TAGS and not slash and not attributes.endswith("/"):
            offset = _END_TAGS[tag].search(page_html, offset).start()
    yield page_html[offset:], True, "body", ""


def _iter_text_runs(page_html: str) -> Iterator[tuple[str, float, _Element]]:
    """Yield each block's text, link density (the fraction inside links and controls) and enclosing element."""
    open_elements = _OpenElementStack()
    open_elements.start("html", "")
    fragments, link_chars = [], 0
    for text, is_end_tag, tag, attributes in _tokenize_html(page_html):
        current = open_elements.stack[-1]
        if text and not current.is_hidden:
            fragments.append(
                html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            link_chars += len(fragments[-1].strip()) if current.is_link else 0
        if tag in BLOCK_TAGS:
            if normalized := " ".join("".join(fragments).split()):
                yield normalized, min(link_chars / len(normalized), 1), current.block
            fragments, link_chars = [], 0
            open_elements.end({tag} if is_end_tag else {"p"})
        elif tag == "br":
            fragments.append(" ")
        elif is_end_tag:
            open_elements.end_inline(tag)
        if tag and not is_end_tag and tag not in VOID_TAGS and tag not in SKIPPED_TAGS:
            if tag in _IMPLIED_END_TAGS:
                open_elements.end(*_IMPLIED_END_TAGS[tag])
            open_elements.start(tag, attributes)


def extract_leaf_blocks(page_html: str) -> list[Block]:
    """Return the visible blocks of ``page_html`` in linear time, even for malformed or deeply nested markup."""
    runs = list(_iter_text_runs(page_html))
    for text, link_density, element in runs:
        element.container.prose += round(len(text) * (1 - link_density))
    max_prose_chars = (
        max((element.container.prose for _, _, element in runs), default=0) or 1
    )
    sibling_counts = Counter(id(element.container) for _, _, element in runs)
    # Indices of the blocks in the container with the most non-link text.
    core_indices = [
        index
        for index, (_, _, element) in enumerate(runs)
        if element.container.prose == max_prose_chars
    ] or [0]
    has_article = any(
        "in:article" in element.context and element.role == "content"
        for _, _, element in runs
    )

    blocks = []
    previous_container = None
    h1_container_ids = set()
    for index, (text, link_density, element) in enumerate(runs):
        container = element.container
        if element.tag == "h1":
            h1_container_ids.add(id(container))
        core_offset = max(min(index - core_indices[0], 0), -3) + min(
            max(index - core_indices[-1], 0), 3
        )
        features = [
            *dict.fromkeys(element.context),
            *(f"own {name}" for name in element.names),
            *(f"container {name}" for name in container.names),
            f"role:{element.role}",
            f"role:{element.role} within:{element.outer_role}",
            f"page has article:{has_article} inside:{'in:article' in element.context} role:{element.role}",
            f"tag:{element.tag}",
            f"tag:{element.tag} named:{bool(element.names)}",
            f"tag:{element.tag} in:{container.tag}",
            f"length:{min(len(text).bit_length(), 10)}",
            f"links:{round(4 * link_density)}",
            f"sentence:{text[-1] in '.!?。'}",
            f"cue:{len(text) < _SHORT_BLOCK_LENGTH and bool(_BOILERPLATE_CUE.search(text))}",
            f"prose:{4 * container.prose // max_prose_chars}",
            f"siblings:{min(sibling_counts[id(container)].bit_length(), 4)}",
            f"headline:{bool(h1_container_ids)} here:{id(container) in h1_container_ids}",
            f"place:{5 * index // len(runs)}",
            f"from core:{core_offset} tag:{element.tag}",
            f"from core:{core_offset} role:{element.role}",
        ]
        blocks.append(Block(text, features, container is previous_container))
        previous_container = container
    return blocks
