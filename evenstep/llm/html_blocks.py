"""Parse an HTML page into an element tree and text blocks, tolerating malformed and deeply nested markup."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from enum import IntEnum
from html import unescape


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Body text elements. Their number and order depend on the content, so they say nothing about a site's template.
TEXT_BLOCK_TAGS = _name_set("blockquote dd dt figure h1 h2 h3 h4 h5 h6 li p pre tr")
_BLOCK_TAGS = TEXT_BLOCK_TAGS | _name_set(
    "address article aside caption center details dialog div dl fieldset figcaption footer form header hgroup legend "
    "main menu nav ol section summary table tbody td tfoot th thead ul"
)
_LINE_BREAK_TAGS = _name_set("br hr")
# Void elements and document-level wrappers.
_UNTRACKED_TAGS = _name_set(
    "area base body br col embed head hr html img input link meta param source track wbr"
)
# Elements whose content is not parsed as markup, and elements whose content is not rendered as text.
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_NON_TEXT_TAGS = _name_set(
    "audio button canvas datalist object select svg template video"
)
# The open elements that each start tag implicitly closes, within the nearest enclosing list or table.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "tr",
}
_SCOPE_TAGS = _name_set("dl menu ol table ul")

# Tags and class, id or role keywords that reliably indicate boilerplate.
_BOILERPLATE_TAGS = _name_set("aside dialog footer menu nav")
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert advertisement adverts comment comments promo related replies sponsor sponsored"
)
# Keywords that suggest boilerplate but also appear on whole-page wrappers.
_SUSPECT_WORDS = _name_set(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup share sidebar social subscribe"
)
# A header inside an element with one of these keywords is an article header, not the site header.
_ARTICLE_WORDS = _name_set("article content entry post story")
# An id containing any other word is treated as an anchor named after its target text, e.g. "related-work".
_ID_WORDS = _name_set(
    "area articles bar block bottom box container global header inner left links list main page panel posts primary "
    "reader right secondary section site slot stories thread top user widget wrap wrapper"
).union(_BOILERPLATE_WORDS, _SUSPECT_WORDS, _ARTICLE_WORDS)
# Modifier classes describe an element without identifying it, e.g. "has-sidebar", "tag-social", "comments-open".
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)[-_]\S*|\S*[-_](?:allowed|closed|disabled|enabled|free|open)(?!\S))"
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LETTERS = re.compile(r"[^\W\d_]+")


class Role(IntEnum):
    """The role of an element, inferred from its markup. ``FURNITURE`` means boilerplate."""

    NEUTRAL = 0
    MAIN = 1
    ARTICLE = 2
    SUSPECT = 3
    FURNITURE = 4
    HIDDEN = 5


@dataclass(eq=False, slots=True)
class Element:
    """A block element, or an inline element that has a role.

    ``label`` combines the tag, classes and id, with digits removed because they vary between pages. ``number`` is the
    element's index in ``Page.elements``.
    """

    number: int
    tag: str
    label: str
    role: Role
    parent: "Element | None"
    in_article: bool = False
    children: list["Element"] = field(default_factory=list)


@dataclass(slots=True)
class Block:
    """The text between two element boundaries, of which ``link_chars`` characters are inside links.

    When inline elements split a paragraph, the resulting blocks share a ``line`` and keep the spaces between them.
    """

    element: Element
    text: str
    link_chars: int
    line: int


def _iter_tag_events(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, tag name, is end tag, attributes) for each tag."""
    position = 0
    while match := _MARKUP.search(html, position):
        slash, name, attributes = match.groups("")
        yield html[position : match.start()], (tag := name.lower()), bool(
            slash
        ), attributes
        position = match.end()
        if tag in _RAW_TEXT_TAGS and not slash and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.start() if end_tag else len(html)
    yield html[position:], "br", False, ""


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight digits, which is already out of range, because Python refuses to parse
    integers with thousands of digits.
    """
    return unescape(
        re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, Role, bool]:
    """Return an element's label, its role and whether it is part of an article, based on its markup."""
    label, words = tag, []
    if attributes:
        values = {
            name: "".join(groups)
            for name, *groups in _ATTRIBUTE.findall(attributes.lower())
        }
        if (
            "hidden" in values
            or values.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(values.get("style", ""))
        ):
            return label, Role.HIDDEN, in_article
        words = _LETTERS.findall(
            _MODIFIER_CLASS.sub(
                "", f"{values.get('class', '')} {values.get('role', '')}"
            )
        )
        id_words = (
            []
            if tag in TEXT_BLOCK_TAGS and tag != "li"
            else _LETTERS.findall(values.get("id", ""))
        )
        label = " ".join([tag, *words, *id_words])
        words += id_words if _ID_WORDS.issuperset(id_words) else []
        tag = values["role"] if values.get("role") in ("article", "main") else tag
    in_article = (
        in_article or tag in ("article", "main") or not _ARTICLE_WORDS.isdisjoint(words)
    )
    if tag == "main":
        role = Role.MAIN
    elif (
        tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
        or tag == "header"
        and not in_article
    ):
        role = Role.FURNITURE
    elif (
        tag == "form"
        or not _SUSPECT_WORDS.isdisjoint(words)
        or "header" in words
        and not in_article
    ):
        role = Role.SUSPECT
    else:
        role = Role.ARTICLE if tag == "article" else Role.NEUTRAL
    return label, role, in_article


class Page:
    """A parsed page: its ``elements`` and visible text ``blocks``, both in document order.

    Character references are decoded, whitespace within a line is collapsed, and lines are trimmed. Parsing time is
    linear in the length of the page.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element(0, "body", "body", Role.NEUTRAL, None)]
        self.blocks: list[Block] = []
        # Stack of (open tag, element that owns its text). _depths maps each tag to its positions in the stack.
        self._open = [("", self.elements[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[tuple[Block, list[str]]] = []
        in_link = False
        for text, tag, is_end, attributes in _iter_tag_events(
            html.removeprefix("\ufeff")
        ):
            if text and self._open[-1][1].role != Role.HIDDEN:
                self._add_text(_decode_entities(text), in_link)
            if self._pieces and (tag in _BLOCK_TAGS or tag in _LINE_BREAK_TAGS):
                self._end_line()
            if tag == "a":
                in_link = not is_end and "href" in attributes.lower()
            if is_end:
                self._close([tag])
            elif tag in _BLOCK_TAGS:
                self._start_block(tag, attributes)
            elif (
                tag
                and tag not in _UNTRACKED_TAGS
                and tag not in _RAW_TEXT_TAGS
                and not attributes.endswith("/")
            ):
                self._start_inline(tag, attributes)

    def _add_text(self, text: str, in_link: bool) -> None:
        owner = self._open[-1][1]
        if not self._pieces or self._pieces[-1][0].element is not owner:
            self._pieces.append((Block(owner, "", 0, len(self.blocks)), []))
        block, fragments = self._pieces[-1]
        fragments.append(text)
        block.link_chars += len(text) * in_link

    def _end_line(self) -> None:
        for block, fragments in self._pieces:
            text = "".join(fragments)
            # The ASCII space is the only whitespace character that isprintable() accepts.
            if "  " in text or not text.isprintable():
                text = " ".join(f"<{text}>".split())[1:-1]
            block.text = text if len(self._pieces) > 1 else text.strip()
            block.link_chars = min(block.link_chars, len(block.text))
            if block.text:
                self.blocks.append(block)
        self._pieces = []

    def _start_block(self, tag: str, attributes: str) -> None:
        current_tag, owner = self._open[-1]
        if current_tag == "p" or owner.role != Role.HIDDEN:
            self._close(["p"])
        if tag in _IMPLIED_END_TAGS:
            self._close(_IMPLIED_END_TAGS[tag].split(), _SCOPE_TAGS)
        parent = self._open[-1][1]
        is_hidden = parent.role == Role.HIDDEN
        self._enter(
            tag,
            (
                parent
                if is_hidden
                else self._child(
                    tag, *_classify_element(tag, attributes, parent.in_article)
                )
            ),
        )

    def _start_inline(self, tag: str, attributes: str) -> None:
        """Open an inline element.

        Apart from ``code``, an element without a role is tracked only if its end tag could be mistaken for another's.
        """
        owner = parent = self._open[-1][1]
        if parent.role != Role.HIDDEN and (
            tag in _NON_TEXT_TAGS or _RELEVANT_ATTRIBUTE.search(attributes)
        ):
            label, role, in_article = _classify_element(
                tag, attributes, parent.in_article
            )
            role = Role.HIDDEN if tag in _NON_TEXT_TAGS else role
            # Inside code blocks, a class such as "comment" is syntax highlighting, not boilerplate.
            if (
                role == Role.HIDDEN
                or role >= Role.SUSPECT
                and not self._innermost(["code", "pre"])
            ):
                owner = self._child(tag, label, role, in_article)
        if owner is not parent or tag == "code" or self._depths.get(tag):
            self._enter(tag, owner)

    def _child(self, tag: str, label: str, role: Role, in_article: bool) -> Element:
        element = Element(
            len(self.elements), tag, label, role, self._open[-1][1], in_article
        )
        if role != Role.HIDDEN:
            element.parent.children.append(element)
            self.elements.append(element)
        return element

    def _enter(self, tag: str, owner: Element) -> None:
        self._depths[tag].append(len(self._open))
        self._open.append((tag, owner))

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        max_depth = 0
        for tag in tags:
            if depths := self._depths.get(tag):
                max_depth = max(max_depth, depths[-1])
        return max_depth

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        """Close the innermost open element matching ``tags``, unless one of ``scope_tags`` is open inside it."""
        if (depth := self._innermost(tags)) and depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop()[0]].pop()
