"""Split an HTML page into flat text blocks in linear time, tolerating malformed markup as a browser does."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
HEADING_RANKS = {"h1": 2, "h2": 1, "h3": 1, "h4": 1, "h5": 1, "h6": 1}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

# Tags and class, id or role keywords that identify an element as boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog discussion footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)

# Matches a comment, declaration or tag (capturing its slash, name and attributes), even if truncated at end of input.
_MARKUP = re.compile(
    r"""(?sx) <!-- (?: -?> | .*? (?:-->|\Z) )
    | <[!?] [^>]* >?
    | < (/?) ([a-zA-Z][^\s/>]*) ( (?: =\s*"[^"]*" | =\s*'[^']*' | [^>=]+ | = )*+ ) >?"""
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Skip classes like "has-sidebar", which describe an element's context rather than the element itself.
_NAME_WORD = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)")
_OVERLONG_REFERENCE = re.compile(r"&#(\d{9,})")


class Block(NamedTuple):
    """A run of text between block-level tags, with whitespace collapsed and character references decoded.

    `in_core` is true inside the main container, which holds most of the page's body text. `markup_hint` is 1 if the
    markup identifies the block as main content, -1 if it is boilerplate or outside that content, and 0 if unknown.
    """

    text: str
    n_words: int
    link_density: float
    heading_rank: int
    in_core: bool
    markup_hint: int


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    is_furniture: bool = False
    is_content: bool = False
    in_link: bool = False
    in_article: bool = False
    is_unread: bool = False
    block_tag: str = ""
    n_words: int = 0
    holds_article: bool = False
    in_core: bool = False


class _TextRun(NamedTuple):
    text: str
    n_words: int
    link_density: float
    element: _Element

    @property
    def n_plain_words(self) -> int:
        return round(self.n_words * (1 - self.link_density))


def page_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, excluding scripts, styles, controls and hidden elements."""
    elements, runs = _scan(html)
    _propagate_boilerplate(elements, runs)
    main_container = _find_main_container(elements, runs)
    for element in elements:
        element.in_core = element is main_container or (
            element.parent is not None and element.parent.in_core
        )

    def build_block(run: _TextRun) -> Block:
        owner = run.element
        # Exempt h1, since the headline often comes just before the article's container.
        is_outside = (
            main_container.is_content and not owner.in_core and owner.block_tag != "h1"
        )
        hint = (
            -1
            if owner.is_furniture or is_outside
            else int(main_container.is_content and owner.in_core)
        )
        return Block(
            *run[:3], HEADING_RANKS.get(owner.block_tag, 0), owner.in_core, hint
        )

    return list(map(build_block, runs))


def _scan(html: str) -> tuple[list[_Element], list[_TextRun]]:
    """Parse HTML into elements (parents before children) and text runs."""
    root = _Element("")
    elements, runs, fragments, current, open_counts, position = (
        [root],
        [],
        [],
        root,
        Counter(),
        0,
    )

    def close_tag(tag: str) -> _Element:
        element = current
        while element.tag != tag:
            open_counts[element.tag] -= 1
            element = element.parent
        open_counts[tag] -= 1
        return element.parent

    while True:
        markup = _MARKUP.search(html, position)
        text = html[position : markup.start() if markup else None]
        if text and not current.is_unread:
            fragments.append((_decode_character_references(text), current))
        tag = (markup[2] or "").lower() if markup else ""
        if fragments and (markup is None or tag in BLOCK_TAGS):
            runs += _build_text_runs(fragments)
            fragments = []
        if markup is None:
            return elements, runs

        position = markup.end()
        if markup[1]:
            current = close_tag(tag) if open_counts[tag] else current
        elif (
            tag
            and tag not in VOID_TAGS
            and not (markup[3].endswith("/") and tag != "a")
        ):
            if tag in RAW_TEXT_TAGS:
                end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, position)
                position = end_tag.start() if end_tag else len(html)
                continue
            if tag in BLOCK_TAGS and open_counts["p"]:
                current = close_tag("p")
            if tag == current.tag and tag in IMPLICITLY_CLOSED_TAGS:
                current = close_tag(tag)
            current = _create_element(tag, markup[3], current)
            elements.append(current)
            open_counts[tag] += 1


def _decode_character_references(text: str) -> str:
    """Unescape text, first shortening overlong numeric references to equivalents within Python's int digit limit."""
    return unescape(
        _OVERLONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _create_element(tag: str, attribute_text: str, parent: _Element) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    keywords = (
        {word.lower() for word in _NAME_WORD.findall(names)}
        if tag not in ("html", "body", "a")
        else set()
    )
    boilerplate_markers = (keywords & BOILERPLATE_KEYWORDS) | ({tag} & BOILERPLATE_TAGS)
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    is_content = tag in ("article", "main") or bool(keywords & CONTENT_KEYWORDS)
    return _Element(
        tag,
        parent,
        # An article's header contains its headline, so it is not boilerplate.
        is_furniture=bool(
            boilerplate_markers - {"header"}
            if parent.in_article or is_content
            else boilerplate_markers
        ),
        is_content=is_content,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        in_article=parent.in_article or tag in ("article", "main"),
        is_unread=parent.is_unread or tag in IGNORED_TAGS or is_hidden,
        block_tag=tag if tag in BLOCK_TAGS else parent.block_tag,
    )


def _build_text_runs(fragments: list[tuple[str, _Element]]) -> list[_TextRun]:
    """Merge fragments into one run, owned by the longest fragment's element. Return no runs if all are blank."""
    words = "".join(text for text, _ in fragments).split()
    if not words:
        return []
    text = " ".join(words)
    n_link_chars = sum(
        len("".join(fragment.split()))
        for fragment, element in fragments
        if element.in_link
    )
    _, owner = max(fragments, key=lambda fragment: len(fragment[0].strip()))
    return [
        _TextRun(text, len(words), n_link_chars / (len(text) - len(words) + 1), owner)
    ]


def _count_words(elements: list[_Element], runs: list[_TextRun]) -> None:
    for element in elements:
        element.n_words = 0
    for run in runs:
        run.element.n_words += run.n_plain_words
    for element in reversed(elements[1:]):
        element.parent.n_words += element.n_words


def _propagate_boilerplate(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Propagate the boilerplate flag to all descendants, unless the flagged element wraps the page's article."""
    _count_words(elements, runs)
    node = next(
        (element for element in reversed(elements) if element.tag in ("h1", "main")),
        None,
    )
    while node is not None:
        node.holds_article, node = True, node.parent
    for element in elements[1:]:
        is_wrapper = (
            element.holds_article and 3 * element.n_words > 2 * elements[0].n_words
        )
        element.is_furniture = element.parent.is_furniture or (
            element.is_furniture and not is_wrapper
        )


def _find_main_container(elements: list[_Element], runs: list[_TextRun]) -> _Element:
    """Return the dominant `article`, falling back to the innermost container with most of the body text.

    The fallback prefers containers marked as content.
    """
    _count_words(elements, [run for run in runs if not run.element.is_furniture])
    total_words = elements[0].n_words
    articles = [
        element for element in elements if element.tag == "article" and element.n_words
    ]
    article = max(
        articles,
        key=lambda element: (element.holds_article, element.n_words),
        default=None,
    )
    if article is not None and (
        article.holds_article or 3 * article.n_words >= total_words
    ):
        return article
    containers = [
        element
        for element in elements
        if element.tag in BLOCK_TAGS
        and element.tag not in PROSE_TAGS
        and 2 * element.n_words > total_words
    ]
    content_containers = [element for element in containers if element.is_content]
    article_containers = [
        element for element in content_containers if element.holds_article
    ]
    return (article_containers or content_containers or containers or elements[:1])[-1]
