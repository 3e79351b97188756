"""Parse an HTML page into text blocks, template tokens and candidate article regions.

An element's *role* is a hash of its DOM path (tags and classes), which distinguishes identical tags in different
positions. A *token* is a role, or a text within a role. A *slot* is an element that contains blocks. Unclosed tags
end with their parent, as in a browser, and unmatched end tags are ignored.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh64_intdigest

_FRAME = "struct<slot: bigint, depth: int, first: int, end: int>"
SCHEMA = f"""
    blocks array<struct<text: string, token: bigint, role: bigint, slot: bigint, is_styled: boolean, item_depth: int>>,
    tokens array<struct<
        token: bigint, parent: bigint, slot: bigint, is_text: boolean, count: int, chars: int, item_depth: int>>,
    regions array<struct<
        slot: bigint, chars: int, prior: int, first: int, end: int, title: int, frame: {_FRAME}, inner: {_FRAME}>>"""

_MARKUP = re.compile(
    r"""([^<]+)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\2\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | <!--.*?(?:-->|\Z) | <[!?][^>]*+>? | (<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Eight digits already exceed the maximum code point, and Python rejects integer strings with thousands of digits.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Tags grouped by text layout, followed by the tags and class keywords that indicate boilerplate.
_CONTAINERS = set(
    "html body main article section div td center form header footer nav aside details".split()
)
_PARAGRAPHS = set(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd pre blockquote table caption thead tbody tfoot tr th figure "
    "figcaption address summary fieldset legend".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_TERMS, _CELLS = {"dt", "dd"}, {"td", "th", "tr"}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "tr": {"tr"},
    "td": _CELLS,
    "th": _CELLS,
}
_BOILERPLATE_TAGS = set(
    "nav header footer aside form menu dialog button select svg template".split()
)
_BOILERPLATE_KEYWORDS = set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar aside "
    "complementary widget related share social cookie cookies consent notice alert banner popup modal newsletter "
    "subscribe ad ads advert adverts advertisement promo sponsor sponsored comment comments replies".split()
)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    label: str
    role: int
    parent: "_Element | None"
    is_furniture: bool = False
    article: "_Element | None" = None
    slot: "_Element | None" = None
    titled: "_Element | None" = None
    headed: "_Element | None" = None
    main: "_Element | None" = None
    depth: int = 0
    item_depth: int = 0
    children: dict[str, int] = field(default_factory=dict)
    has_title: bool = False
    chars: int = 0
    link_chars: int = 0
    own_chars: int = 0
    first: int = 1 << 30
    end: int = 0


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label, without numeric suffixes as in ``post-17``, and whether it is marked boilerplate."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    words = re.findall(
        "[A-Z]?[a-z]+|[A-Z]+",
        " ".join(attrs.get(name, "") for name in ("class", "id", "role")),
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    name = re.sub(r"[-_]\d+", "", attrs.get("class") or attrs.get("id") or "")
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, words))
    )
    return (
        f"{tag}.{name}" if name and tag not in ("html", "body") else tag
    ), is_boilerplate


def _hash(text: str, seed: int) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1


def _unescape_html(text: str) -> str:
    """Decode HTML character references. Invalid code points become U+FFFD."""
    return unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


def _parse_html(html: str) -> tuple[list[_Element], list[tuple[str, _Element, int]]]:
    """Return the block-level elements in pre-order, and each text block's text, element and link character count."""
    current = _Element("html", "", 0, None)
    elements, blocks, open_tags = [current], [], Counter()
    text_buffer, link_chars, in_link = [], 0, False

    def flush_block() -> None:
        nonlocal link_chars
        if text_buffer and (text := " ".join("".join(text_buffer).split())):
            blocks.append((text, current, min(link_chars, len(text))))
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal current
        closed, current = current, current.parent
        open_tags[closed.tag] -= 1
        return closed.tag

    skip_tag, skip_depth = "", 0
    for text, _, closing, tag, attributes, bracket in _MARKUP.findall(html):
        tag = tag.lower()
        if not tag:
            if not skip_depth:
                text_buffer.append(_unescape_html(text) or bracket)
                link_chars += len(text) if in_link else 0
        elif tag in _CONTAINERS or tag in _PARAGRAPHS:
            flush_block()
            skip_depth, in_link = 0, in_link and not closing
            if closing:
                while open_tags[tag] and close_element() != tag:
                    pass
                continue
            while current.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
                current.tag, ()
            ):
                close_element()
            label, is_boilerplate = _classify_element(tag, attributes)
            sibling_index = current.children[label] = current.children.get(label, 0) + 1
            role = _hash(
                f"<{label} {sibling_index}" if tag in _CONTAINERS else f"<{label}",
                current.role,
            )
            current = _Element(tag, label, role, current, is_boilerplate)
            elements.append(current)
            open_tags[tag] += 1
        elif tag in ("br", "hr"):
            flush_block()
        elif skip_depth:
            skip_depth += (tag == skip_tag) * (-1 if closing else 1)
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif (
            not closing
            and tag not in _VOID_TAGS
            and not attributes.endswith("/")
            and _classify_element(tag, attributes)[1]
        ):
            skip_tag, skip_depth = tag, 1
    flush_block()
    return elements, blocks


def _annotate_elements(
    elements: list[_Element], blocks: list[tuple[str, _Element, int]]
) -> None:
    """Set each element's slot and article, and finalize its boilerplate flag (``is_furniture``)."""
    for text, element, link_chars in blocks:
        element.chars += len(text) if element.tag != "h1" else 0
        element.link_chars += link_chars
        element.has_title |= element.tag == "h1"
    for element in elements[:0:-1]:
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.has_title |= element.has_title
    root = elements[0].slot = elements[0]
    for element in elements[1:]:
        parent = element.parent
        element.article = element if element.tag == "article" else parent.article
        is_paragraph = (
            element.tag == "div"
            and not element.children
            and 2 * element.chars <= root.chars
        )
        element.slot = (
            element if element.tag in _CONTAINERS and not is_paragraph else parent.slot
        )
        # Exempt wrappers such as <div class="has-sidebar"> that contain the article, and headers with its title.
        has_article = element.has_title and (
            2 * (element.chars - element.link_chars) > root.chars or element.article
        )
        is_link_list = (
            element.tag in ("ul", "ol", "div", "td")
            and 3 * element.link_chars > 2 * element.chars
        )
        is_likely_boilerplate = element.is_furniture or (
            is_link_list and not element.has_title
        )
        is_exempt = has_article or element.tag in ("html", "body")
        element.is_furniture = parent.is_furniture or (
            is_likely_boilerplate and not is_exempt
        )


def outline(html: str) -> dict[str, list[tuple]]:
    """Parse a page into a row matching ``SCHEMA``, excluding text in elements marked as boilerplate.

    A region is the block range, plus the closest preceding title, to extract if its slot is the main content. Its
    ``prior`` is highest for an ``<article>`` with a title. The rest of the article is in ``frame``, the element
    containing both the slot and the title, or in ``inner`` if that title is only the site name.
    """
    elements, raw_blocks = _parse_html(html)
    _annotate_elements(elements, raw_blocks)
    blocks, text_stats, title_indices, block_elements = [], {}, [-1], []
    for text, element, link_chars in raw_blocks:
        if not element.is_furniture:
            token, chars = _hash(text, element.role), len(text) - link_chars
            element.first, element.end = (
                min(element.first, len(blocks)),
                len(blocks) + 1,
            )
            element.slot.own_chars += chars
            title_indices.append(
                len(blocks) if element.tag == "h1" else title_indices[-1]
            )
            block_elements.append(element)
            blocks.append(
                (
                    text,
                    token,
                    element.role,
                    element.slot.role,
                    element.label != element.tag,
                )
            )
            _update_token_stats(
                text_stats, (token, element.role, element.slot.role, True), chars
            )
    for element in elements[:0:-1]:
        parent = element.parent
        parent.first, parent.end = min(parent.first, element.first), max(
            parent.end, element.end
        )
    tags = [element.tag for element in block_elements]
    _assign_ancestors(elements, title_indices, tags)
    blocks = [
        (*block, element.item_depth) for block, element in zip(blocks, block_elements)
    ]
    role_stats, regions = {}, []
    for element in elements:
        token = element.role, (element.parent or element).role, element.role, False
        _update_token_stats(role_stats, token, element.own_chars, element.item_depth)
        if element.slot is element and (
            element.own_chars or (element.article and element.end)
        ):
            regions.append(_build_region(element, title_indices, tags))
    tokens = [(*token, *stats) for token, stats in (role_stats | text_stats).items()]
    return {"blocks": blocks, "tokens": tokens, "regions": regions}


def _update_token_stats(
    stats: dict[tuple, tuple[int, int, int]],
    token: tuple,
    chars: int,
    item_depth: int = 0,
) -> None:
    count, prev_chars, prev_depth = stats.get(token, (0, 0, 0))
    stats[token] = count + 1, prev_chars + chars, max(prev_depth, item_depth)


def _assign_ancestors(
    elements: list[_Element], title_indices: list[int], tags: list[str]
) -> None:
    """Set ``titled``, ``headed``, ``main`` and ``item_depth`` from each element's nearest matching ancestor-or-self.

    ``titled`` contains a title, ``headed`` starts with a heading and ``main`` is a ``<main>`` element. ``item_depth``
    is the depth of the nearest item in a list of similar containers, such as a comment.
    """
    root = elements[0]
    for element in elements:
        parent = element.parent or root
        has_text = element.end > 0
        element.depth = parent.depth + 1
        element.main = element if element.tag == "main" else parent.main
        element.titled = (
            element
            if has_text and title_indices[element.end] >= element.first
            else parent.titled
        )
        element.headed = (
            element if has_text and tags[element.first] in _HEADINGS else parent.headed
        )
        is_item = (
            element.slot is element
            and element.tag != "section"
            and _is_repeated_section(element)
        )
        element.item_depth = (
            element.depth if is_item or element.tag == "article" else parent.item_depth
        )


def _build_region(slot: _Element, title_indices: list[int], tags: list[str]) -> tuple:
    container = slot.article or (slot.parent if _is_repeated_section(slot) else slot)
    has_content_tag = container.tag in ("article", "main")
    has_h1_child = any(label.partition(".")[0] == "h1" for label in container.children)
    prior = (
        1000
        if container.article and container.has_title
        else 5 if has_content_tag or has_h1_child else 1
    )
    title_idx = -1 if container.has_title else title_indices[container.first]
    # At the top level of a page, treat anything before the title as the site header.
    frames = [
        (
            el.slot.role,
            el.depth,
            max(el.first, title_idx) if el.tag in ("html", "body") else el.first,
            el.end,
        )
        for el in _find_article_containers(container, title_idx, tags)
    ]
    return (
        slot.role,
        slot.own_chars,
        prior,
        container.first,
        container.end,
        title_idx,
        *frames,
    )


def _find_article_containers(
    container: _Element, title_idx: int, tags: list[str]
) -> tuple[_Element, _Element]:
    """Return the elements enclosing the full article that ``container`` belongs to, with and without its title."""
    if container.article and container in (container.titled, container.headed):
        return container, container
    if container.titled is container:
        # A title and lead paragraph with less than half of the parent's text are only the article's introduction.
        is_small = (
            container.parent is not None
            and 2 * container.chars < container.parent.chars
        )
        is_intro = is_small and tags[container.first : container.end].count("p") <= 1
        frame = container.main or (container.parent if is_intro else container)
        return frame, frame
    inner = container.article or container.main or container.headed or container
    if inner.titled is inner and inner is not container.main:
        inner = container
    frame = container.titled if title_idx >= 0 else inner
    return min(frame, inner, key=lambda element: element.depth), inner


def _is_repeated_section(element: _Element) -> bool:
    """Return whether an element is one of several same-label sibling sections that together form an article."""
    is_named = element.tag == "section" or element.label != element.tag
    return (
        is_named
        and element.parent is not None
        and element.parent.children[element.label] > 1
    )
