"""Parse an HTML page into text blocks and the hashed element subtrees that contain them.

Like a browser, the parser tolerates missing end tags, unmatched end tags and truncated pages. It
builds no DOM tree and does not recurse, so it handles any nesting depth.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_digest, xxh3_64_intdigest

from tripframe.llm.page_story import (
    HEADING_TAGS,
    TextBlock,
    ElementKind,
    Page,
    Part,
    coverage_mask,
)

# Tag names grouped by their category in the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
# Block tags that define the page layout. Paragraphs, lists and tables vary with the content.
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form header label menu nav object select svg"
    " template video".split()
)
# Open elements that each start tag implicitly closes. Every block tag but <br> also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies share sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)
# These mark boilerplate even as part of a longer name, because an h1 does not distinguish a site
# header from a page wrapper.
_HEADER_WORDS = frozenset("banner header masthead navbar".split())
# Names with these prefixes describe an element's features or topic, not its role.
_ATTRIBUTE_WORDS = frozenset("category has no show tag topic with without".split())
# Full heading texts that introduce a boilerplate section, optionally with a count.
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*+(?:(?:readers?'? |user |latest |recent )?comments?|replies|leave a (?:comment|reply)"
    r"|(?:related|more|popular|recent) (?:articles|posts|stories)|most (?:popular|read)"
    r"|you (?:may|might) also like|advertisements?|sponsored(?: content| links)?)[\W\d]*+",
    re.IGNORECASE,
)
# Inside an article, a bare "Comments" or "4. Comments" may be one of its own section headings.
_SECTION_HEADING = re.compile(r"(?:[\d.]++(?<=\.) )?\w+")

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
# Truncate numeric character references to eight digits: that already exceeds the Unicode range,
# and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Subtree(NamedTuple):
    """An element or bare text run that spans `blocks[first:end]` of its page."""

    digest: int
    first: int
    end: int


class Outline(NamedTuple):
    """A page's candidate main content, and whether the markup identifies it as an article.

    `skeleton` is a hash of the distinct tag paths of the page's containers, down to its articles.
    `tags` holds the tag name of each block's enclosing element.
    """

    blocks: list[str]
    subtrees: list[Subtree]
    is_article: bool
    skeleton: int
    language: str
    tags: list[str]

    def text_without(self, digests: set[int]) -> str:
        """Join the blocks with newlines, excluding subtrees whose digest is in `digests`."""
        return text_outside(
            self.blocks,
            [subtree for subtree in self.subtrees if subtree.digest in digests],
        )


def text_outside(blocks: list[str], subtrees: list[Subtree]) -> str:
    """Join the blocks with newlines, excluding those covered by any of the subtrees."""
    covered_mask = coverage_mask(subtrees, len(blocks))
    return "\n".join(
        block for block, is_covered in zip(blocks, covered_mask) if not is_covered
    )


def parse_outline(html: str | None) -> Outline:
    """Parse a page into an outline, dropping scripts, styles and elements marked as boilerplate.

    `Page.story` selects the blocks to keep. A section that starts with a heading such as
    "3 Comments" also counts as boilerplate. A subtree's digest covers the tag names and text of its
    block elements, but not their attributes.
    """
    parser = _OutlineParser()
    for tag, is_end, content in _tokenize(html or ""):
        if tag is None:
            parser.text(content)
        elif is_end:
            parser.end(tag)
        else:
            parser.start(tag, content)
    return parser.finish()


def _tokenize(html: str) -> Iterator[tuple[str | None, bool, str]]:
    """Yield (tag, is_end, attributes) for each tag and (None, False, text) for text between tags."""
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield None, False, html[position : match.start()]
        position = match.end()
        if tag := (match[2] or "").lower():
            if tag not in _RAW_TEXT_END:
                yield tag, bool(match[1]), match[3]
            elif not match[1] and not match[3].endswith("/"):
                position = _RAW_TEXT_END[tag].search(html, position).start()
    yield None, False, html[position:]


def _parse_attributes(text: str) -> dict[str, str]:
    return {key.lower(): "".join(values) for key, *values in _ATTRIBUTE.findall(text)}


def _classify_element(
    tag: str, attribute_text: str, in_article: bool
) -> list[ElementKind]:
    """Classify an element by its tag and attributes."""
    attributes = _parse_attributes(attribute_text) if attribute_text else {}
    if attributes and (
        "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return [ElementKind.FURNITURE]
    if "main" in (tag, attributes.get("role")):
        return [ElementKind.MAIN]
    # A header inside an article contains the headline, so it is not boilerplate.
    exempt = {"header"} if in_article else set()
    if tag in _BOILERPLATE_TAGS and tag != "form" and tag not in exempt:
        return [ElementKind.FURNITURE]
    kinds = [ElementKind.ARTICLE] if "article" in (tag, attributes.get("role")) else []
    if tag == "form":
        kinds.append(ElementKind.HINTED)
    if (
        attributes
        and tag in _BLOCK_TAGS
        and tag not in HEADING_TAGS
        and tag not in ("html", "body")
    ):
        attribute_kinds = (
            _classify_names(attributes.get(key, ""), exempt)
            for key in ("class", "id", "role")
        )
        kinds += filter(None, attribute_kinds)
    return kinds


def _classify_names(names: str, exempt: set[str]) -> ElementKind | None:
    """Classify an attribute's names as a strong (`NAMED`) or weak (`HINTED`) boilerplate signal."""
    tokenized_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    words = {
        word
        for tokens in tokenized_names
        if tokens and tokens[0] not in _ATTRIBUTE_WORDS
        for word in tokens
    }
    if not (matched_words := (words - exempt) & _BOILERPLATE_WORDS):
        return None
    return (
        ElementKind.NAMED
        if matched_words == words or matched_words & _HEADER_WORDS
        else ElementKind.HINTED
    )


@dataclass
class _Element:
    name: str
    kinds: list[ElementKind]
    first_block: int
    titles_before: int
    path: int = 0
    children: list[bytes] = field(default_factory=list)


class _OutlineParser:
    """Streaming parser that tracks the stack of open elements and the blocks each one spans."""

    def __init__(self) -> None:
        self.open = [_Element("", [], 0, 0)]
        self.open_blocks = self.open.copy()
        self.open_names = Counter({"": 1})
        self.muted = 0
        self.titles = 0
        self.pending: list[str] = []
        self.pending_is_links = True
        self.blocks: list[TextBlock] = []
        self.paths: set[int] = set()
        self.language = ""
        # Maps the block index of each boilerplate heading to whether the match is unambiguous.
        self.box_headings: dict[int, bool] = {}
        # End block index of the last nested article under a boilerplate heading.
        self.end_of_replies = -1
        self.subtrees: list[Subtree] = []
        self.parts: list[Part] = []

    def text(self, raw_text: str) -> None:
        if not self.muted:
            text = (
                unescape(_LONG_CHAR_REF.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.pending.append(text)
            if self.pending_is_links and not self.open_names["a"]:
                self.pending_is_links = not any(map(str.isalnum, text))

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag != "br" and (
                (innermost_tag := self.open_blocks[-1].name) == "p"
                or innermost_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.end(innermost_tag)
        elif tag == "a":
            self.end(tag)
        if tag == "html":
            self.language = (
                self.language
                or _parse_attributes(attribute_text).get("lang", "").lower()
            )
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attribute_text.endswith("/")
        ):
            return
        in_article = self.open_names["article"] + self.open_names["main"] > 0
        kinds = _classify_element(tag, attribute_text, in_article)
        path_hash = self.open[-1].path
        if tag in _CONTAINER_TAGS and not self.open_names["article"]:
            path_hash = xxh3_64_intdigest(tag.encode(), path_hash)
            self.paths.add(path_hash)
        element = _Element(tag, kinds, len(self.blocks), self.titles, path_hash)
        self.titles += tag == "h1"
        self.open.append(element)
        self.open_names[tag] += 1
        if tag in _BLOCK_TAGS:
            self.open_blocks.append(element)
        else:
            self.muted += ElementKind.FURNITURE in kinds

    def end(self, tag: str) -> None:
        if not self.open_names[tag]:
            return
        if (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or self.open[-1].name not in _BLOCK_TAGS
        ):
            while self._close_innermost() != tag:
                pass

    def finish(self) -> Outline:
        while len(self.open) > 1:
            self._close_innermost()
        self._end_block()
        content_indices, is_article = Page(self.blocks, self.parts).story()
        reindexed_subtrees = (
            Subtree(
                digest,
                bisect_left(content_indices, start),
                bisect_left(content_indices, end),
            )
            for digest, start, end in self.subtrees
        )
        subtrees = [
            subtree for subtree in reindexed_subtrees if subtree.first < subtree.end
        ]
        blocks = [self.blocks[index] for index in content_indices]
        texts = [block.text for block in blocks]
        tags = [block.tag for block in blocks]
        return Outline(
            texts, subtrees, is_article, sum(self.paths), self.language, tags
        )

    def _end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                tag = self.open_blocks[-1].name
                if (
                    tag != "h1"
                    and tag in HEADING_TAGS
                    and _BOILERPLATE_HEADING.fullmatch(text)
                ):
                    may_be_section = self.open_names[
                        "article"
                    ] and _SECTION_HEADING.fullmatch(text)
                    self.box_headings[len(self.blocks)] = not may_be_section
                is_link_only = (
                    self.pending_is_links
                    and tag != "h1"
                    and any(map(str.isalnum, text))
                )
                self.blocks.append(TextBlock(text, tag, is_link_only))
                self._add_subtree(text.encode(errors="replace"), len(self.blocks) - 1)
            self.pending, self.pending_is_links = [], True

    def _close_innermost(self) -> str:
        element = self.open.pop()
        self.open_names[element.name] -= 1
        if element.name not in _BLOCK_TAGS:
            self.muted -= ElementKind.FURNITURE in element.kinds
            return element.name
        self._end_block()
        self.open_blocks.pop()
        if len(element.children) == 1:
            # A single-child element spans the same blocks as its child, so it needs no new digest.
            self.open_blocks[-1].children.append(
                element.name.encode() + element.children[0][-8:]
            )
        elif element.children:
            content = b"".join([element.name.encode(), *element.children])
            self._add_subtree(content, element.first_block)
        self._note_parts(element)
        return element.name

    def _note_parts(self, element: _Element) -> None:
        start, end, kinds = element.first_block, len(self.blocks), element.kinds
        if start == end:
            return
        if ElementKind.ARTICLE in kinds and self.open_names["article"]:
            if (heading_index := start - 1) in self.box_headings:
                self.box_headings[heading_index] = True
            if heading_index in self.box_headings or start == self.end_of_replies:
                self.parts.append(
                    Part(heading_index, len(self.open), end, ElementKind.NAMED)
                )
                self.end_of_replies = end
        elif end - start > 1 and self.titles == element.titles_before:
            # A boilerplate heading applies to the smallest enclosing element with other blocks,
            # unless it is the first block on the page.
            is_boilerplate = self.box_headings.pop(start, False) and start > 0
            if (
                is_boilerplate
                and ElementKind.MAIN not in kinds
                and ElementKind.ARTICLE not in kinds
            ):
                kinds = [*kinds, ElementKind.NAMED]
        self.parts += [Part(start, len(self.open), end, kind) for kind in kinds]

    def _add_subtree(self, content: bytes, first_block: int) -> None:
        digest = xxh3_64_digest(content)
        self.open_blocks[-1].children.append(digest)
        int_digest = int.from_bytes(digest, signed=True)
        self.subtrees.append(Subtree(int_digest, first_block, len(self.blocks)))
