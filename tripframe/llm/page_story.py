"""Separate a page's main content from boilerplate using its HTML structure.

No rule depends on text length, so comments and teasers cannot outweigh the main content. Text with
ambiguous markup is kept, since site-level template removal can still drop it later.
"""

from bisect import bisect_left
from collections.abc import Iterable
from enum import Enum, auto
from itertools import accumulate
from math import inf
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class ElementKind(Enum):
    """Classification of an element based on its markup."""

    MAIN = auto()
    ARTICLE = auto()
    # Boilerplate by tag (menu, footer, etc.), or a hidden element.
    FURNITURE = auto()
    # Boilerplate by its heading, or by a full match on its class, id or role.
    NAMED = auto()
    # Possible boilerplate: a form or a partial name match. These can also wrap entire pages.
    HINTED = auto()


class TextBlock(NamedTuple):
    """A run of text, the tag of its enclosing block element, and whether it is link-only."""

    text: str
    tag: str
    is_links: bool

    @property
    def is_prose(self) -> bool:
        """Whether the block is neither a heading nor link-only."""
        return not self.is_links and self.tag not in HEADING_TAGS


class Part(NamedTuple):
    """An element spanning `blocks[first:end]` at nesting level `depth`."""

    first: int
    depth: float
    end: int
    kind: ElementKind | None = None

    def holds(self, other: "Part") -> bool:
        """Return whether this element is `other` or one of its ancestors."""
        return (
            self.depth <= other.depth
            and self.first <= other.first
            and other.end <= self.end
        )

    def among(self, indices: list[int]) -> range:
        """Return the positions in the sorted `indices` that refer to this element's blocks."""
        return range(bisect_left(indices, self.first), bisect_left(indices, self.end))


def coverage_mask(spans: Iterable, num_blocks: int) -> list[bool]:
    """Return a mask of the blocks that fall within any span's `[first, end)` range."""
    deltas = [0] * (num_blocks + 1)
    for span in spans:
        deltas[span.first] += 1
        deltas[span.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:num_blocks])]


class Page:
    """A page's text blocks and the elements that contain at least one of them."""

    def __init__(self, blocks: list[TextBlock], parts: list[Part]):
        self.blocks = blocks
        self.parts = sorted(parts, key=lambda part: part[:2])
        self.in_article, self.in_main = self._within(ElementKind.ARTICLE), self._within(
            ElementKind.MAIN
        )

    def story(self) -> tuple[list[int], bool]:
        """Return the main content's block indices and whether it is marked up as an article.

        Content comes from the main element, if present. Its articles are used if one contains the
        headline or there is no other content. Otherwise, all text except link-only blocks is used.
        """
        self._unwrap_landmarks()
        indices = self._in_scope()
        if not self._has_story_beside_articles(indices) and self._unwrap_first_story(
            indices
        ):
            indices = self._in_scope()
        indices = self._without_teasers(indices)

        article_indices = [i for i in indices if self.in_article[i]]
        prose_only_outside_articles = self._prose(indices) and not self._prose(
            article_indices
        )
        if (
            not article_indices
            or prose_only_outside_articles
            or self._has_story_beside_articles(indices)
        ):
            return [i for i in indices if not self._is_menu(i)], False
        preceding = indices[: indices.index(article_indices[0])][-1:]
        has_own_heading = self.blocks[article_indices[0]].tag in HEADING_TAGS
        include_headline = (
            preceding == [self._headline(indices)] and not has_own_heading
        )
        return (preceding if include_headline else []) + article_indices, True

    def _of_kind(self, *kinds: ElementKind) -> list[Part]:
        return [part for part in self.parts if part.kind in kinds]

    def _within(self, *kinds: ElementKind) -> list[bool]:
        return coverage_mask(self._of_kind(*kinds), len(self.blocks))

    def _outside(self, *kinds: ElementKind) -> list[int]:
        return [i for i, is_inside in enumerate(self._within(*kinds)) if not is_inside]

    def _unwrap(self, inner: Part, *kinds: ElementKind) -> None:
        self.parts = [
            part
            for part in self.parts
            if not (part.kind in kinds and part.holds(inner))
        ]

    def _tagged(self, indices: list[int], *tags: str) -> list[int]:
        return [i for i in indices if self.blocks[i].tag in tags]

    def _prose(self, indices: list[int]) -> list[int]:
        return [i for i in indices if self.blocks[i].is_prose]

    def _unwrap_landmarks(self) -> None:
        """Drop NAMED/HINTED wrappers of main or the h1's article, and HINTED wrappers of an h1."""
        for main in self._of_kind(ElementKind.MAIN)[:1]:
            self._unwrap(main, ElementKind.NAMED, ElementKind.HINTED)
        h1_indices = self._tagged(
            self._outside(ElementKind.FURNITURE, ElementKind.NAMED), "h1"
        )
        wrappers = {
            part for part in self._of_kind(ElementKind.HINTED) if part.among(h1_indices)
        }
        self.parts = [part for part in self.parts if part not in wrappers]
        if not h1_indices:
            excluded_h1_indices = self._tagged(
                self._outside(ElementKind.FURNITURE), "h1"
            )
            for article in self._articles_at(excluded_h1_indices)[:1]:
                self._unwrap(article, ElementKind.NAMED, ElementKind.HINTED)

    def _unwrap_first_story(self, indices: list[int]) -> bool:
        """If no article is in scope, drop HINTED wrappers of the first article, or else heading.

        If paragraphs are already in scope, only an article with its own heading qualifies. If no
        text is in scope, fall back to also dropping NAMED wrappers of the first article or h1.
        """
        if any(self.in_article[i] for i in indices):
            return False
        with_hinted = self._outside(ElementKind.FURNITURE, ElementKind.NAMED)
        with_named = self._outside(ElementKind.FURNITURE)
        headings = self._tagged(with_hinted, *HEADING_TAGS)
        if self._tagged(indices, "p"):
            candidates = self._articles_at(
                [i for i in headings if not self.blocks[i].is_links]
            )
        else:
            candidates = self._articles_at(with_hinted) + [
                Part(i, inf, i + 1) for i in headings
            ]
        if candidates:
            self._unwrap(candidates[0], ElementKind.HINTED)
        elif not indices:
            h1_parts = [Part(i, inf, i + 1) for i in self._tagged(with_named, "h1")]
            if candidates := self._articles_at(with_named) + h1_parts:
                self._unwrap(candidates[0], ElementKind.HINTED, ElementKind.NAMED)
        return bool(candidates)

    def _articles_at(self, indices: list[int]) -> list[Part]:
        return [
            article
            for article in self._of_kind(ElementKind.ARTICLE)
            if article.among(indices)
        ]

    def _in_scope(self) -> list[int]:
        """Return non-boilerplate block indices, preferring main unless only articles have an h1."""
        indices = self._outside(
            ElementKind.FURNITURE, ElementKind.NAMED, ElementKind.HINTED
        )
        main_indices = [i for i in indices if self.in_main[i]]
        if not self._tagged(main_indices, "h1") and self._articles_at(
            self._tagged(indices, "h1")
        ):
            return indices
        return main_indices or indices

    def _headline(self, indices: list[int]) -> int | None:
        """Return the index of the first heading of the highest rank, if any."""
        headings = self._tagged(indices, *HEADING_TAGS)
        return min(headings, key=lambda i: self.blocks[i].tag, default=None)

    def _has_story_beside_articles(self, indices: list[int]) -> bool:
        """Return whether no article has the headline and non-article prose follows it or is in main."""
        # Skip linked headings, which may belong to teasers.
        headline = self._headline([i for i in indices if not self.blocks[i].is_links])
        if headline is not None and self.in_article[headline]:
            return False
        return any(
            self.in_main[i]
            or (headline is not None and i == headline + 1)
            or (headline is not None and i > headline and self.blocks[i].tag == "p")
            for i in self._prose(indices)
            if not self.in_article[i]
        )

    def _without_teasers(self, indices: list[int]) -> list[int]:
        """Filter out teaser articles, unless that would leave the page without prose.

        A teaser starts with a link-only block and has no prose. If the headline is in an article or
        the main element, a teaser may have one prose block but must not contain the headline.
        """
        headline = self._headline(indices)
        prose = self._prose(indices)
        headline_in_landmark = headline is not None and (
            self.in_article[headline] or self.in_main[headline]
        )
        teasers = [
            article
            for article in self._articles_at(indices)
            if self.blocks[indices[article.among(indices).start]].is_links
            and len(article.among(prose)) <= headline_in_landmark
            and not (headline_in_landmark and article.among([headline]))
        ]
        in_teaser = coverage_mask(teasers, len(self.blocks))
        remaining = [i for i in indices if not in_teaser[i]]
        return remaining if self._prose(remaining) else indices

    def _is_menu(self, index: int) -> bool:
        _, tag, is_links = self.blocks[index]
        is_content = self.in_article[index] or (
            self.in_main[index] and tag in HEADING_TAGS
        )
        return is_links and not is_content
