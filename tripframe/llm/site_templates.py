"""Extract the main text of web pages by removing each site's template.

DOM subtrees are hashed and counted per host, and those that recur on many of a host's pages are
removed. This detects boilerplate that the markup does not identify. It cannot detect boilerplate
that varies between pages, such as adverts and comments, or any on a single-page site; those cases
rely on the semantic roles declared in the markup (see `page_story`).

A host's sections and editions may use different templates, so subtrees are also counted per
*layout*: pages with the same tag skeleton, pages with the same language and first path segment, and
non-article pages with the same first and last blocks. A subtree is removed from a page if it recurs
in any of that page's layouts.

Pages are scanned twice and only hashes are shuffled in between. A layout's template size is bounded
by the subtree count of its largest page divided by the threshold's `share`, regardless of how many
pages and layouts the host has.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)
from xxhash import xxh3_64_intdigest

from tripframe.llm.batches import limit_batch_bytes
from tripframe.llm.html_outline import Outline, Subtree, parse_outline, text_outside
from tripframe.llm.page_story import HEADING_TAGS
from tripframe.llm.rows import unwrap_rows, wrap_rows
from tripframe.scaling.joins import Lookup, join_lookups, build_aggregate_lookup
from tripframe.scaling.workspace import snapshot

_HOST = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_FIRST_PATH_SEGMENT_PATTERN = r"^(?:[^/?#]*//)?+[^/?#]*/([^/?#]*)/"
_NUMBER_PATTERN = re.compile(r"\d+")
_FINGERPRINT_WORD_COUNT = 5
_LAYOUT_KEY_TYPES = ("by_host", "by_skeleton", "by_section", "by_frame")
_PAGE_SCHEMA = "layouts array<long>, blocks array<string>, subtrees array<array<long>>"
_HASHED_PAGE_SCHEMA = """
    host string, story long, digests array<long>, votes array<struct<rule:string,layout:long>>
"""
_INT64_LIST_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count and fraction of pages a subtree must appear on to be part of the template."""

    pages: int
    share: float

    def holds(self) -> Column:
        """Return the threshold predicate over the `pages` and `all_pages` columns."""
        return col("pages") >= greatest(lit(self.pages), col("all_pages") * self.share)


def extract_host(url: Column) -> Column:
    """Return the URL's lower-case host without user info, port or "www.", or null if it has none."""
    return nullif(regexp_extract(lower(url), _HOST, 1), lit(""))


def find_templates(
    pages: DataFrame,
    anywhere: TemplateThreshold = TemplateThreshold(pages=3, share=0.3),
    in_articles: TemplateThreshold = TemplateThreshold(pages=6, share=0.9),
    in_layouts: TemplateThreshold = TemplateThreshold(pages=6, share=0.9),
) -> DataFrame:
    """Return the `template` subtree digests per `host` and `layout`, given `url` and `html`.

    `anywhere` is evaluated over all of a host's pages and applies to pages without article markup.
    Text marked up as an article needs stronger evidence, since authors do repeat themselves, so it
    uses `in_articles`, evaluated over the host's articles. `in_layouts` is evaluated within each
    narrower layout, separately for articles and other pages. Copies and revisions of the same
    content always count as one page, so republished content is not mistaken for a template.
    """
    limit_batch_bytes(pages.sparkSession)
    url = col("url")
    pages_with_host = pages.select(
        extract_host(url).alias("host"),
        _first_path_segment(url).alias("folder"),
        "html",
    )
    hashed_pages = pages_with_host.dropna().mapInArrow(
        _hash_subtrees, _HASHED_PAGE_SCHEMA
    )
    keys = ["host", "layout", "rule"]
    deduplicated_pages = snapshot(
        hashed_pages.select("host", "story", "digests", inline("votes"))
        .groupBy(*keys, "story")
        .agg(F.min("digests").alias("digests"))
    )
    rules = {"anywhere": anywhere, "in_articles": in_articles, "in_layouts": in_layouts}
    min_pages = min(rule.pages for rule in rules.values())
    page_counts = deduplicated_pages.groupBy(*keys).agg(count("*").alias("all_pages"))
    recurring_subtrees = (
        deduplicated_pages.select(*keys, explode("digests").alias("digest"))
        .groupBy(*keys, "digest")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    page_count_lookup = build_aggregate_lookup(
        page_counts.where(col("all_pages") >= min_pages), keys
    )
    rule_predicates = [
        when(col("rule") == name, rule.holds()) for name, rule in rules.items()
    ]
    return (
        join_lookups(recurring_subtrees, page_count_lookup, sized_by=deduplicated_pages)
        .where(coalesce(*rule_predicates))
        .groupBy("host", "layout")
        .agg(collect_list("digest").alias("template"))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a `text` column with each page's main text, one block per line, given `url` and `html`.

    Character references are decoded and whitespace within a block is collapsed. `templates`
    defaults to `find_templates(pages)`; pass it to reuse templates from an earlier crawl. Null,
    empty and template-only pages produce empty text. A page without a host has no template.
    Duplicate rows are preserved, and an existing `text` column is overwritten.
    """
    limit_batch_bytes(pages.sparkSession)
    if templates is None:
        templates = find_templates(pages)
    lookup_df, _, is_small = build_aggregate_lookup(templates, ["host", "layout"])
    lookups = [
        Lookup(
            lookup_df.withColumnsRenamed(
                {"layout": name, "template": f"template_{name}"}
            ),
            ["host", name],
            is_small,
        )
        for name in _LAYOUT_KEY_TYPES
    ]
    url = col("url")
    parsed_page = arrow_udf(_parse_pages, _PAGE_SCHEMA)(
        "html", _first_path_segment(url)
    )
    wrapped_df = wrap_rows(pages, host=extract_host(url), page=parsed_page).withColumns(
        {
            name: col("page.layouts")[index]
            for index, name in enumerate(_LAYOUT_KEY_TYPES)
        }
    )
    template = flatten(
        array_compact(array(*[f"template_{name}" for name in _LAYOUT_KEY_TYPES]))
    )
    text = arrow_udf(_extract_main_texts, "string")(
        "page.blocks", "page.subtrees", template
    )
    return unwrap_rows(
        join_lookups(wrapped_df, *lookups).withColumn("text", text), "text"
    )


def _first_path_segment(url: Column) -> Column:
    return regexp_extract(url, _FIRST_PATH_SEGMENT_PATTERN, 1)


def _hash_parts(*parts: object) -> int:
    return xxh3_64_intdigest("\n".join(map(str, parts)).encode()) >> 1


def _layout_keys(page: Outline, path_segment: str | None) -> list[int | None]:
    """Return one key per `_LAYOUT_KEY_TYPES` entry. Articles never share a key with other pages."""
    # An article's first and last blocks are content rather than a header and footer.
    has_frame_key = page.blocks and not page.is_article
    return [
        _hash_parts("host", page.is_article),
        _hash_parts("skeleton", page.is_article, page.skeleton),
        _hash_parts("section", page.is_article, page.language, path_segment),
        (
            _hash_parts("frame", page.blocks[0], page.blocks[-1])
            if has_frame_key
            else None
        ),
    ]


def _content_fingerprint(page: Outline) -> int:
    """Hash the headings and first words of the longest block to identify revisions of a page.

    Those words are omitted for an article with an h1; on other pages the h1 may just be the site
    name. Numbers outside an h1 are ignored, since dates and counters change most often.
    """
    titles = [block for block, tag in zip(page.blocks, page.tags) if tag == "h1"]
    parts = [block for block, tag in zip(page.blocks, page.tags) if tag in HEADING_TAGS]
    if not (titles and page.is_article):
        parts += max(page.blocks, key=len, default="").split(
            " ", _FINGERPRINT_WORD_COUNT
        )[:_FINGERPRINT_WORD_COUNT]
    return _hash_parts(*titles, _NUMBER_PATTERN.sub("", " ".join(parts)))


def _rule_layout_pairs(page: Outline, path_segment: str) -> list[tuple[str, int]]:
    """Return the (rule, layout key) pair of each group in which the page is counted."""
    host_key, *narrower_keys = _layout_keys(page, path_segment)
    pairs = [("anywhere", _hash_parts("host", False))]
    if page.is_article:
        pairs.append(("in_articles", host_key))
    return pairs + [("in_layouts", key) for key in narrower_keys if key is not None]


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rule_layout_type = pa.struct({"rule": pa.string(), "layout": pa.int64()})
    for batch in batches:
        fingerprints, digests, rule_layouts = [], [], []
        for html, path_segment in zip(batch["html"], batch["folder"].to_pylist()):
            page = parse_outline(html.as_py())
            fingerprints.append(_content_fingerprint(page))
            digests.append(sorted({subtree.digest for subtree in page.subtrees}))
            rule_layouts.append(_rule_layout_pairs(page, path_segment))
        yield pa.record_batch(
            {
                "host": batch["host"],
                "story": pa.array(fingerprints, pa.int64()),
                "digests": pa.array(digests, _INT64_LIST_TYPE),
                "votes": pa.array(rule_layouts, pa.list_(rule_layout_type)),
            }
        )


def _parse_pages(pages: pa.Array, folders: pa.Array) -> pa.Array:
    layouts, blocks, subtrees = [], [], []
    for html, path_segment in zip(pages, folders.to_pylist()):
        page = parse_outline(html.as_py())
        layouts.append(_layout_keys(page, path_segment))
        blocks.append(page.blocks)
        subtrees.append(page.subtrees)
    fields = {
        "layouts": pa.array(layouts, _INT64_LIST_TYPE),
        "blocks": pa.array(blocks, pa.list_(pa.string())),
        "subtrees": pa.array(subtrees, pa.list_(_INT64_LIST_TYPE)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _extract_main_texts(
    blocks: pa.Array, subtrees: pa.Array, templates: pa.Array
) -> pa.Array:
    def iter_texts() -> Iterator[str]:
        for page_blocks, page_subtrees, template in zip(blocks, subtrees, templates):
            template_digests = set(template.as_py())
            candidates = page_subtrees.as_py() if template_digests else ()
            boilerplate = [
                Subtree(*subtree)
                for subtree in candidates
                if subtree[0] in template_digests
            ]
            yield text_outside(page_blocks.as_py(), boilerplate)

    return pa.array(iter_texts(), pa.string(), size=len(blocks))
