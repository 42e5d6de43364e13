"""Detect the boilerplate around a page's article from element tags, names and structure.

A tag like `nav` is conclusive. Names and structure are only soft *signals* that penalize the
ratios: `right-sidebar` could also name a layout that contains a sidebar.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import islice

from tallyhouse.llm.tag_paths import (
    HEADING_TAGS,
    LAYOUT_TAGS,
    TextBlock,
    TagPath,
    sum_over_ancestors,
    sum_over_descendants,
)

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in class, id or role attributes that identify boilerplate and its components.
ADVERT_NAMES = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog foot footer header masthead menu modal nav navigation newsletter "
    "notice popup related replies reply responses share side sidebar social subscribe "
    "widget".split()
)
_CONTAINER_SUFFIXES = frozenset(
    "area bar block box container list posts section wrap wrapper".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    f"(?:{'|'.join(_BOILERPLATE_NAMES)})(?:{'|'.join(_CONTAINER_SUFFIXES)})?"
)

# Minimum length for a block to count as prose; shorter blocks may be bylines.
_MIN_PROSE_CHARS = 60


def is_article(path: TagPath) -> bool:
    return path.tag in ("article", "main")


def drop_boilerplate_paths(paths: list[TagPath]) -> list[TagPath]:
    """Return the visible paths outside boilerplate elements such as `nav`, `footer` or `form`.

    Elements that contain the article are kept, as are article headers with a heading. So are forms
    that wrap the whole page, which some sites use.
    """
    in_article = sum_over_ancestors(paths, is_article)
    n_chars = sum_over_descendants(paths, lambda path: path.n_chars - path.n_link_chars)
    n_headings = sum_over_descendants(paths, lambda path: path.tag in HEADING_TAGS)
    n_h1 = sum_over_descendants(paths, lambda path: path.tag == "h1")
    n_articles = sum_over_descendants(
        paths, lambda p: p.tag == "main" or (p.tag == "h1" and in_article[p] > 0)
    )
    n_boilerplate = sum_over_descendants(
        paths, lambda path: path.tag in _BOILERPLATE_TAGS or _has_boilerplate_name(path)
    )

    def is_boilerplate(path: TagPath) -> bool:
        if path.tag not in _BOILERPLATE_TAGS or n_articles[path]:
            return False
        if path.tag == "form":
            wraps_page = n_boilerplate[path] > 2 and n_chars[path] == n_chars[paths[0]]
            return not (
                wraps_page or (n_h1[path] and 2 * n_chars[path] > n_chars[paths[0]])
            )
        return not (
            path.tag == "header" and path.parent.tag == "article" and n_headings[path]
        )

    in_boilerplate = sum_over_ancestors(paths, is_boilerplate)
    return [path for path in paths if path.is_seen and not in_boilerplate[path]]


def count_boilerplate_signals(
    paths: list[TagPath], blocks: list[TextBlock]
) -> Counter[TagPath]:
    """Count signals per path: one for a boilerplate name, one for resembling a comment thread."""
    name_signals = Counter(filter(_has_boilerplate_name, paths))
    return name_signals + Counter(
        _find_comment_threads(
            paths, blocks, sum_over_ancestors(paths, name_signals.__getitem__)
        )
    )


def _has_boilerplate_name(path: TagPath) -> bool:
    """Check for a boilerplate name. Section id `comments-area` matches; `related-work` doesn't."""
    if any(map(_BOILERPLATE_NAME_PATTERN.fullmatch, path.names)):
        return True
    subject_words = path.subject - _CONTAINER_SUFFIXES
    return (
        path.tag == "section"
        and bool(subject_words)
        and all(map(_BOILERPLATE_NAME_PATTERN.fullmatch, subject_words))
    )


def _find_comment_threads(
    paths: list[TagPath], blocks: list[TextBlock], n_name_signals: dict[TagPath, int]
) -> list[TagPath]:
    """Find groups of similar, untitled sibling containers after the article's opening prose.

    Individually wrapped paragraphs have much the same structure, so the containers must either show
    authorship (a byline or an `article` tag each) or be separate from two lead paragraphs.
    """
    if not (groups := _find_repeated_boxes(paths)):
        return []
    first_block, last_block = _find_block_bounds(paths, blocks)
    lead_paths = _lead(blocks, n_name_signals)
    in_article = sum_over_ancestors(paths, lambda path: path.tag == "article")
    in_lead_parent = sum_over_ancestors(
        paths, lambda path: any(path is lead.parent for lead in lead_paths)
    )
    n_blocks = sum_over_descendants(paths, lambda path: path.n_blocks)
    n_titles = sum_over_descendants(
        paths, lambda path: path.n_blocks * (path.tag in ("h1", "h2", "h3"))
    )
    n_prose = sum_over_descendants(paths, lambda path: path.n_blocks * _is_prose(path))

    threads = []
    for group in groups:
        parent = group[0].parent
        tag = group[0].tag
        n_containers = sum(path.n_elements for path in group)
        total_blocks, title_blocks, prose_blocks = (
            sum(counts[path] for path in group)
            for counts in (n_blocks, n_titles, n_prose)
        )
        n_leads_before = sum(
            last_block[path] < first_block.get(group[0], -1) for path in lead_paths
        )
        fills_parent = n_blocks[parent] - n_titles[parent] == total_blocks
        has_authors = tag == "article" or (
            total_blocks - prose_blocks >= n_containers
            and total_blocks >= 2 * n_containers
        )
        is_separate = fills_parent and (n_titles[parent] or not in_lead_parent[parent])
        is_separate = is_separate and tag == "div" and not in_article[parent]
        if not title_blocks and (
            n_leads_before if has_authors else n_leads_before == 2 and is_separate
        ):
            threads += [parent] if fills_parent else group
    return threads


def _find_repeated_boxes(paths: list[TagPath]) -> list[list[TagPath]]:
    sibling_groups = defaultdict(list)
    for path in paths[1:]:
        if path.tag in LAYOUT_TAGS or path.tag == "li":
            sibling_groups[path.parent, path.tag, path.names].append(path)
    return [
        group
        for group in sibling_groups.values()
        if sum(path.n_elements for path in group) >= 3
    ]


def _find_block_bounds(
    paths: list[TagPath], blocks: list[TextBlock]
) -> tuple[dict[TagPath, int], dict[TagPath, int]]:
    """Return the indices of the first block in each path's subtree and of its last direct block."""
    first_block, last_block = {}, {}
    for index, block in enumerate(blocks):
        first_block.setdefault(block.path, index)
        last_block[block.path] = index
    for path in reversed(paths):
        if path in first_block:
            first_block[path.parent] = min(
                first_block[path], first_block.get(path.parent, len(blocks))
            )
    return first_block, last_block


def _lead(blocks: list[TextBlock], n_name_signals: dict[TagPath, int]) -> list[TagPath]:
    """Return the paths of the first two paragraphs after the first title.

    Paragraphs with more boilerplate name signals than the title are skipped.
    """
    block_paths = (block.path for block in blocks if block.path in n_name_signals)
    title = next((path for path in block_paths if path.tag in ("h1", "h2")), None)
    return list(
        islice(
            (
                p
                for p in block_paths
                if _is_prose(p) and n_name_signals[p] <= n_name_signals[title]
            ),
            2,
        )
    )


def _is_prose(path: TagPath) -> bool:
    return (
        path.tag not in HEADING_TAGS
        and path.n_chars >= _MIN_PROSE_CHARS * path.n_blocks > 0
    )
