"""Extract the main text of web pages using the text and punctuation ratios of their tag paths.

An article's paragraphs share a tag path with a lot of text and punctuation, while menus and notices
have little. Each path's ratios are combined into a score, smoothed over the path tree so that short
headings and list items stay with the surrounding prose, and compared with the page's best score.
Boilerplate signals in a path's name or structure (see `page_frame`) lower its score but don't
exclude it.

Wu, Li, Hu and Wu, "Web news extraction via path ratios" (2013).
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column

from tallyhouse.llm.frames import make_arrow_udf, text_column
from tallyhouse.llm.page_frame import (
    ADVERT_NAMES,
    count_boilerplate_signals,
    is_article,
    drop_boilerplate_paths,
)
from tallyhouse.llm.tag_paths import (
    HEADING_TAGS,
    LAYOUT_TAGS,
    TagPath,
    sum_over_ancestors,
    parse_page,
)

# Minimum score for selecting a path, as a fraction of the best score.
_THRESHOLD = 0.5
# Score multipliers for paths outside the declared article, and per level away from the headline.
_OUTSIDE_ARTICLE, _PER_LEVEL = 0.02, 0.35
# Fraction of the enclosing box's score that a nested box inherits, for prose and for bare text.
_NESTED_PROSE, _NESTED_TEXT = 0.6, 0.3
# Ratio multipliers when selecting the core path: per boilerplate signal, and for a missing title.
_CORE_PER_DOUBT, _CORE_UNTITLED = 0.12, 0.25
# Score multiplier for suspected boilerplate, ignoring signals on the core path and its ancestors.
_BOILERPLATE_PENALTY = 0.02


def main_text(column: str = "html") -> Column:
    """Extract the article text of each full page, removing boilerplate, markup and reader comments.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in document order. Nulls and pages without an article produce an empty string. Rows are
    processed independently, so duplicates, other columns and empty input need no special handling.
    Each page is held in memory in full, using a few times its size.
    """
    return make_arrow_udf(extract_main_text, "string")(text_column(column))


def extract_main_text(html: str) -> str:
    """Extract the article text of a single page. See `main_text`."""
    paths, blocks = parse_page(html.removeprefix("\ufeff"), ADVERT_NAMES)
    paths = drop_boilerplate_paths(paths)
    in_article = sum_over_ancestors(paths, is_article)
    ratios = {
        path: _fused_ratio(path)
        for path in paths
        if 2 * path.n_link_chars < path.n_chars
    }
    signal_counts = count_boilerplate_signals(paths, blocks)
    core_ancestry = _find_core_ancestry(paths, ratios, in_article, signal_counts)
    in_boilerplate = sum_over_ancestors(
        paths, lambda path: signal_counts[path] * (path not in core_ancestry)
    )
    weights = {
        path: _BOILERPLATE_PENALTY if in_boilerplate[path] else 1 for path in paths
    }
    headlines = [
        path
        for path in paths
        if path.tag == "h1" and path.n_blocks and not in_boilerplate[path]
    ]
    headline = max(headlines, key=lambda path: in_article[path] > 0, default=None)
    distances = _compute_headline_distances(headline, paths)

    in_main_article = _flag_article_paths(paths, headline)
    has_article = any(
        in_main_article[path] and not in_boilerplate[path] for path in ratios
    )
    for path in ratios:
        ratios[path] *= weights[path] * _PER_LEVEL ** min(distances[path], 3)
        ratios[path] *= (
            _OUTSIDE_ARTICLE if has_article and not in_main_article[path] else 1
        )
    scores = _smooth_ratios(ratios, _assign_layout_boxes(paths, headline))
    min_score = _THRESHOLD * max(scores.values(), default=0)
    selected = {
        path for path, score in scores.items() if weights[path] * score >= min_score > 0
    }
    if headline and any(distances[path] <= 1 for path in selected):
        selected.add(headline)
    # The title and lead paragraph may be siblings of the box that contains the article body.
    siblings = (
        path
        for path in scores
        if core_ancestry.get(path.parent) == 2 and not in_boilerplate[path]
    )
    intro_paths = [path for path in siblings if path.tag in ("h1", "h2", "h3", "p")]
    if selected and any(path.tag != "p" and path.parent.parent for path in intro_paths):
        selected.update(intro_paths)
    return " ".join([block.text for block in blocks if block.path in selected])


def _flag_article_paths(
    paths: list[TagPath], headline: TagPath | None
) -> dict[TagPath, int]:
    """Flag paths inside the headline's nearest `article` or `main`, or in any if it has none."""
    article = headline
    while article and not is_article(article):
        article = article.parent
    return sum_over_ancestors(
        paths, (lambda path: path is article) if article else is_article
    )


def _find_core_ancestry(
    paths: list[TagPath],
    ratios: dict[TagPath, float],
    in_article: dict[TagPath, int],
    signal_counts: Counter[TagPath],
) -> dict[TagPath, int]:
    """Map the core path and its ancestors to their height above the core.

    The *core* is the path with the best ratio after boilerplate penalties. Signals on it and its
    ancestors are treated as false positives. Ratios are normalized to one average box so that
    reader comments can't outweigh a post by volume. A single block with boilerplate signals
    qualifies only if it has a title or an enclosing `article`.
    """
    total_signals = sum_over_ancestors(paths, signal_counts.__getitem__)
    titled_paths = {
        path.parent for path in paths if path.tag in HEADING_TAGS and path.n_blocks
    }

    def score_path(path: TagPath) -> float:
        box = path.parent or path
        ratio = (
            ratios[path]
            / max(box.n_elements, 1) ** 0.5
            * _CORE_PER_DOUBT ** total_signals[path]
        )
        has_title = any(
            p in titled_paths and total_signals[p] == total_signals[path]
            for p in (box, box.parent)
        )
        if has_title or in_article[path]:
            return ratio
        return (
            0 if total_signals[path] and path.n_blocks < 2 else ratio * _CORE_UNTITLED
        )

    ancestry, path = {}, max(filter(score_path, ratios), key=score_path, default=None)
    while path:
        ancestry[path], path = len(ancestry), path.parent
    return ancestry


def _fused_ratio(path: TagPath) -> float:
    """Return the geometric mean of text length and punctuation count, both total and per block."""
    length = path.n_chars - path.n_link_chars
    n_punctuation = path.n_punctuation
    return (
        length
        * (length / path.n_blocks)
        * (1 + n_punctuation)
        * (1 + n_punctuation / path.n_blocks)
    ) ** 0.25


def _assign_layout_boxes(
    paths: list[TagPath], headline: TagPath | None
) -> dict[TagPath, TagPath]:
    """Map each path to the layout box that contains it.

    An entire `article` element is one box. An unnamed element doesn't start a new box if it only
    holds text, like a paragraph, or if it is a sibling of the headline.
    """
    root, *descendants = paths
    parents = {path.parent for path in descendants}
    boxes = {root: root}
    for path in descendants:
        parent_box = boxes[path.parent]
        is_layout = path.tag in LAYOUT_TAGS or (path.tag == "td" and path in parents)
        is_wrapper = path not in parents or (headline and headline.parent is parent_box)
        is_merged = parent_box.tag == "article" or (
            is_wrapper and not path.names and parent_box is not root
        )
        boxes[path] = (
            path
            if path.tag == "article" or (is_layout and not is_merged)
            else parent_box
        )
    return boxes


def _smooth_ratios(
    ratios: dict[TagPath, float], boxes: dict[TagPath, TagPath]
) -> dict[TagPath, float]:
    """Score each path as the total ratio of its box plus a fraction of the enclosing box's total.

    A path that is mostly links has no ratio and is scored only if it is a paragraph or heading.
    """
    box_totals: Counter[TagPath] = Counter()
    for path, ratio in ratios.items():
        box_totals[boxes[path]] += ratio
    scores = {}
    for path, box in boxes.items():
        if path in ratios or (
            path.n_blocks and path.tag in ("p", "h2", "h3", "h4", "h5", "h6")
        ):
            parent_box = boxes.get(box.parent)
            weight = _NESTED_TEXT if path is box else _NESTED_PROSE
            scores[path] = box_totals[box] + (
                weight * box_totals[parent_box]
                if parent_box and parent_box.parent
                else 0
            )
    return scores


def _compute_headline_distances(
    headline: TagPath | None, paths: list[TagPath]
) -> dict[TagPath, int]:
    """Count the levels from the headline's parent to its lowest common ancestor with each path."""
    distances = {}
    ancestor = headline.parent if headline else paths[0]
    while ancestor:
        distances[ancestor], ancestor = len(distances), ancestor.parent
    for path in paths[1:]:
        distances.setdefault(path, distances[path.parent])
    return distances
