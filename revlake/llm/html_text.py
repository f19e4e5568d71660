"""Main content extraction from web pages using text-to-tag ratios (Weninger et al., "CETR", 2010).

Each line's character-to-tag ratio is smoothed with a Gaussian kernel, and 2-means clustering finds the threshold
between dense and sparse lines. Dense lines locate the content, and the region is then expanded to their enclosing
element to retain headings and short paragraphs. Link text and boilerplate are excluded from the character counts.
Text following the headline is upweighted so that long comment threads are not mistaken for the article.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from revlake.llm.html_furniture import detect_boilerplate
from revlake.llm.html_lines import HEADING_TAGS, Element, Line, parse_lines

_BODY_TEXT_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}

# Weight multiplier for elements containing the first few lines after the headline.
_HEADLINE_FACTOR = 8
_LEADING_LINES = 3


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace the `html` column with `text` (space-joined article blocks) and `n_chars` (its length in code points).

    `sigma` is the smoothing width in lines. Null, empty and boilerplate-only pages produce an empty string. Pages are
    parsed in full regardless of length, nesting depth or malformed markup. Density ties go to the first region. Rows
    are processed independently, so duplicates are retained and empty input produces empty output. Other columns pass
    through unchanged, including nulls, but existing `text` and `n_chars` columns are overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page.as_py() or "", sigma) for page in html), pa.string()
        )

    texts = pages.withColumn("text", extract_text_udf(col("html").cast("string"))).drop(
        "html"
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text from a single HTML page."""
    lines = parse_lines(html)
    is_boilerplate = detect_boilerplate(lines)
    chars = np.array(
        [
            0 if skip else len(line.text) - line.link_chars
            for line, skip in zip(lines, is_boilerplate)
        ]
    )
    if not chars.any():
        return ""
    containers = [_get_line_container(line) for line in lines]
    leading = _find_leading_containers(lines, containers, chars)
    chars *= np.array(
        [_HEADLINE_FACTOR if container in leading else 1 for container in containers]
    )
    ratios = smooth(
        np.log1p(chars / np.array([max(line.tags, 1) for line in lines])), sigma
    )
    threshold = min(cluster_threshold(ratios), ratios[chars > 0].max())
    region = _select_content_region(
        lines, containers, np.where(ratios >= threshold, chars, 0)
    )
    return " ".join(
        lines[i].text
        for i in region
        if not is_boilerplate[i] and not _is_menu(lines[i])
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve `values` with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the optimal 2-means split. A 0 is appended to anchor the lower cluster."""
    sorted_values = np.sort(np.append(values, 0.0))
    lower_sizes = np.arange(1, len(sorted_values))
    sums = np.cumsum(sorted_values)
    split_scores = (
        sums[:-1] ** 2 / lower_sizes + (sums[-1] - sums[:-1]) ** 2 / lower_sizes[::-1]
    )
    return sorted_values[np.argmax(split_scores) + 1]


def _is_menu(line: Line) -> bool:
    return line.block not in _BODY_TEXT_TAGS and 3 * line.link_chars > 2 * len(
        line.text
    )


def _find_leading_containers(
    lines: Sequence[Line], containers: Sequence[Element], chars: np.ndarray
) -> set[Element]:
    """Return the containers of the first text lines after each headline, within that headline's own container."""
    indices, leading = np.flatnonzero(chars), set()
    for rank, i in enumerate(indices, 1):
        if lines[i].is_headline:
            leading |= {
                containers[j]
                for j in indices[rank : rank + _LEADING_LINES]
                if j < containers[i].end
            }
    return leading


def _select_content_region(
    lines: Sequence[Line], containers: Sequence[Element], dense_chars: np.ndarray
) -> list[int]:
    """Return the line indices of the element with the most characters in dense lines.

    An article is selected in full, including a directly preceding headline. Nested articles are excluded as comments.
    """
    scores = Counter()
    with_headline = {elem for elem, line in zip(containers, lines) if line.is_headline}
    for i in np.flatnonzero(dense_chars):
        scores[containers[i]] += dense_chars[i]
    ((best, _),) = scores.most_common(1)
    if best.article is best and best.tag != "main":
        previous_line = lines[max(best.first - 1, 0)]
        article_range = range(
            best.first - (best not in with_headline and previous_line.is_headline),
            best.end,
        )
        return [
            i
            for i in article_range
            if containers[i] is best or containers[i].tag != "article"
        ]

    # Content may span several similar sibling containers, with the lead paragraph in another. Containers without a
    # class only count as similar when they share a headline.
    parent = best.container
    shares_headline = (
        best not in with_headline
        and parent in with_headline
        and parent.container is not None
    )
    sections = {best}
    if best.kind or best.tag == "section" or shares_headline:
        sections = {
            elem
            for elem in scores
            if (elem.container, elem.tag, elem.kind) == (parent, best.tag, best.kind)
        }
    if shares_headline:
        headline_idx = next(
            i for i in range(parent.first, parent.end) if lines[i].is_headline
        )
        sections |= {
            elem
            for elem in scores
            if elem.container is parent and headline_idx < elem.first < best.first
        }
    return _select_region_lines(
        lines,
        containers,
        dense_chars,
        sections,
        parent if shares_headline or len(sections) > 1 else best,
    )


def _select_region_lines(
    lines: Sequence[Line],
    containers: Sequence[Element],
    dense_chars: np.ndarray,
    sections: set[Element],
    root: Element,
) -> list[int]:
    """Return the line indices of `root` and `sections`, skipping nested containers unless they hold the body text."""
    dense_indices = [
        i for i in np.flatnonzero(dense_chars) if containers[i] in sections
    ]
    style_counts = Counter()
    if not any(
        lines[i].block == "p" and lines[i].container in sections for i in dense_indices
    ):
        for i in dense_indices:
            elem = lines[i].container
            style_counts[elem.tag, elem.kind, lines[i].block] += dense_chars[i]
    tag, kind, block = max(
        style_counts, key=style_counts.get, default=(None, None, None)
    )

    def is_content_line(i: int) -> bool:
        elem = lines[i].container
        in_region = containers[i] in sections or containers[i] is root
        is_interior_text = (
            dense_indices[0] < i < dense_indices[-1]
            and lines[i].block in _BODY_TEXT_TAGS
        )
        matches_style = elem.tag == tag and (
            elem.kind == kind or lines[i].block == block == "p"
        )
        is_nested_content = in_region and (elem.tag == "td" or matches_style)
        return (
            elem is root
            or elem in sections
            or is_nested_content
            or is_interior_text
            or lines[i].is_headline
        )

    return [i for i in range(root.first, root.end) if is_content_line(i)]


def _get_line_container(line: Line) -> Element:
    """Return the line's enclosing article, falling back to the nearest container that spans multiple lines."""
    if line.article and line.article.tag != "main":
        return line.article
    elem = line.container
    while elem.container and elem.end - elem.first < 2:
        elem = elem.container
    return elem
