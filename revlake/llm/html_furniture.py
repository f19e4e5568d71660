"""HTML boilerplate detection: menus, notices, ads, reader comments and other lines that surround an article.

Most boilerplate is identified by tag or class. The rest is detected by its structure or by being outside the main
content element.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np

from revlake.llm.html_lines import HEADING_TAGS, Element, Line

# Headings that commonly introduce comments, ads or related links.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ )?((reader |user )?comments?|replies|leave a (comment|reply)|related (articles|posts|stories)"
    r"|advertisement|sponsored( links)?)( \(\d+\))?:?",
    re.IGNORECASE,
)

# The author or date line above a reader comment: short, with no sentence-ending punctuation.
_COMMENT_BYLINE = re.compile(r".{0,59}[^.!?]")


def detect_boilerplate(lines: Sequence[Line]) -> np.ndarray:
    """Return a boolean mask of the lines that are boilerplate."""
    is_boilerplate = _named(lines)
    depth_deltas = np.zeros(len(lines) + 1, int)
    for container in [
        *_find_link_containers(lines),
        *_find_comment_containers(lines, is_boilerplate),
    ]:
        depth_deltas[container.first] += 1
        depth_deltas[container.end] -= 1
    is_boilerplate |= np.cumsum(depth_deltas[:-1]) > 0
    if _has_main_content_element(
        [line for line, is_flagged in zip(lines, is_boilerplate) if not is_flagged]
    ):
        is_boilerplate |= [line.article is None for line in lines]
    return is_boilerplate


def _make_element_sum(values: Iterable[int]) -> Callable[[Element], int]:
    """Return a function that sums the per-line `values` over an element's lines in constant time."""
    prefix_sums = [0, *accumulate(values)]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def _named(lines: Sequence[Line]) -> np.ndarray:
    """Return a mask of the lines inside elements marked as boilerplate by tag, class, id or role.

    Article headlines and wrappers around the main content or whole page are exempt, regardless of class, id or role.
    """
    count_chars = _make_element_sum(len(line.text) - line.link_chars for line in lines)
    count_headlines = _make_element_sum(line.is_headline for line in lines)
    page_chars = sum(len(line.text) - line.link_chars for line in lines)
    has_multiple_regions = len({line.aside for line in lines}) > 1

    def is_wrapper(element: Element) -> bool:
        num_signals = (
            (2 * count_chars(element) > page_chars)
            + (element.article is element)
            + (count_headlines(element) > 0)
        )
        spans_page = has_multiple_regions and element.end - element.first == len(lines)
        return (num_signals > 1 or spans_page) and element.tag not in (
            "aside",
            "footer",
            "header",
            "nav",
        )

    def is_boilerplate(line: Line) -> bool:
        ancestor = line.aside
        if (
            ancestor
            and line.is_headline
            and (ancestor.article or ancestor.heads_article)
        ):
            ancestor = ancestor.outer_aside
        while ancestor and is_wrapper(ancestor):
            ancestor = ancestor.outer_aside
        return ancestor is not None

    return np.array([is_boilerplate(line) for line in lines], bool)


def _iter_candidate_containers(lines: Sequence[Line]) -> Iterator[tuple[Element, Line]]:
    """Yield (container, first line) pairs, skipping table cells, main content elements and any with a headline."""
    count_headlines = _make_element_sum(line.is_headline for line in lines)
    for idx, line in enumerate(lines):
        container = line.container
        while container.container and container.first == idx:
            if (
                container.tag != "td"
                and container.article is not container
                and not count_headlines(container)
            ):
                yield container, line
            container = container.container


def _find_link_containers(lines: Sequence[Line]) -> Iterator[Element]:
    """Yield containers that have only links and headings, or that start with a boilerplate heading."""
    count_links = _make_element_sum(map(_is_link, lines))
    count_prose = _make_element_sum(map(_is_prose, lines))
    for container, line in _iter_candidate_containers(lines):
        if (count_links(container) and not count_prose(container)) or (
            line.block in HEADING_TAGS and _BOILERPLATE_HEADING.fullmatch(line.text)
        ):
            yield container


def _find_comment_containers(
    lines: Sequence[Line], is_boilerplate: np.ndarray
) -> Iterator[Element]:
    """Yield comment containers: siblings with the same tag and class that follow prose and each start with a byline."""
    sibling_groups = defaultdict(list)
    for container, _ in _iter_candidate_containers(lines):
        sibling_groups[container.container, container.tag, container.kind].append(
            container
        )
    content_indices = np.flatnonzero(~is_boilerplate)
    headline_idx = next((idx for idx in content_indices if lines[idx].is_headline), 0)
    body_start = next(
        (
            idx
            for idx in content_indices
            if idx >= headline_idx and _is_prose(lines[idx])
        ),
        len(lines),
    )

    def has_byline(container: Element) -> bool:
        line = lines[container.first]
        return (
            container.end - container.first > 1
            and line.block in ("div", "section")
            and bool(_COMMENT_BYLINE.fullmatch(line.text))
        )

    for siblings in sibling_groups.values():
        if (
            len(siblings) > 1
            and siblings[0].first > body_start
            and all(map(has_byline, siblings))
        ):
            yield from siblings


def _has_main_content_element(lines: Sequence[Line]) -> bool:
    """Check whether an `article` or `main` contains the headline or, with no headline, exactly one contains prose."""
    headlines = [line for line in lines if line.is_headline]
    if headlines:
        return any(line.article for line in headlines)
    return (
        len({line.article for line in lines if line.article and _is_prose(line)}) == 1
    )


def _is_link(line: Line) -> bool:
    return line.block not in HEADING_TAGS and 10 * line.link_chars >= 9 * len(line.text)


def _is_prose(line: Line) -> bool:
    return line.block not in HEADING_TAGS and not _is_link(line)
