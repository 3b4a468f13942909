"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, WWW 2010).

Prose has a high text-to-tag ratio; menus and teasers have a low one. Each line's ratio is smoothed with its
neighbours', and a threshold classifies lines as dense or sparse. The container with the most dense text and
structurally similar containers form the content, including short lines between paragraphs. Pages are processed
independently, so no shuffle is needed.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.llm import arrays
from starloom.llm.html_lines import HEADING_TAGS, Furniture, Line, Region, parse_lines

ARTICLE_WEIGHT = 4
PROSE_BLOCKS = HEADING_TAGS | {"p", "pre", "blockquote"}


def extract_main_text(pages: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Apply ``extract_article_text`` to each page's ``html`` and return ``page_id``, ``url`` and ``text``.

    Null or empty HTML and boilerplate-only pages give empty text. Long and malformed pages are parsed in full.
    Null ids and URLs pass through, and duplicate rows are preserved. Ties between containers go to the first.
    Other columns are ignored. Empty input gives an empty result.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_bounded_batches(batches, "html"):
            decoded_pages = (
                (html or b"").decode(errors="replace")
                for html in batch["html"].to_pylist()
            )
            texts = pa.array(
                [extract_article_text(html, smoothing) for html in decoded_pages],
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    typed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("binary"),
    )
    return typed_pages.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )


def extract_article_text(html: str, smoothing: float = 1.0) -> str:
    """Return the article's text blocks joined by blank lines. ``smoothing`` is the Gaussian sigma, in lines."""
    lines = _unflag_article_wrappers(
        parse_lines(html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    if all(line.furniture for line in lines):
        return ""
    ratios = np.log1p(
        [_count_non_link_chars(line) / max(line.tags, 1) for line in lines]
    )
    smoothed = smooth(ratios, smoothing)
    dense_flags = (smoothed > threshold(smoothed)).tolist()
    candidates = [
        (line, is_dense)
        for line, is_dense in zip(lines, dense_flags)
        if not line.furniture
    ]
    return "\n\n".join(line.text for line in _select_content_lines(candidates))


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a Gaussian filter, padding both ends with the edge values."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values.take(np.arange(-radius, len(values) + radius), mode="clip")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def threshold(values: np.ndarray) -> float:
    """Return the cutoff between two clusters of non-negative values, with the lower centroid fixed at 0.

    Fixing it prevents a prose-only page from being split into denser and sparser prose. The upper centroid is
    initialized to the maximum value.
    """
    cutoff = values.max() / 2
    while (
        len(upper_cluster := values[values > cutoff])
        and (midpoint := upper_cluster.sum() / len(upper_cluster) / 2) < cutoff
    ):
        cutoff = midpoint
    return cutoff


def _unflag_article_wrappers(lines: list[Line]) -> list[Line]:
    """Clear the boilerplate flag on a wrapper that contains the headline and more prose than lies outside it."""
    headline_boilerplate = [line.furniture for line in lines if line.block == "h1"]
    if not all(headline_boilerplate):
        return lines
    prose_chars: Counter[Furniture | None] = Counter()
    for line in lines:
        if line.block == "p" or not line.furniture:
            prose_chars[line.furniture] += max(len(line.text) - line.link_chars, 0)
    wrapper = max(
        [
            None,
            *(element for element in headline_boilerplate if element.may_hold_article),
        ],
        key=lambda candidate: prose_chars[candidate],
    )
    wrappers = set()
    while wrapper:
        wrappers.add(wrapper)
        wrapper = wrapper.parent
    return [
        line._replace(furniture=None) if line.furniture in wrappers else line
        for line in lines
    ]


def _count_non_link_chars(line: Line) -> int:
    return 0 if line.furniture else max(len(line.text) - line.link_chars, 0)


def _select_content_lines(lines: list[tuple[Line, bool]]) -> list[Line]:
    """Return the lines in the content regions, prepending the headline if it comes before them."""
    dense_chars: Counter[Region] = Counter()
    for line, is_dense in lines:
        dense_chars[line.article or line.region] += (
            _count_non_link_chars(line) * is_dense
        )
    membership_cache = dict.fromkeys(
        _select_content_regions([line for line, _ in lines], dense_chars), True
    )
    prose_regions = {line.region for line, is_dense in lines if is_dense}

    content, headline = [], []
    for line, is_dense in lines:
        if not _is_inside_region(line.region, membership_cache):
            if line.block == "h1" and not content and not line.link_chars:
                headline = [line]
        elif 2 * line.link_chars > len(line.text):
            if line.block == "h1" or is_dense and line.block in PROSE_BLOCKS:
                content.append(line)
        elif (
            is_dense
            or line.block in PROSE_BLOCKS
            or _belongs_to_prose(line, prose_regions)
        ):
            content.append(line)
    # Drop trailing headings that are alone in their region: they introduced removed content, such as comments or links.
    line_counts = Counter(line.region for line in content)
    while (
        len(content) > 1
        and content[-1].block in HEADING_TAGS - {"h1"}
        and line_counts[content[-1].region] == 1
    ):
        content.pop()
    return (
        content if any(line.block == "h1" for line in content) else headline + content
    )


def _belongs_to_prose(line: Line, prose_regions: set[Region]) -> bool:
    """Return whether a sparse line, such as a list item or table cell, is article text rather than a nested widget."""
    region = line.region.parent if line.region.tag == "td" else line.region
    return (
        region is line.article
        or region in prose_regions
        and (region.tag != "body" or line.block != "body")
    )


def _select_content_regions(
    lines: list[Line], dense_chars: Counter[Region]
) -> list[Region]:
    """Return the region with the most dense text, plus others of the same ``kind`` unless it alone has the headline.

    Dense text in articles is weighted higher. If any articles have a headline, only those get the extra weight,
    and they also win ties.
    """
    headlines = [line for line in lines if line.block == "h1"]
    headline_regions = {line.article for line in headlines}
    boosted_regions = headline_regions - {None} or {
        region for region in dense_chars if region.tag == "article"
    }
    best = max(
        dense_chars,
        key=lambda r: (
            dense_chars[r] * (ARTICLE_WEIGHT if r in boosted_regions else 1),
            r in headline_regions,
        ),
    )
    if not dense_chars[best] and best not in headline_regions:
        return []
    while (
        best.tag != "article"
        and best.parent
        and best.parent.tag != "body"
        and dense_chars[best.parent]
    ):
        best = best.parent
    if best.tag != "section":
        headline_regions |= {line.region for line in headlines}
    similar_regions = (
        region
        for region in dense_chars
        if region.kind == best.kind
        and (region in headline_regions) == (best in headline_regions)
    )
    return [
        region for region in similar_regions if region is best or dense_chars[region]
    ]


def _is_inside_region(
    region: Region | None, membership_cache: dict[Region, bool]
) -> bool:
    """Return the cached membership of ``region`` or its nearest cached ancestor, and cache it along the path."""
    path = []
    while region is not None and region not in membership_cache:
        path.append(region)
        region = region.parent
    is_inside = membership_cache.get(region, False)
    membership_cache.update(dict.fromkeys(path, is_inside))
    return is_inside
