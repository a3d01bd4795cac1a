"""Main text extraction for web pages using the line-block distribution function (Chen 2010).

With markup removed, a page is a sequence of text lines with blank lines at layout boundaries. A
line block is a sliding window of lines, and the distribution is the amount of text in each block.
This text density rises sharply where the main text starts and drops to zero where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise, repeat

import pyarrow as pa
from pyspark.sql import Column

from versekin.llm.batches import map_texts
from versekin.llm.markup import Line, extract_text_lines
from versekin.llm.rows import sanitize_text

BLOCK_LINES = 2
DENSITY_THRESHOLD_CHARS = 80

# A region counts as main text if it has at least this fraction of the largest region's text.
_MIN_TEXT_FRACTION = 0.3


def extract_main_text(
    html: Column | str,
    block_lines: int = BLOCK_LINES,
    density_threshold: int = DENSITY_THRESHOLD_CHARS,
) -> Column:
    """Extract each page's main text blocks in document order, separated by blank lines.

    Null, empty and boilerplate-only pages return an empty string. Runtime is linear in the page
    length, even for malformed markup. Each row is processed independently.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(page, block_lines, density_threshold)
            for page in pages.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return map_texts(extract_batch, pa.string(), sanitize_text(html))


def extract_page_text(
    page: str,
    block_lines: int = BLOCK_LINES,
    density_threshold: int = DENSITY_THRESHOLD_CHARS,
) -> str:
    """Extract the main text of one page. Regions that tie for the most text are all kept."""
    texts, lengths = _build_line_layout(extract_text_lines(page), block_lines)
    prefix_sums = list(accumulate(lengths, initial=0))
    block_lengths = [
        end - start for start, end in zip(prefix_sums, prefix_sums[block_lines:])
    ]
    regions = list(
        _find_dense_regions(block_lengths, min(density_threshold, max(block_lengths)))
    )
    max_region_chars = max(
        (prefix_sums[end] - prefix_sums[start] for start, end in regions), default=0
    )
    return "\n\n".join(
        text
        for start, end in regions
        if prefix_sums[end] - prefix_sums[start]
        >= _MIN_TEXT_FRACTION * max_region_chars
        for text in texts[start:end]
        if text
    )


def _build_line_layout(
    lines: list[Line], block_lines: int
) -> tuple[list[str], list[int]]:
    """Return line texts and lengths, padded with blank lines at layout boundaries and both ends.

    If the page marks its content with a main element or a single article, all other lines are
    dropped. Layout gaps inside that content are then ignored, unless it contains multiple articles.
    """
    content_lines = [line for line in lines if line.in_main] or lines
    article_ids = {line.article for line in content_lines if line.length > 1} - {0}
    if len(article_ids) == 1:
        content_lines = [line for line in content_lines if line.article in article_ids]
    is_single_region = content_lines is not lines and len(article_ids) <= 1

    texts = [""] * block_lines
    lengths = [0] * block_lines
    for line, gap in zip(
        content_lines,
        repeat(0) if is_single_region else _count_layout_gaps(content_lines),
    ):
        texts += [""] * min(gap, block_lines) + [line.text] * (line.length > 0)
        lengths += [0] * min(gap, block_lines) + [line.length] * (line.length > 0)
    return texts + [""] * block_lines, lengths + [0] * block_lines


def _count_layout_gaps(lines: list[Line]) -> Iterator[int]:
    """Yield the number of blank lines before each line: one per layout container closed or opened.

    There is no gap after a heading, which belongs to the text that follows. There is also none
    between single-line containers of the same type, since those act as paragraphs.
    """
    is_standalone = [a.entered and b.left for a, b in pairwise(lines)] + [True]
    yield 0
    for (prev_line, line), both_standalone in zip(
        pairwise(lines), map(all, pairwise(is_standalone))
    ):
        is_continuation = prev_line.in_heading or (
            both_standalone and prev_line.box == line.box
        )
        yield 0 if is_continuation else line.left + line.entered


def _find_dense_regions(
    block_lengths: list[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield the [start, end) range of each run of non-empty blocks that reaches the threshold."""
    start, reached_threshold = 0, False
    for index, n_chars in enumerate(block_lengths):
        if not n_chars:
            if reached_threshold:
                yield start, index
            start, reached_threshold = index + 1, False
        elif n_chars >= threshold:
            reached_threshold = True
