"""Main content extraction from web pages using tag-path ratios (based on Wu et al., 2013).

Blocks with the same root-to-leaf tag path have the same role in a page. Body text paths have high text and
punctuation density, while menu and label paths do not. Pages are processed independently, with no shuffle.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import dropwhile
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.html_blocks import HEADINGS, TextBlock, extract_text_blocks

THRESHOLD = 0.35

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")
# Decay factor applied to a path's ratios per level of distance from the article's container.
_DECAY = 0.4
# Weight boost when selecting the main path, applied if a path is inside <article> or <main>, or contains the first
# prose after the page title. A block counts as prose if it has at least _PROSE_LENGTH non-link characters.
_ARTICLE_ODDS = 8.0
_PROSE_LENGTH = 80

TagPath = tuple[str, ...]


@dataclass(slots=True)
class _PathStats:
    """Aggregate statistics for the blocks of one tag path. ``length`` and ``punctuation`` discount link text."""

    blocks: int = 0
    characters: int = 0
    length: float = 0.0
    punctuation: float = 0.0
    parents: set = field(default_factory=set)

    def add(self, block: TextBlock) -> None:
        self.blocks += 1
        self.parents.add(block.ancestors[-2:-1])
        self.characters += len(block.text)
        self.length += len(block.text) * (1 - block.linked_share)
        self.punctuation += len(_PUNCTUATION.findall(block.text)) * (
            1 - block.linked_share
        )

    @property
    def text_ratio(self) -> float:
        return self.length / self.blocks

    @property
    def punctuation_ratio(self) -> float:
        """Punctuation marks per block, plus one so that unpunctuated text does not score zero."""
        return 1 + self.punctuation / self.blocks


def _remove_boilerplate(blocks: list[TextBlock]) -> list[TextBlock]:
    """Drop blocks in elements marked as navigation, ads, comments, etc., unless the element wraps the article."""
    wrappers = set()
    for block in blocks:
        tags = [element.tag for element in block.ancestors]
        if "main" in tags:
            wrappers.update(block.ancestors[: tags.index("main") + 1])
        if (
            "h1" in tags
            and "article" in tags
            and not {"aside", "footer", "nav"} & set(tags)
        ):
            wrappers.update(block.ancestors[: tags.index("article") + 1])
            break

    def is_content(block: TextBlock) -> bool:
        in_article = False
        for element in block.ancestors:
            is_article_heading = in_article and block.ancestors[-1].tag in HEADINGS
            if (
                element.hidden
                or (element.furniture or element.header and not is_article_heading)
                and element not in wrappers
            ):
                return False
            in_article = in_article or element.tag in ("article", "main")
        return True

    return [block for block in blocks if is_content(block)]


def _get_path_tags(path: TagPath) -> list[str]:
    return [step.partition(".")[0] for step in path]


def _find_container(path: TagPath) -> TagPath:
    """Return the path of the enclosing ``article``, falling back to the nearest grouping element."""
    tags = _get_path_tags(path)
    if "article" in tags:
        return path[: tags.index("article") + 1]
    if tags[-1:] in (["main"], ["td"]):
        return path
    depth = len(path) - 1
    while depth > 0 and tags[depth - 1] in ("ul", "ol", "li", "dl", "dd", "blockquote"):
        depth -= 1
    return path[: max(depth, 0)]


def _find_main_path(
    path_stats: dict[TagPath, _PathStats], first_prose_path: TagPath | None
) -> TagPath:
    """Return the path with the most and densest prose, penalising text spread across many parent elements."""

    def score_prose(path: TagPath) -> float:
        stats = path_stats[path]
        in_article = not {"article", "main"}.isdisjoint(_get_path_tags(path))
        concentration = stats.blocks / math.sqrt(len(stats.parents))
        return (
            concentration
            * stats.text_ratio
            * stats.punctuation_ratio
            * _ARTICLE_ODDS ** (in_article + (path == first_prose_path))
        )

    return max(path_stats, key=score_prose)


def _tree_distance(path: TagPath, main_path: TagPath) -> int:
    """Return how many levels a path lies outside the main path's container, or in nested ``div`` elements within it."""
    container = _find_container(main_path)
    common_depth = len(commonprefix([main_path, path]))
    tags = _get_path_tags(path)
    if tags[-1:] == ["h1"]:
        # A title is usually one level above its body text.
        return max(len(container) - common_depth - 1, 0)
    return max(len(container) - common_depth, tags[common_depth:].count("div") - 1, 0)


def score_paths(
    path_stats: dict[TagPath, _PathStats], main_path: TagPath
) -> dict[TagPath, float]:
    """Score each path from 0 to 1 relative to the main path.

    The text and punctuation ratios are smoothed by averaging them with the main path's and decaying them by tree
    distance. This boosts short headings and list items inside the article and penalises text-heavy elements
    outside it. The score is the geometric mean of the two smoothed ratios.
    """
    main_stats = path_stats[main_path]

    def score(path: TagPath) -> float:
        stats = path_stats[path]
        distance = _tree_distance(path, main_path)
        is_title = _get_path_tags(path)[-1:] == ["h1"] and bool(
            _find_container(main_path)
        )
        non_link_ratio = 1 if is_title else stats.length / stats.characters
        relative_length = (
            min(stats.length / len(stats.parents) / main_stats.length, 1)
            if distance
            else 1
        )
        weight = _DECAY**distance * math.sqrt(non_link_ratio * relative_length)
        text_score = weight * (1 + min(stats.text_ratio / main_stats.text_ratio, 1)) / 2
        punctuation_score = (
            weight
            * (1 + min(stats.punctuation_ratio / main_stats.punctuation_ratio, 1))
            / 2
        )
        return math.sqrt(text_score * punctuation_score)

    return {path: score(path) if main_stats.length else 0.0 for path in path_stats}


def _first_prose_after_title(
    paths: list[TagPath], blocks: list[TextBlock]
) -> TagPath | None:
    from_title = dropwhile(
        lambda pair: _get_path_tags(pair[0])[-1:] != ["h1"], zip(paths, blocks)
    )
    non_headings = (
        pair for pair in from_title if HEADINGS.isdisjoint(_get_path_tags(pair[0])[-1:])
    )
    return next(
        (
            path
            for path, block in non_headings
            if len(block.text) * (1 - block.linked_share) >= _PROSE_LENGTH
        ),
        None,
    )


def main_text(html: str | None, threshold: float = THRESHOLD) -> str:
    """Return the text of the blocks whose tag path scores at least ``threshold``, joined by newlines."""
    blocks = _remove_boilerplate(extract_text_blocks(html or ""))
    if not blocks:
        return ""
    paths = [tuple(element.step for element in block.ancestors) for block in blocks]
    path_stats = defaultdict(_PathStats)
    for path, block in zip(paths, blocks):
        path_stats[path].add(block)
    scores = score_paths(
        path_stats, _find_main_path(path_stats, _first_prose_after_title(paths, blocks))
    )
    return "\n".join(
        block.text for path, block in zip(paths, blocks) if scores[path] >= threshold
    )


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Extract the article from each page's full ``html`` into ``text``, one block per line in document order.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed.
    Character references are decoded, and whitespace within a block is collapsed to single spaces.

    Pages that are null, empty or have no article yield an empty string. Rows are processed independently. An
    existing ``text`` column is overwritten; other columns are preserved. Empty input returns no rows.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), threshold) for html in html_batch], pa.string()
        )

    return pages.withColumn(
        "text", F.arrow_udf(extract, "string")(F.col("html").cast("string"))
    )
