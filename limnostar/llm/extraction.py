"""Main text extraction from web pages, using a conditional random field over leaf blocks."""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    is_valid_utf8,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from limnostar.llm.crf import ChainCrf, Example, fit_crf
from limnostar.llm.html_blocks import (
    BOILERPLATE,
    CONTENT,
    LANDMARK_TAGS,
    UNMARKED,
    Block,
    leaf_blocks,
)
from limnostar.operators.sampling import bounded_sample
from limnostar.sources.scratch import materialize

MAX_TRAINING_PAGES = 300
MAX_TRAINING_PAGE_BYTES = 256 << 10

# The prior keeps every block unless its markup, links or a copyright sign indicate boilerplate.
_PRIOR_WEIGHTS = {
    "bias": 1.0,
    f"zone={CONTENT}": 3.0,
    f"zone={BOILERPLATE}": -3.0,
    "zone=beside_content": -3.0,
    "mostly_links": -2.0,
    "copyright": -2.0,
}
_LENGTH_BIN_EDGES = (8, 24, 72)
_CONTENT_LANDMARK = r"(?i)<(?:article|main)[\s>]"


@dataclass(frozen=True)
class MainTextExtractor:
    """Separates a page's main content from boilerplate using a trained CRF."""

    crf: ChainCrf

    def main_text(self, html: str | None) -> str:
        """Extract the main text of a complete page, one line per block."""
        blocks = leaf_blocks(html)
        content_blocks = compress(
            blocks, self.crf.decode(extract_block_features(blocks))
        )
        return "\n".join(block.text for block in content_blocks)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add or replace the ``text`` column with the main text extracted from ``html``.

        The text is empty for null, empty and boilerplate-only pages. Rows are processed
        independently, so duplicates are preserved and get the same result.
        """

        @arrow_udf("string")
        def main_text(htmls: pa.Array) -> pa.Array:
            return pa.array(
                (self.main_text(html.as_py()) for html in htmls), pa.string()
            )

        return pages.withColumn("text", main_text(make_valid_utf8("html")))


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> MainTextExtractor:
    """Train an extractor on pages with ``html`` and ground-truth ``main_text``, one line per block.

    The CRF is fitted on the driver, using a hash-based sample of up to ``max_pages`` pages no
    larger than ``MAX_TRAINING_PAGE_BYTES``. Rows with nulls are ignored. With no training pages,
    the extractor falls back to its prior weights, which rely on the markup.
    """
    pages = labelled_pages.select("html", "main_text").filter(
        _is_valid_training_text("html") & _is_valid_training_text("main_text")
    )
    examples = []
    for page in bounded_sample(pages, xxhash64("html"), max_pages).collect():
        blocks, content_lines = leaf_blocks(page.html), set(page.main_text.split("\n"))
        labels = [int(block.text in content_lines) for block in blocks]
        examples += _augment_page(blocks, labels, random.Random(page.draw))
    return MainTextExtractor(fit_crf(examples, _PRIOR_WEIGHTS))


def label_by_landmarks(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Build a weakly labelled training set from a sample of pages with content landmarks."""

    @arrow_udf("string")
    def extract_landmark_text(htmls: pa.Array) -> pa.Array:
        page_blocks = map(leaf_blocks, htmls.to_pylist())
        content_lines = (
            [b.text for b in blocks if b.zone == CONTENT] for blocks in page_blocks
        )
        return pa.array(map("\n".join, content_lines), pa.string())

    eligible_pages = pages.select("html").filter(
        _is_valid_training_text("html") & col("html").rlike(_CONTENT_LANDMARK)
    )
    sample = bounded_sample(eligible_pages, xxhash64("html"), max_pages)
    return materialize(
        sample.select("html", extract_landmark_text("html").alias("main_text"))
    )


def extract_block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Return each block's active feature names, based on its markup, text and position."""
    default_zone = (
        "beside_content" if any(block.zone == CONTENT for block in blocks) else UNMARKED
    )
    features = []
    for position, block in enumerate(blocks):
        n_words = block.text.count(" ") + 1
        flags = {
            "some_links": block.link_share > 0.25,
            "mostly_links": block.link_share > 0.75,
            "comma": ", " in block.text,
            "copyright": "©" in block.text,
            "last": position == len(blocks) - 1,
        }
        features.append(
            [
                "bias",
                f"zone={default_zone if block.zone == UNMARKED else block.zone}",
                f"tag={block.tag}",
                *(f"in={tag}" for tag in sorted(block.ancestors - {"html", "body"})),
                *(
                    f"words>{threshold}"
                    for threshold in _LENGTH_BIN_EDGES
                    if n_words > threshold
                ),
                *compress(flags, flags.values()),
            ]
        )
    return features


def _is_valid_training_text(column: str) -> Column:
    return (octet_length(column) <= MAX_TRAINING_PAGE_BYTES) & is_valid_utf8(column)


def _augment_page(
    blocks: list[Block], labels: list[int], rng: random.Random
) -> Iterator[Example]:
    """Yield a labelled page and augmented variants that simulate other sites' markup.

    Stripping landmarks or replacing every tag with ``div`` forces the CRF to use text features too.
    Shuffling text across zones and labels teaches it that a comment can resemble an article, and
    that an article can contain a list of links.
    """
    for masked_zones in ((), (CONTENT,), (BOILERPLATE,), (CONTENT, BOILERPLATE)):
        stripped = [
            _strip_landmarks(block) if block.zone in masked_zones else block
            for block in blocks
        ]
        yield extract_block_features(stripped), labels
    div_blocks = [
        block._replace(tag="div", ancestors=frozenset({"div"})) for block in stripped
    ]
    yield extract_block_features(div_blocks), labels

    replacements = map(_strip_landmarks, rng.sample(blocks, len(blocks)))
    shuffled = [
        block if block.zone == UNMARKED else replacement._replace(zone=block.zone)
        for block, replacement in zip(blocks, replacements)
    ]
    yield extract_block_features(shuffled), labels
    nested = [
        block._replace(ancestors=block.ancestors | {"article"}) for block in shuffled
    ]
    order = rng.sample(range(len(blocks)), len(blocks))
    yield extract_block_features([nested[i] for i in order]), [labels[i] for i in order]


def _strip_landmarks(block: Block) -> Block:
    ancestors = frozenset(
        "div" if tag in LANDMARK_TAGS else tag for tag in block.ancestors
    )
    tag = "div" if block.tag in LANDMARK_TAGS else block.tag
    return block._replace(tag=tag, ancestors=ancestors, zone=UNMARKED)
