"""Main text extraction from web pages using a graphical model over their DOM trees.

Each node is classified as main content, boilerplate or a frame that wraps the content, based on its
own features and the pairwise potentials with its parent. A three-word paragraph is therefore kept
when it is inside an article, while a long comment is dropped when it is inside a comment list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import char_length

from wardmart.llm.dom import ParsedPages, parse_pages
from wardmart.llm.frames import bounded_sample
from wardmart.llm.texts import blocks
from wardmart.llm.tree_model import BOILERPLATE, CONTENT, FRAME, TreeModel

MAX_TRAINING_PAGES = 2000
_PAGES_PER_BATCH = 25


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES, seed: int = 0
) -> TreeModel:
    """Train on at most ``max_pages`` rows of ``page_id``, ``html`` and main ``text`` (one block per line).

    Rows with a null text are treated as unlabelled. A model trained on no labelled pages extracts nothing.
    """
    valid_pages = labelled_pages.where("page_id IS NOT NULL AND text IS NOT NULL")
    sample = (
        bounded_sample(valid_pages, "page_id", max_pages, seed)
        .select("html", "text")
        .collect()
    )
    batches = []
    for start in range(0, len(sample), _PAGES_PER_BATCH):
        html, texts = zip(*sample[start : start + _PAGES_PER_BATCH])
        pages = parse_pages(html)
        batches.append(
            (
                pages.forest,
                _label_node_states(pages, [set(text.split("\n")) for text in texts]),
            )
        )
    return TreeModel.fit(batches)


def extract_main_text(
    pages: DataFrame, model: TreeModel, min_probability: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_chars`` (its length in code points) per row.

    The text consists of the blocks whose marginal probability of being content exceeds
    ``min_probability``, one per line in page order, with character references decoded and whitespace
    collapsed. Null or empty ``html`` yields an empty text, malformed markup is repaired, and pages are
    never truncated. Rows with a null id are dropped, a null ``url`` stays null, and duplicate rows are
    preserved. Other columns are ignored. No shuffle is required.
    """

    def extract_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html"):
            parsed, lines_by_page = parse_pages(block["html"].to_pylist()), [
                [] for _ in range(len(block))
            ]
            content_probs = model.marginals(parsed.forest)[0][
                parsed.text_nodes, CONTENT
            ]
            for text_idx in np.flatnonzero(content_probs > min_probability):
                lines_by_page[parsed.text_pages[text_idx]].append(
                    parsed.texts[text_idx]
                )
            texts = ["\n".join(lines) for lines in lines_by_page]
            yield pa.record_batch(
                {"page_id": block["page_id"], "url": block["url"], "text": texts}
            )

    return (
        pages.where("page_id IS NOT NULL")
        .selectExpr(
            "CAST(page_id AS bigint)",
            "CAST(url AS string)",
            "make_valid_utf8(html) AS html",
        )
        .mapInArrow(extract_texts, "page_id long, url string, text string")
        .withColumn("n_chars", char_length("text").cast("long"))
    )


def _label_node_states(pages: ParsedPages, target_blocks: list[set[str]]) -> np.ndarray:
    """Label nodes that contain a target block as content, up to the lowest element that contains them all.

    That element's ancestors are labelled as frames, and all other nodes as boilerplate.
    """
    forest = pages.forest
    target_counts = np.zeros(len(forest.parent), np.int64)
    target_counts[pages.text_nodes] = [
        text in target_blocks[page_idx]
        for text, page_idx in zip(pages.texts, pages.text_pages)
    ]
    for level in forest.levels[:0:-1]:
        np.add.at(target_counts, forest.parent[level], target_counts[level])
    states = np.where(target_counts > 0, CONTENT, BOILERPLATE)
    page_totals = target_counts[forest.levels[0]][np.cumsum(forest.parent < 0) - 1]
    contains_all_targets = (
        (target_counts > 0)
        & (target_counts == page_totals)
        & ~forest.is_text
        & (forest.parent >= 0)
    )
    states[forest.parent[contains_all_targets]] = FRAME
    return states
