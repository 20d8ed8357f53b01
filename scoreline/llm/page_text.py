"""Main text of web pages, by boosted trees over the elements of the page."""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoreline.llm.boosted_trees import BoostedTrees, fit_trees
from scoreline.llm.dom import Page
from scoreline.llm.page_grammar import ARTICLE_MARK, training_page
from scoreline.session import table_path

TRAINING_PAGES = 600
#: Pages scored together, so that memory does not follow the batch size.
CHUNK = 500


@lru_cache(maxsize=1)
def fit_blocks(pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Fit on ``pages`` generated pages; the same pages give the same trees."""
    dice, rows, labels = random.Random(11), [], []
    for _ in range(pages):
        page = Page(training_page(dice))
        rows.append(page.features())
        labels += [ARTICLE_MARK in block.attributes for block in page.blocks]
    return fit_trees(np.concatenate(rows), np.array(labels, float))


def main_texts(html: list[str | None], trees: BoostedTrees) -> list[str]:
    """The article text of each page; blocks are joined by line feeds."""
    pages = [Page(h) for h in html]
    rows = [page.features() for page in pages]
    odds = np.split(trees.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
    return [page.article(o) for page, o in zip(pages, odds)]


def extract_pages(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    ``text`` holds the article without menus, page headers and footers,
    sidebars, notices, adverts, forms and comments; character references are
    decoded and white space inside a block is one space.  A page without an
    article, and null or empty html, gives an empty text.  Only ``page_id``,
    ``url`` and ``html`` are read.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                texts = main_texts(part["html"].to_pylist(), trees)
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"].cast(pa.int64()), part["url"], pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of the whole pages table."""
    return extract_pages(spark.read.parquet(table_path(folder, "pages")), fit_blocks())
