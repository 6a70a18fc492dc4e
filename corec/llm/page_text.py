"""Extract the main text of web pages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corec.llm.page_blocks import blocks
from corec.llm.page_model import BlockLabeller, trained_labeller, vectors

PAGES_AT_ONCE = 256
#: Blocks that are read together; a longer page is read in stretches.
BLOCKS_AT_ONCE = 8192


def main_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """The main text of each page: its blocks in order, one on each line.

    A page without any element is plain text, and all of it counts.
    """
    found = [blocks(html) for html in pages]
    texts = ["\n".join(block.text for block in page) if not any(block.path for block in page) else "" for page in found]
    order = sorted((i for i, page in enumerate(found) if any(block.path for block in page)), key=lambda i: len(found[i]))
    while order and len(found[order[-1]]) > BLOCKS_AT_ONCE:
        page = found[i := order.pop()]
        texts[i] = "\n".join(page[k].text for k in np.flatnonzero(labeller.score_long(page, BLOCKS_AT_ONCE) > 0.5))
    while order:
        size = max(1, BLOCKS_AT_ONCE // len(found[order[-1]]))
        batch, order = order[-size:], order[:-size]
        for i, scores in zip(batch, labeller.score([vectors(found[i]) for i in batch]), strict=True):
            texts[i] = "\n".join(found[i][k].text for k in np.flatnonzero(scores > 0.5))
    return texts


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) of every page.

    Null and empty pages, and pages without main text, have an empty text. Repeated rows
    give repeated results; columns other than the id, ``url`` and the HTML are ignored.
    """
    labeller = trained_labeller()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                texts = main_texts(part.column(2).to_pylist(), labeller)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    chosen = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col("url").cast("string"), F.col(html_col).cast("string"))
    return chosen.mapInArrow(run, "page_id long, url string, text string")
