"""Main-text extraction using a conditional random field (CRF) to label each page's leaf blocks."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from blotter.llm.crf import BlockModel, fit_crf
from blotter.llm.fitting import bounded_sample
from blotter.llm.html_blocks import extract_leaf_blocks

BLOCK_SEPARATOR = "\n\n"


def train_block_model(
    labelled_df: DataFrame, penalty: float = 0.5, max_pages: int = 2000
) -> BlockModel:
    """Train the CRF on ``html`` pages and their expected ``main_text``, with blocks separated by blank lines.

    Samples at most ``max_pages`` rows, excluding rows with nulls. A block is labelled as main text if it equals
    a block of ``main_text``. A model trained on no pages extracts nothing.
    """
    page_blocks, labels = [], []
    for page_html, main_text in bounded_sample(
        labelled_df.select("html", "main_text"), max_pages
    ).collect():
        main_blocks = {
            " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
        }
        page_blocks.append(extract_leaf_blocks(page_html))
        labels += [block.text in main_blocks for block in page_blocks[-1]]
    return fit_crf(page_blocks, labels, penalty)


def extract_page_text(page_html: str, model: BlockModel) -> str:
    """Return the main-text blocks of a single page, joined in document order."""
    blocks = extract_leaf_blocks(page_html)
    labelled_blocks = zip(blocks, model.viterbi(blocks), strict=True)
    return BLOCK_SEPARATOR.join(
        block.text for block, is_main in labelled_blocks if is_main
    )


def extract_main_text(pages_df: DataFrame, model: BlockModel) -> DataFrame:
    """Extract the article text, including the headline, from each row's full ``html``.

    Returns ``(page_id, url, text, n_chars)``. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined by a blank line. Scripts, styles, comments and hidden elements are always
    excluded; the model classifies the rest. Malformed markup is parsed best-effort. No shuffle is required.

    Pages that are null, empty or have no main block produce an empty string. Null ids, null URLs and duplicate
    rows are preserved. Empty input returns no rows, and other columns are ignored.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(page_html.as_py() or "", model)
                for page_html in html_batch
            ],
            pa.string(),
        )

    texts_df = pages_df.select("page_id", "url", extract_text_udf("html").alias("text"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))
