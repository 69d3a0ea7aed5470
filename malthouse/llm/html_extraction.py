"""Extract article text from web pages by labelling each page's leaf blocks with a conditional random field."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, xxhash64

from malthouse.llm.corpus import or_empty
from malthouse.llm.crf import LinearChainCRF, fit_crf
from malthouse.llm.html_blocks import extract_text_blocks
from malthouse.llm.html_features import extract_block_features


def fit_extractor(labelled_pages: DataFrame, max_pages: int = 2000) -> LinearChainCRF:
    """Train on up to ``max_pages`` pages, sampled by hash, using their ``html`` and ground-truth ``main_text``.

    A block is labelled as article text if it matches a line of ``main_text``. Pages are parsed on the executors, and
    only features and labels are collected to the driver. Rows with a null in either column are dropped. Raises
    ``ValueError`` if no blocks remain.
    """

    @arrow_udf("features array<array<string>>, labels array<boolean>")
    def featurize_udf(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
        schema = pa.struct(
            {
                "features": pa.list_(pa.list_(pa.string())),
                "labels": pa.list_(pa.bool_()),
            }
        )
        return pa.array(
            [
                _build_training_example(page.as_py(), text.as_py())
                for page, text in zip(pages, main_texts)
            ],
            schema,
        )

    sample = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .orderBy(xxhash64("html", "main_text"))
        .limit(max_pages)
    )
    examples = (
        sample.select(featurize_udf("html", "main_text").alias("example"))
        .select("example.*")
        .toArrow()
    )
    return fit_crf(examples["features"].to_pylist(), examples["labels"].to_pylist())


def extract_articles(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each row's ``page_id``, ``url``, article ``text`` and ``n_chars``, without a shuffle.

    The text contains the article's blocks in page order, one per line. HTML entities are decoded, and whitespace
    within a block, including ``<br>``, is collapsed to a single space.

    A page that is null, empty or has no article yields an empty string. Pages of any length and nesting depth are
    parsed in full. Extraction depends only on each row's HTML, so ids and URLs may be null or duplicated. Other
    columns are ignored, and empty input gives an empty result.
    """

    @arrow_udf("string")
    def extract_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html.as_py(), model) for html in htmls], pa.string()
        )

    extracted = pages.select(
        "page_id", "url", extract_udf(or_empty("html")).alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_article_text(html: str, model: LinearChainCRF) -> str:
    """Extract the article text from a single page."""
    blocks = extract_text_blocks(html)
    return "\n".join(
        block.text
        for block, is_article in zip(
            blocks, model.decode(extract_block_features(blocks))
        )
        if is_article
    )


def _build_training_example(
    html: str, main_text: str
) -> tuple[list[list[str]], list[bool]]:
    blocks = extract_text_blocks(html)
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    return [sorted(features) for features in extract_block_features(blocks)], [
        block.text in lines for block in blocks
    ]
