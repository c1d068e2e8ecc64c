"""Main-text extraction using a recurrent block labeller, based on Leonhardt et al. (2020).

A page is modelled as a sequence of text leaves. A bidirectional LSTM reads their tag paths and hashed words, so each
label uses whole-page context: a short paragraph inside the article is kept, while a long comment below it is dropped.
"""

from collections.abc import Iterator
from itertools import count
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, xxhash64

from kitline.llm.bilstm import Batch, BiLstm
from kitline.llm.frames import limit_arrow_batches, with_struct_fields
from kitline.llm.html_layouts import LayoutComposer
from kitline.llm.html_leaves import (
    CUE_BITS,
    NUM_FEATURES,
    Block,
    extract_leaf_features,
    parse_blocks,
)
from kitline.llm.words import iter_chunks

_UNITS = 24
_PAGES_PER_STEP = 24
_WORDS_PER_PAGE = 500
_FALLBACK_WORDS = "a page without any words of its own is set in these".split()
# Dropout rates for markup cues; one is sampled uniformly for each training page.
_CUE_DROPOUT_RATES = (0.0, 0.0, 0.5, 1.0)


def train_block_labeller(
    pages: DataFrame,
    sample_pages: int = 300,
    sample_page_bytes: int = 1 << 17,
    composed_pages: int = 2500,
    steps: int = 500,
    seed: int = 0,
) -> BiLstm:
    """Train a block labeller on unlabelled ``pages`` (``html``) using weak supervision.

    Samples the ``sample_pages`` pages with the smallest hashes among those of at most ``sample_page_bytes``, and
    collects only those to the driver. Leaf labels are inferred from article markup. The sample's words also fill
    ``composed_pages`` synthetic pages with other layouts. Half of all training pages have some or all markup cues
    masked, so the model learns not to rely on them. The weights are deterministic for the same pages and ``seed``.
    """
    html = col("html").cast("string")
    eligible = pages.where(octet_length(html) <= sample_page_bytes).select(html)
    page_hash = xxhash64("html", lit(seed))
    # Compute the hash cutoff first so that each task does not have to send its own top-N pages.
    cutoff = (
        eligible.select(page_hash.alias("draw"))
        .orderBy("draw")
        .limit(sample_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = [
        row.html
        for row in eligible.where(page_hash <= lit(cutoff))
        .distinct()
        .orderBy(page_hash)
        .collect()
    ]

    rng = Random(seed)
    np_rng = np.random.default_rng(seed)
    parsed = [parse_blocks(page) for page in sample]
    words = [
        word
        for blocks in parsed
        for word in " ".join(block.text for block in blocks).split()[:_WORDS_PER_PAGE]
    ]
    composer = LayoutComposer(words or _FALLBACK_WORDS, rng)
    examples = [
        _build_training_example(page, _infer_leaf_labels(blocks), rng)
        for page, blocks in zip(sample, parsed)
    ]
    for page in (composer.page() for _ in range(composed_pages)):
        examples.append(
            _build_training_example(
                page,
                _infer_leaf_labels(parse_blocks(page), all_clutter_is_named=True),
                rng,
            )
        )
    examples = [example for example in examples if example[2].any()]

    labeller = BiLstm.untrained(NUM_FEATURES, _UNITS, np_rng)
    batches = (
        tuple(map(np.concatenate, zip(*rng.choices(examples, k=_PAGES_PER_STEP))))
        for _ in count()
    )
    labeller.fit(batches, steps)
    return labeller


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Extract the main ``text`` of each full ``html`` page, adding ``n_chars``, ``n_blocks`` and ``n_kept_blocks``.

    A block is kept if most of its text is labelled as article content. Character references are decoded, whitespace in
    a block is collapsed to one space, and blocks are joined in page order by a blank line. Null or blank HTML and pages
    without an article produce an empty string. Pages are labelled independently, without a shuffle.
    """

    def extract(batch: pa.Array) -> pa.Array:
        rows = [
            row
            for chunk in iter_chunks(batch)
            for row in _extract_chunk_texts(chunk, labeller)
        ]
        count_fields = [
            (name, pa.int64()) for name in ("n_chars", "n_blocks", "n_kept_blocks")
        ]
        return pa.array(rows, pa.struct([("text", pa.string()), *count_fields]))

    limit_arrow_batches(pages.sparkSession)
    extract_udf = arrow_udf(
        extract, "text string, n_chars long, n_blocks long, n_kept_blocks long"
    )
    return with_struct_fields(pages, extract_udf(col("html").cast("string")))


def _extract_chunk_texts(
    chunk: list[bytes], labeller: BiLstm
) -> Iterator[tuple[str, int, int, int]]:
    pages = [parse_blocks(html.decode(errors="replace")) for html in chunk]
    probabilities = iter(labeller.predict(*extract_leaf_features(pages)).tolist())
    for blocks in pages:
        scores = [
            sum(len(text) * (next(probabilities) - 0.5) for text, _ in block.leaves)
            for block in blocks
        ]
        content_texts = [
            block.text for block, score in zip(blocks, scores) if score > 0
        ]
        text = "\n\n".join(content_texts)
        yield text, len(text), len(blocks), len(content_texts)


def _build_training_example(html: str, labels: np.ndarray, rng: Random) -> Batch:
    """Return a page's features with cue dropout applied, its sequence length and its labels."""
    dropout_rate = rng.choice(_CUE_DROPOUT_RATES)
    return (
        *extract_leaf_features(
            [parse_blocks(html, lambda: rng.random() < dropout_rate)]
        ),
        labels,
    )


def _infer_leaf_labels(
    blocks: list[Block], all_clutter_is_named: bool = False
) -> np.ndarray:
    """Label each leaf 1 if the markup identifies it as article content, and 0 otherwise."""
    elements = [element for block in blocks for _, element in block.leaves]
    in_content = [
        all_clutter_is_named or element.path & CUE_BITS["content"]
        for element in elements
    ]
    return np.logical_and(
        in_content, [not element.in_clutter for element in elements]
    ).astype(np.float32)
