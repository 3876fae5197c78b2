"""Train the block labeller and use it to extract the main text from crawled pages."""

import string
from collections.abc import Iterable, Sequence
from itertools import chain, islice
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.common.arrays import lengths_to_bounds
from footfall.llm.common.tasks import map_texts
from footfall.llm.html.blocks import BOILERPLATE, Block, parse_blocks, path_of
from footfall.llm.html.features import block_vectors
from footfall.llm.html.layouts import compose_page
from footfall.llm.html.lstm import BiLSTM

_ARTICLE = path_of("article")
_RUNNING_TEXT = path_of("p h1 h2")
_NEVER_MAIN = path_of("nav footer aside dialog", "comments")
_TITLE = path_of("h1")
_HEADER = path_of("header", "header")

_MIN_PROSE_LENGTH = 2000
_PAGES_PER_BATCH = 200


def extract_main_text(pages: DataFrame, labeller: BiLSTM) -> DataFrame:
    """Extract the main text from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The labeller scores every visible block without truncation, and blocks classified as main content are
    joined with newlines. Null pages, empty pages and pages with no main content produce an empty string. Rows
    are processed independently with no shuffle, so IDs and URLs may be null or duplicated. Other columns are
    ignored, and empty input returns no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts = pa.array(
            extract_batch_texts(batch["text"].to_pylist(), labeller), pa.string()
        )
        n_chars = pc.utf8_length(texts).cast(pa.int64())
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": n_chars,
        }

    sources = pages.select(
        F.col("page_id").cast("bigint"), "url", F.col("html").alias("text")
    )
    return map_texts(
        sources,
        extract_batch,
        "page_id bigint, url string, text string, n_chars bigint",
    )


def extract_batch_texts(
    html_pages: Sequence[str | None], labeller: BiLSTM
) -> list[str]:
    """Extract the main text of each page in a batch."""
    pages = [parse_blocks(html) for html in html_pages]
    is_main = iter((labeller.predict(*block_vectors(pages)) >= 0.5).tolist())
    return [
        "\n".join([block.text for block in page if next(is_main)]) for page in pages
    ]


def train_labeller(
    pages: DataFrame, sample_size: int = 300, max_page_bytes: int = 200_000
) -> BiLSTM:
    """Train a labeller on a sample of the crawl, without manual labels.

    Collects up to ``sample_size`` pages of at most ``max_page_bytes`` each to the driver. Sampling is
    hash-based, so training is deterministic for a given input.
    """
    n_buckets = max(pages.count(), 1)
    # Pre-filter by hash bucket so that each task does not send a full sample of its own.
    sampled = pages.filter(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(n_buckets)) < 2 * sample_size
    )
    eligible = (
        sampled.select("html")
        .filter(F.octet_length("html") <= max_page_bytes)
        .distinct()
    )
    return fit_labeller(
        [
            row.html
            for row in eligible.orderBy(F.xxhash64("html")).limit(sample_size).collect()
        ]
    )


def fit_labeller(
    html_pages: Sequence[str],
    n_synthetic_pages: int = 6000,
    n_steps: int = 1500,
    hidden_size: int = 24,
    seed: int = 0,
) -> BiLSTM:
    """Fit a labeller on pages weakly labelled by their article markup, plus synthetic pages built from that text."""
    parsed = [
        (blocks, [_is_declared_main(block) for block in blocks])
        for blocks in map(parse_blocks, html_pages)
    ]
    examples = [(blocks, labels) for blocks, labels in parsed if any(labels)]
    prose = " ".join(
        block.text for page in examples for block, is_main in zip(*page) if is_main
    ).split()

    rng = Random(seed)
    while len(prose) < _MIN_PROSE_LENGTH:
        prose.append("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))))
    synthetic_examples = (compose_page(prose, rng) for _ in range(n_synthetic_pages))

    features, bounds, labels = _build_training_set(chain(examples, synthetic_examples))
    np_rng = np.random.default_rng(seed)
    labeller = BiLSTM(features.shape[1], hidden_size, np_rng)
    labeller.fit(features, bounds, labels, n_steps, np_rng)
    return labeller


def _build_training_set(
    examples: Iterable[tuple[list[Block], list[bool]]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Featurize pages in batches and return the block features, page bounds and block labels."""
    examples = iter(examples)
    features = []
    labels = []
    while batch := list(islice(examples, _PAGES_PER_BATCH)):
        features.append(block_vectors([blocks for blocks, _ in batch])[0])
        labels += [page_labels for _, page_labels in batch]
    return (
        np.concatenate(features),
        lengths_to_bounds(list(map(len, labels))),
        np.concatenate(labels),
    )


def _is_declared_main(block: Block) -> bool:
    """Return whether the block is inside an ``<article>`` and not marked up as boilerplate."""
    excluded = BOILERPLATE & ~_HEADER if block.path & _TITLE else BOILERPLATE
    is_bare_link = block.link_share > 0.9 and not block.path & _RUNNING_TEXT
    return bool(block.path & _ARTICLE) and not (
        block.inner_path & excluded or block.path & _NEVER_MAIN or is_bare_link
    )
