"""Document quality scoring with gradient-boosted trees over full-text statistics."""

import math
import operator
import string
from collections import Counter
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fantally.llm.batches import map_texts
from fantally.llm.boosting import Forest, fit_forest
from fantally.llm.documents import sample_labelled_documents

# Byte classes, keyed by the character that represents each class. All other bytes map to "#".
_BYTE_CLASSES = {
    " ": string.whitespace.encode(),
    "a": string.ascii_lowercase.encode(),
    "A": string.ascii_uppercase.encode(),
    "0": string.digits.encode(),
    ".": b".!?",
    ",": b",;:'\"()-",
    "u": bytes(range(0x80, 0x100)),
}
_BYTE_TO_CLASS = {
    byte: ord(symbol) for symbol, members in _BYTE_CLASSES.items() for byte in members
}
_BYTE_CLASS_TABLE = bytes(_BYTE_TO_CLASS.get(byte, ord("#")) for byte in range(256))


class DocumentStatistics(NamedTuple):
    """Model features for one text.

    The first eight shares are fractions of its bytes. A share with a zero denominator is 0.
    """

    space_share: float
    lower_share: float
    upper_share: float
    digit_share: float
    stop_share: float
    pause_share: float
    non_ascii_share: float
    symbol_share: float
    log_bytes: float
    log_words: float
    log_word_length: float
    short_word_share: float
    long_word_share: float
    distinct_word_share: float
    top_word_share: float
    doubled_word_share: float
    log_lines: float
    log_line_length: float
    distinct_line_share: float
    finished_line_share: float


def document_statistics(text: bytes) -> DocumentStatistics:
    """Compute statistics over an entire UTF-8 text."""
    byte_classes = text.translate(_BYTE_CLASS_TABLE)
    words = text.split()
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    word_freqs = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int32, len(words))
    byte_count, word_count, line_count = (
        len(items) or 1 for items in (text, words, lines)
    )
    return DocumentStatistics(
        *(
            byte_classes.count(ord(symbol)) / byte_count
            for symbol in [*_BYTE_CLASSES, "#"]
        ),
        log_bytes=math.log1p(len(text)),
        log_words=math.log1p(len(words)),
        log_word_length=math.log1p(word_lengths.sum() / word_count),
        short_word_share=np.count_nonzero(word_lengths <= 3) / word_count,
        long_word_share=np.count_nonzero(word_lengths >= 20) / word_count,
        distinct_word_share=len(word_freqs) / word_count,
        top_word_share=max(word_freqs.values(), default=0) / word_count,
        doubled_word_share=sum(map(operator.eq, words, islice(words, 1, None)))
        / word_count,
        log_lines=math.log1p(len(lines)),
        log_line_length=math.log1p(sum(map(len, lines)) / line_count),
        distinct_line_share=len(set(lines)) / line_count,
        finished_line_share=sum(line[-1] in _BYTE_CLASSES["."] for line in lines)
        / line_count,
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.array([document_statistics(text) for text in texts.to_pylist()])


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    trees: int = 80,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> Forest:
    """Train a quality classifier from ``labels`` ``(doc_id, quality)``, where quality is 0 or 1.

    Features for at most ``max_training_rows`` documents, sampled by id hash, are collected to the
    driver for training. Null labels, null ids and ids with conflicting labels are excluded, and
    duplicate rows count once. With no training data, the model scores every text 0.5.
    """

    def extract_feature_vectors(texts: pa.Array) -> pa.Array:
        return pa.array(list(_extract_features(texts)))

    sample_df = sample_labelled_documents(
        documents, labels, "quality", max_training_rows
    )
    training_df = sample_df.select(
        "label", map_texts(extract_feature_vectors, "text", "array<double>")
    )
    targets, vectors = training_df.toArrow().columns
    features = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(DocumentStatistics._fields))
    )
    targets = targets.to_numpy().astype(float)
    order = np.lexsort([targets, *features.T])
    return fit_forest(features[order], targets[order], trees, depth, learning_rate)


def quality_score(forest: Forest, text: Column | str) -> Column:
    """Return the probability, from 0 to 1, that a text is of good quality.

    The score depends only on the full text, so duplicate rows get the same score and other
    columns have no effect. A null text is scored as an empty string.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(forest.probability(_extract_features(texts)))

    return map_texts(score_batch, text, "double")
