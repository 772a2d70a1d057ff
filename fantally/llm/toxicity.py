"""Toxicity scoring with a weighted lexicon, matched against normalized text using Aho-Corasick.

The *density* of a text is its total match weight per word. The word count is smoothed by adding a
constant, so that a single match does not dominate a short text. The score is 0.5 at the lexicon's
threshold density, and approaches 0 below it and 1 above.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    count,
    count_if,
    desc,
    max_by,
    struct,
    when,
    xxhash64,
)

from fantally.llm.batches import (
    Batches,
    iter_chunks,
    decode_utf8,
    split_long_text,
    encode_utf8,
)
from fantally.llm.documents import sample_labelled_documents
from fantally.llm.folding import I_OR_L, matches_term, normalize_texts, skeleton
from fantally.operators.ordering import top
from fantally.sources.storage import SaveFn, saved_steps

_LENGTH_SMOOTHING_WORDS = 50
_STEM_LENGTHS = range(4, 8)
# Density at which a term's presence in a labelled text saturates at 1.
_SATURATION_DENSITY = 0.005
_MIN_SUPPORT = 3
_MIN_TERM_WEIGHT = 0.5
_CANDIDATES_PER_TEXT = 5


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, plus ``exceptions``: phrases in which matches are ignored.

    Terms match whole words. A trailing ``*`` marks a stem, which matches any suffix.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.008


# Common English insults, weighted by how rarely they are benign, with everyday uses as exceptions.
INSULTS = Lexicon(
    weights={
        **dict.fromkeys(
            ["cretin*", "idiot*", "imbecile*", "moron*", "scum", "scumbag*"], 1.0
        ),
        **dict.fromkeys(
            ["go to hell", "jerk", "loser", "losers", "shut up", "stupid"], 0.8
        ),
        **dict.fromkeys(
            ["clown", "disgusting", "dumb", "pathetic", "trash", "worthless"], 0.6
        ),
    },
    exceptions=(
        "circus clown",
        "clown fish",
        "dumb luck",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash can",
        "trash collection",
    ),
)


def toxicity_score(lexicon: Lexicon, text: Column | str) -> Column:
    """Return a score from 0 to 1, where 0.5 or more means the lexicon classifies the text as toxic.

    Overlapping matches are resolved leftmost-longest. The score depends only on the full text, so
    duplicate rows get the same score and other columns have no effect. A null or empty text scores
    0, as does every text if the lexicon is empty.
    """
    return 1 - lexicon.threshold / (_match_density(lexicon, text) + lexicon.threshold)


def drop_toxic(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep the rows whose ``text`` has a ``toxicity_score`` below 0.5, preserving all columns."""
    return documents.filter(toxicity_score(lexicon, "text") < 0.5)


def _match_density(lexicon: Lexicon, text: Column | str) -> Column:
    def compute_densities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(lexicon)
        for texts in batches:
            normalized_texts = _iter_normalized_texts(texts, one=I_OR_L)
            densities = [
                _matched_weight(automaton, text) / _smoothed_word_count(text)
                for text in normalized_texts
            ]
            yield pa.array(densities, pa.float64())

    return arrow_udf(compute_densities, "double")(encode_utf8(text))


def _iter_normalized_texts(texts: pa.Array, one: str) -> Iterator[str]:
    for _, chunk in iter_chunks(texts):
        for first, *rest in zip(
            *(
                normalize_texts(decode_utf8(part), one)
                for part in split_long_text(chunk)
            )
        ):
            yield "".join([first, *(fragment[1:] for fragment in rest)])


def _smoothed_word_count(normalized_text: str) -> int:
    return normalized_text.count(" ") - 1 + _LENGTH_SMOOTHING_WORDS


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build an automaton that maps each skeleton to the weights of the patterns that share it.

    Spaces around a pattern enforce word boundaries. Exceptions have zero weight.
    """
    entries = {**lexicon.weights, **dict.fromkeys(lexicon.exceptions, 0.0)}
    automaton = ahocorasick.Automaton()
    for (term, weight), pattern in zip(entries.items(), normalize_texts(list(entries))):
        if pattern.strip():
            pattern = pattern.rstrip() if term.endswith("*") else pattern
            key = skeleton(pattern)
            automaton.add_word(key, automaton.get(key, {}) | {pattern: weight})
    automaton.make_automaton()
    return automaton


def _matched_weight(automaton: ahocorasick.Automaton, normalized_text: str) -> float:
    matches = []
    for end_index, weights in (
        automaton.iter(skeleton(normalized_text)) if len(automaton) else ()
    ):
        for pattern, weight in weights.items():
            preceding_index = end_index - len(pattern)
            if matches_term(
                normalized_text[preceding_index + 1 : end_index + 1], pattern
            ):
                matches.append(
                    (preceding_index, -len(pattern.strip()), -len(pattern), weight)
                )
    total_weight, max_end = 0.0, -2
    for start, negated_length, _, weight in sorted(matches):
        if start > max_end:
            total_weight += weight
        max_end = max(max_end, start - negated_length)
    return total_weight


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    start: Lexicon = INSULTS,
    max_training_rows: int = 20_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend the ``start`` lexicon with words and stems that predict the ``toxic`` label.

    Trains on at most ``max_training_rows`` labelled documents, sampled by id hash, and adds at most
    ``max_terms`` terms. The threshold is then tuned to minimize misclassifications. Duplicate texts
    count once. Null labels, null ids and ids with conflicting labels are excluded. If either class
    has no examples, the lexicon is returned unchanged.
    """
    sample_df = sample_labelled_documents(documents, labels, "toxic", max_training_rows)
    with saved_steps(documents.sparkSession, "toxicity") as save:
        sample_df = save(
            sample_df.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
        )
        if sample_df.select("label").distinct().count() < 2:
            return start
        top_terms_df = (
            _find_discriminative_terms(sample_df, save)
            .orderBy(desc("votes"), "term")
            .limit(max_terms)
        )
        weights = {row["term"]: row["weight"] for row in top_terms_df.collect()}
        lexicon = replace(start, weights={**start.weights, **weights})
        densities, is_toxic = (
            sample_df.select(_match_density(lexicon, "text"), "label").toArrow().columns
        )
    threshold = _best_threshold(densities.to_numpy(), is_toxic.to_numpy())
    return replace(lexicon, threshold=threshold or start.threshold)


def _find_discriminative_terms(sample_df: DataFrame, save: SaveFn) -> DataFrame:
    """Return ``(term, weight, votes)``, where weight is the toxic fraction of texts with the term.

    Among terms that occur in exactly the same texts, the most specific is kept. Each toxic text
    then votes only for its top few terms. This excludes benign words that happen to co-occur with
    stronger signals in a few toxic texts, or in many near-duplicates of one.
    """
    schema = "doc_id bigint, label boolean, term string, presence double"
    toxic_presence = F.sum(when(col("label"), col("presence")))
    specificity = struct(~col("term").endswith("*"), F.length("term"), "term")
    term_weights_df = save(
        sample_df.mapInArrow(_term_presence, schema)
        .groupBy("term")
        .agg(
            count_if("label").alias("support"),
            F.round(toxic_presence / (F.sum("presence") + 1), 6).alias("weight"),
            bit_xor(xxhash64("doc_id")).alias("texts"),
        )
        .filter((col("support") >= _MIN_SUPPORT) & (col("weight") >= _MIN_TERM_WEIGHT))
        .groupBy("texts", "weight")
        .agg(max_by("term", specificity).alias("term"))
    )
    candidates_df = (
        sample_df.filter("label")
        .mapInArrow(_term_presence, schema)
        .join(term_weights_df, "term")
    )
    return (
        top(candidates_df, _CANDIDATES_PER_TEXT, [desc("weight"), "term"], ["doc_id"])
        .groupBy("term", "weight")
        .agg(count("*").alias("votes"))
        .filter(col("votes") >= _MIN_SUPPORT)
    )


def _term_presence(batches: Batches) -> Batches:
    """Yield each text's words and stems, with a presence proportional to density and capped at 1."""
    for batch in batches:
        for first_row, texts in iter_chunks(
            batch["text"].fill_null("").cast(pa.binary())
        ):
            rows, terms, densities = [], [], []
            for row, normalized_text in enumerate(
                _iter_normalized_texts(texts, one="i"), first_row
            ):
                words = normalized_text.split()
                counts = Counter(words)
                for length in _STEM_LENGTHS:
                    counts.update(
                        [word[:length] + "*" for word in words if len(word) >= length]
                    )
                rows.append(np.full(len(counts), row))
                terms.extend(counts)
                densities.append(
                    np.fromiter(counts.values(), float)
                    / _smoothed_word_count(normalized_text)
                )
            rows = np.concatenate(rows)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows).cast(pa.int64()),
                    "label": batch["label"].take(rows),
                    "term": pa.array(terms, pa.string()),
                    "presence": np.minimum(
                        np.concatenate(densities) / _SATURATION_DENSITY, 1
                    ),
                }
            )


def _best_threshold(densities: np.ndarray, is_toxic: np.ndarray) -> float | None:
    """Return the midpoint between adjacent densities that minimizes misclassifications.

    Returns None if there are fewer than two distinct densities.
    """
    unique_densities, density_indices = np.unique(densities, return_inverse=True)
    if len(unique_densities) < 2:
        return None
    error_deltas = np.cumsum(np.bincount(density_indices, np.where(is_toxic, 1, -1)))[
        :-1
    ]
    best_split = error_deltas.argmin()
    return float(unique_densities[best_split : best_split + 2].mean())
