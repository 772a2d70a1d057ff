"""Mix sources to target weights by pivotal dependent rounding, using only DataFrame functions.

All documents in a source have the same expected number of copies, which is usually fractional. The
integer part is always allocated. Fractional parts are paired, and mass (in words) is randomly
transferred between them until one is 0 or 1 (Deville and Tillé, 1998). This preserves their total
mass and each one's expected value, so a source meets its target, unlike with independent Bernoulli
sampling. Each small group's residual fraction is tree-reduced until one remains per source.
"""

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fantally.functions.chance import uniform_from_hash
from fantally.llm.documents import (
    KEY_COLUMNS,
    build_key_columns,
    with_document_key,
    deduplicate_by_key,
)
from fantally.operators.joins import join_null_safe
from fantally.operators.ordering import with_rank
from fantally.sources.storage import SaveFn, checkpoint, saved_steps

FAN_IN = 64

_WORD = r"[^\x20\x09-\x0D]+"
_ROWS_PER_ARRAY = 1 << 16
_PLANNED = [
    "size",
    "variant",
    "doc",
    "doc_id",
    "repeats",
    "source_size",
    "target",
    "copies",
]

Weights = DataFrame | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies)`` per row. Sizes are in words.

    ``weights`` is a ``(source, weight)`` DataFrame, or a sequence assigned round-robin to sources
    in code point order, nulls last. A budget of ``share`` times the total word count is split among
    sources by weight. Each is capped at ``max_copies`` times its size, and the excess is
    redistributed. A source's sampled word count differs from its target by at most half its longest
    document, and no document exceeds ``max_copies``. The result does not depend on partitioning.

    Sources without a positive weight are not sampled; duplicate weight entries use the maximum.
    Null or empty texts have size 0 and no copies, and long texts are not truncated. Rows with the
    same id, source and text are rounded together and split their copies evenly. Ids may be null,
    other columns are ignored, and empty input returns no rows.
    """
    rows = _replicate_rows(
        _allocate_copies(documents, weights, share, max_copies, seed),
        "repeats",
        "repeat",
    )
    copies_per_row = expr("(copies + repeat) div repeats").alias("copies")
    return rows.select(
        "doc_id", "source", "size", "source_size", "target", copies_per_row
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample documents using the copy counts from ``plan_mix``, preserving all columns."""
    sampled = _allocate_copies(documents, weights, share, max_copies, seed).filter(
        col("copies") > 0
    )
    rows = deduplicate_by_key(with_document_key(documents, "source")).join(
        sampled.select(*KEY_COLUMNS, "copies"), KEY_COLUMNS
    )
    return _replicate_rows(rows, "copies", "copy").select("row.*")


def with_source_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add a ``target`` word count to a materialized ``(source, source_size, weight)`` DataFrame."""
    max_words = col("source_size").cast("double") * max_copies
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        num_capped, remaining_words, remaining_weight = sources.agg(
            count_if(is_capped),
            share * F.sum("source_size")
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not remaining_weight:
            return sources.withColumn(
                "target", least(max_words, col("weight") * words_per_weight)
            )
        words_per_weight = remaining_words / remaining_weight
        prev_num_capped = num_capped


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        max_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
        weighted = join_null_safe(sources, max_weights, ["source"], "left")
    else:
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        ranked = with_rank(sources, [col("source").asc_nulls_last()])
        weighted = ranked.withColumn(
            "weight", get(lit(list(map(float, weights))), weight_index)
        )
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    return weighted.select(*sources.columns, weight.alias("weight"))


def _allocate_copies(
    documents: DataFrame, weights: Weights, share: float, max_copies: int, seed: int
) -> DataFrame:
    """Return each distinct document with its row count (``repeats``) and total ``copies``."""
    word_count = zeroifnull(regexp_count("text", lit(_WORD))).cast("bigint")
    doc_sizes = documents.select(
        *build_key_columns("source"), "doc_id", "source", word_count.alias("size")
    )
    with saved_steps(documents.sparkSession, "mixing") as save:
        distinct_docs = save(
            doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("repeats"))
        )
        sources = distinct_docs.groupBy("source").agg(
            F.sum(col("size") * col("repeats")).alias("source_size"),
            ceil(count("*") / FAN_IN).alias("nodes"),
        )
        targets = with_source_targets(
            save(_with_source_weights(sources, weights)), share, max_copies
        )

        sampling_rate = least(try_divide("target", "source_size"), lit(max_copies))
        expected_copies = when(
            col("size") > 0, sampling_rate * col("repeats")
        ).otherwise(0)
        leaves = join_null_safe(distinct_docs, targets, ["source"]).withColumns(
            {
                "copies": floor(expected_copies),
                "mass": (expected_copies - floor(expected_copies)) * col("size"),
                "node": pmod(xxhash64(lit(seed), *KEY_COLUMNS), col("nodes")),
            }
        )
        (max_nodes,) = targets.agg(zeroifnull(F.max("nodes"))).first()
        return checkpoint(_reduce_tree(leaves, max_nodes, seed, save))


def _reduce_tree(
    fractions: DataFrame, max_nodes: int, seed: int, save: SaveFn
) -> DataFrame:
    """Round all fractions, one tree level at a time. ``mass`` is the fractional part in words."""
    resolved_dfs = []
    for level in itertools.count():
        fractions = save(
            _reduce_level(
                fractions, uniform_from_hash(lit(seed), lit(level), *KEY_COLUMNS)
            )
        )
        if FAN_IN**level >= max_nodes:
            break
        resolved_dfs.append(fractions.filter(col("mass") == 0))
        fractions = fractions.filter(col("mass") > 0)
        fractions = fractions.withColumn("node", expr(f"node div {FAN_IN}"))
    # Each source's last fraction cannot be paired, so round it to the nearest integer.
    round_up = (2 * col("mass") > col("size")).cast("int")
    rounded = fractions.withColumn("copies", col("copies") + round_up)
    return reduce(DataFrame.unionByName, resolved_dfs, rounded).select(
        "source", *_PLANNED
    )


def _reduce_level(fractions: DataFrame, random_draw: Column) -> DataFrame:
    """Round each node's fractions pairwise until at most one has nonzero ``mass``.

    The longest documents are processed first, so the unresolved one tends to be short.
    """
    member = struct(*_PLANNED, "mass", random_draw.alias("draw"))
    indexed_members = transform("members", lambda x, place: x.withField("place", place))
    initial_state = _pivot_state(
        lit(-1), lit(0).cast("bigint"), lit(0.0), array().cast("array<int>")
    )
    reduced = (
        fractions.groupBy("source", "node")
        .agg(sort_array(collect_list(member), asc=False).alias("members"))
        .withColumn("outcome", aggregate(indexed_members, initial_state, _pivotal_step))
        .select(
            "source", "node", "outcome", posexplode("members").alias("place", "member")
        )
    )
    round_up = array_contains("outcome.raised", col("place")).cast("int")
    mass = when(col("place") == col("outcome.place"), col("outcome.mass")).otherwise(0)
    return (
        reduced.select("source", "node", "outcome", "place", "member.*")
        .withColumns({"copies": col("copies") + round_up, "mass": mass})
        .select("source", "node", *_PLANNED, "mass")
    )


def _pivot_state(place: Column, size: Column, mass: Column, raised: Column) -> Column:
    """Build a node's accumulator: its unresolved fraction and the indices rounded up so far."""
    fields = {"place": place, "size": size, "mass": mass, "raised": raised}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _pivotal_step(holder: Column, entrant: Column) -> Column:
    """Randomly assign two fractions' total mass to one, up to its size; the other gets the rest."""
    total_mass = holder["mass"] + entrant["mass"]

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        rounded_up = array_append(holder["raised"], recipient["place"])
        return when(
            total_mass >= recipient["size"],
            _pivot_state(
                donor["place"],
                donor["size"],
                total_mass - recipient["size"],
                rounded_up,
            ),
        ).otherwise(
            _pivot_state(
                recipient["place"], recipient["size"], total_mass, holder["raised"]
            )
        )

    max_mass = least(total_mass, holder["size"])
    min_mass = greatest(total_mass - entrant["size"], lit(0))
    holder_gains_mass = (
        entrant["draw"] * (max_mass - min_mass) < holder["mass"] - min_mass
    )
    return (
        when(entrant["mass"] == 0, holder)
        .when(holder_gains_mass, transfer_mass(holder, entrant))
        .otherwise(transfer_mass(entrant, holder))
    )


def _replicate_rows(rows: DataFrame, count_column: str, number: str) -> DataFrame:
    """Replicate each row ``count_column`` times, with a zero-based index in the ``number`` column.

    Counts must be at least 1. Rows are exploded in two steps to keep the arrays small.
    """
    last_index = col(count_column) - 1
    chunk_starts = sequence(lit(0), last_index, lit(_ROWS_PER_ARRAY))
    indices = sequence(number, least(col(number) + _ROWS_PER_ARRAY - 1, last_index))
    return rows.withColumn(number, explode(chunk_starts)).withColumn(
        number, explode(indices)
    )
