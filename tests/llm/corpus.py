"""Small test corpora. All texts are synthetic, and the malformed data is intentional."""

import random
import zlib

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Operators' internal and output column names, added as extra columns to test for name collisions.
CONFLICTING_COLUMNS = (
    "row doc variant score count size rank weight copies repeats fingerprint component_id bytes "
    "start end cut kept spans hash item_id label mass node own least suspect verbatim payload"
).split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a random word sequence that is unlikely to appear in any other document."""
    return " ".join(
        "".join(rng.choices("abdeiklnoprsuvé", k=5)) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return documents covering nulls in every column, empty/long texts and duplicate rows/ids."""
    rng = random.Random(3)
    duplicate_text = random_text(rng, 90)
    null_id_text = random_text(rng, 90)
    return [
        (1, None, None, None),
        (2, "", "xx", "a"),
        (3, " \t\r\n", "xx", "a"),
        (4, "\0 😀 中文 ﬁ İ e\u0301 \u200b 12,5 $", None, ""),
        (5, random_text(rng, 70_000), "xx", "b"),
        (6, duplicate_text, "xx", "a"),
        (6, duplicate_text, "xx", "a"),
        (6, random_text(rng, 90), "yy", "b"),
        (None, null_id_text, "yy", "b"),
        (None, random_text(rng, 90), "yy", None),
        (None, None, None, None),
        (-(2**63), null_id_text, "yy", "c"),
    ]


def make_documents_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a three-partition DataFrame, adding ``CONFLICTING_COLUMNS`` and ``dotted.name``."""
    extra_columns = (
        f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    )
    return make_df(spark, rows, schema).repartition(3).selectExpr("*", *extra_columns)


def texts(spark, values):
    """Build a documents DataFrame from texts, with sequential ids starting at 0."""
    return make_documents_df(
        spark, [(doc_id, text, "xx", "a") for doc_id, text in enumerate(values)]
    )


def in_fold(doc_id: int, num_folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def as_multiset(rows) -> list[str]:
    """Return sorted row reprs, so rows with any column types can be compared as a multiset."""
    return sorted(repr(tuple(row)) for row in rows)
