"""Shared CTEs and SQL expression builders for the plans' DuckDB queries."""

LATIN_PATTERN = "[A-Za-z0-9'']+"
HAN_PATTERN = r"[\x{4e00}-\x{9fff}]+"
WORD_PATTERN = r"[A-Za-z0-9''\x{4e00}-\x{9fff}]+"
HASHTAG_PATTERN = r"\B#(\w+)"
HOUR_MICROS = 3_600_000_000

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()


def extract_words(text: str) -> str:
    """Return SQL that extracts a list of lowercase words from ``text``."""
    return f"[lower(w) FOR w IN regexp_extract_all(coalesce({text}, ''), '{WORD_PATTERN}')]"


def extract_tokens(text: str) -> str:
    """Return SQL that extracts a list of tokens from ``text``, preserving case."""
    return f"regexp_extract_all(coalesce({text}, ''), '{LATIN_PATTERN}|{HAN_PATTERN}')"


def split_lines(text: str) -> str:
    """Return SQL that splits ``text`` into a list of lines."""
    normalized = (
        f"replace(replace({text}, chr(13) || chr(10), chr(10)), chr(13), chr(10))"
    )
    lines = rf"string_split(regexp_replace({normalized}, '\n$', ''), chr(10))"
    return f"(CASE WHEN {text} <> '' THEN {lines} ELSE [] END)"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases only the ASCII letters in ``text``."""
    return f"translate({text}, '{_UPPER}', '{_LOWER}')"


def ascii_upper(text: str) -> str:
    """Return SQL that uppercases only the ASCII letters in ``text``."""
    return f"translate({text}, '{_LOWER}', '{_UPPER}')"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts ``timestamp`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
POSTED_AT = rf"""
CASE WHEN regexp_full_match(time_text, '{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}') AND time_text NOT LIKE '0000%' THEN
    try_cast(regexp_extract(time_text, '{_DATETIME_PATTERN}') AS TIMESTAMP)
    - to_minutes(CASE WHEN time_text LIKE '%Z' THEN 0 ELSE
        if(time_text[-6] = '-', -1, 1)
        * (60 * try_cast(time_text[-5:-4] AS INT) + try_cast(time_text[-2:] AS INT)) END)
END"""

# CTEs for posts with parsed timestamps and hashtags, exploded hashtags, and each post's first team.
POSTS = f"""
listed AS (SELECT file_id, file_name, {to_utc("landed_at")} AS landed_at FROM feed_files),
post AS MATERIALIZED (
    SELECT row_number() OVER () AS post_no, file_id, id, time_text, user_name, text,
           country AS written_country, coalesce(nullif(country, ''), '--') AS country,
           nullif(user_name, '') AS account, {POSTED_AT} AS posted_at,
           regexp_extract_all(text, '{HASHTAG_PATTERN}', 1) AS spellings
    FROM posts),
occurrence AS (
    SELECT post_no, generate_subscripts(spellings, 1) AS place, unnest(spellings) AS spelling,
           lower(unnest(spellings)) AS hashtag
    FROM post),
holds AS (SELECT DISTINCT post_no, hashtag FROM occurrence),
team_tag AS (
    SELECT post_no, place, spelling, name AS team, code
    FROM occurrence JOIN teams ON hashtag = tag),
mention AS (
    SELECT * FROM post JOIN team_tag USING (post_no)
    QUALIFY place = min(place) OVER (PARTITION BY post_no))"""

_CSV_FIELD_PATTERN = ',("(?:[^"]|"")*"?|[^,]*)'
_UNQUOTE_EXPR = """replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')"""


def parse_csv_fields(record: str) -> str:
    """Return SQL that parses a CSV record into a list of field values."""
    raw_fields = f"regexp_extract_all(',' || {record}, '{_CSV_FIELD_PATTERN}', 1)"
    return (
        f"""[nullif(if(f LIKE '"%', {_UNQUOTE_EXPR}, f), '') FOR f IN {raw_fields}]"""
    )


# CTEs that parse raw feed lines into records, skipping headers and blank lines.
RECORDS = rf"""
split AS (
    SELECT *, {parse_csv_fields("line")} AS fields
    FROM feed_lines WHERE line_no <> 1 AND replace(line, ' ', '') <> ''),
record AS (
    SELECT *, if(regexp_full_match(fields[1], '[+-]?\d+'), try_cast(fields[1] AS INT), NULL) AS id,
           fields[2] AS time_text, fields[3] AS user_name, fields[4] AS text, fields[5] AS country
    FROM split)"""

ESSAY_WORDS = f"""
essay_word AS (SELECT essay_id, saved_at, unnest({extract_words("body")}) AS word FROM essays),
frequency AS (SELECT word, count(*) AS occurrences FROM essay_word GROUP BY word)"""

RANKING = """
SELECT row_number() OVER (ORDER BY count(*) DESC, team, country) AS rank, team, country,
       count(*) AS mentions
FROM mention GROUP BY team, country"""


def pad_cell(value: str, width: int, right_aligned: bool = False) -> str:
    """Return SQL that pads ``value`` with spaces to fill a fixed-width report cell."""
    text = f"({value})::VARCHAR"
    padding = f"repeat(' ', greatest({width} - length({text}), 0))"
    return f"{padding} || {text}" if right_aligned else f"{text} || {padding}"
