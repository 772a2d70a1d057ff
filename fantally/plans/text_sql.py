"""DuckDB SQL queries for the plans in the ``text`` module."""

from fantally.plans.shared_sql import (
    ESSAY_WORDS,
    pad_cell,
    to_utc,
    split_lines,
    extract_tokens,
    extract_words,
)

_RANKED = f"""{ESSAY_WORDS},
ranked AS (SELECT row_number() OVER (ORDER BY occurrences DESC, word) AS rank, * FROM frequency)"""

_LINES = f"""
essay_line AS (
    SELECT essay_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT essay_id, {split_lines("body")} AS lines FROM essays))"""

_PAIRS = f"""{_LINES},
pair AS (
    SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
    FROM (SELECT {extract_words("line")} AS words FROM essay_line) WHERE len(words) > 1)"""

WORD_COUNT_JOB = f"""
WITH {_RANKED}
SELECT 'word' AS measure, rank, word, occurrences AS amount FROM ranked WHERE rank <= 50
UNION ALL
SELECT 'total_lines', 0, NULL, coalesce(sum(len({split_lines("body")})), 0)::BIGINT FROM essays
UNION ALL
SELECT 'total_words', 0, NULL, coalesce(sum(len({extract_tokens("body")})), 0)::BIGINT FROM essays"""

WORD_REPORT = f"""
WITH {_RANKED},
cells(line_no, a, b, c) AS (
    SELECT 0, 'RANK', 'WORD', 'COUNT'
    UNION ALL SELECT rank, rank::VARCHAR, word, occurrences::VARCHAR FROM ranked WHERE rank <= 50)
SELECT line_no, concat_ws('  ', {pad_cell("a", 5, True)}, {pad_cell("b", 30)}, {pad_cell("c", 8, True)}) AS line
FROM cells"""

ESSAY_TOTALS = f"""
SELECT essay_id, len({split_lines("body")}) AS lines,
       len([l FOR l IN {split_lines("body")} IF l = '']) AS empty_lines,
       len({extract_tokens("body")}) AS tokens, len({extract_words("body")}) AS words,
       len(list_distinct({extract_words("body")})) AS distinct_words
FROM essays"""

_PUNCTUATION = r"[^A-Za-z0-9''\x{4e00}-\x{9fff} \t\v\f]"
CLEANED_LINES = f"""
WITH {_LINES}
SELECT essay_id, line_no, lower(regexp_replace(line, '{_PUNCTUATION}', ' ', 'g')) AS line
FROM essay_line WHERE line <> ''"""

CASED_TOKEN_FREQUENCY = f"""
SELECT token, count(*) AS occurrences, count(DISTINCT essay_id) AS essays
FROM (SELECT essay_id, unnest({extract_tokens("body")}) AS token FROM essays) GROUP BY token"""

WORD_FREQUENCY_RANKING = f"WITH {_RANKED} SELECT * FROM ranked"

WORD_TFIDF = f"""
WITH {ESSAY_WORDS}
SELECT essay_id, word, count(*) AS occurrences, count(*) OVER (PARTITION BY word) AS essays,
       count(*) / sum(count(*)) OVER (PARTITION BY essay_id)
       * ln((SELECT count(DISTINCT essay_id) FROM essay_word) / count(*) OVER (PARTITION BY word))
       AS weight
FROM essay_word GROUP BY essay_id, word"""

WORD_COLLOCATIONS = f"""
WITH {_PAIRS}
SELECT first_word, second_word, count(*) AS occurrences,
       count(*) * sum(count(*)) OVER () / (sum(count(*)) OVER (PARTITION BY first_word)
                                           * sum(count(*)) OVER (PARTITION BY second_word)) AS lift
FROM pair GROUP BY first_word, second_word QUALIFY count(*) >= 5"""

WORD_LINE_INDEX = f"""
WITH {_LINES}
SELECT word, essay_id, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS line_numbers
FROM (SELECT essay_id, line_no, unnest({extract_words("line")}) AS word FROM essay_line)
GROUP BY word, essay_id"""

WORD_FREQUENCY_SPECTRUM = f"""
WITH {ESSAY_WORDS}
SELECT occurrences, count(*) AS words, (sum(count(*)) OVER downward)::BIGINT AS words_at_least,
       sum(sum(occurrences)) OVER downward / (SELECT count(*) FROM essay_word) AS coverage
FROM frequency GROUP BY occurrences WINDOW downward AS (ORDER BY occurrences DESC)"""

VOCABULARY_GROWTH = f"""
WITH dated AS (SELECT {to_utc("saved_at")}::DATE AS day, body FROM essays WHERE saved_at NOT NULL),
used AS (SELECT day, unnest({extract_words("body")}) AS word FROM dated),
debut AS (SELECT min(day) AS day FROM used GROUP BY word)
SELECT day, count(*) AS essays,
       (SELECT count(*) FROM used WHERE used.day = dated.day) AS words,
       (SELECT count(DISTINCT word) FROM used WHERE used.day = dated.day) AS distinct_words,
       (SELECT count(*) FROM debut WHERE debut.day = dated.day) AS new_words,
       (SELECT count(*) FROM debut WHERE debut.day <= dated.day) AS vocabulary
FROM dated GROUP BY day"""

WORD_GRAPH_RANK = f"""
WITH RECURSIVE {_PAIRS},
link AS MATERIALIZED (
    SELECT word, other, count(*) AS weight, sum(count(*)) OVER (PARTITION BY word) AS strength
    FROM (FROM pair UNION ALL SELECT second_word, first_word FROM pair) AS p(word, other)
    WHERE word <> other GROUP BY word, other),
node AS MATERIALIZED (SELECT DISTINCT word, strength::BIGINT AS strength FROM link),
scored(step, word, score) AS (
    SELECT 0, word, 1 / (SELECT count(*) FROM node) FROM node
    UNION ALL
    SELECT step + 1, other,
           0.15 / (SELECT count(*) FROM node) + 0.85 * sum(score * weight / strength)
    FROM scored JOIN link USING (word) WHERE step < 20 GROUP BY step, other)
SELECT word, strength, score FROM scored JOIN node USING (word) WHERE step = 20"""

TEXT_TOTALS = f"""
SELECT coalesce(sum(len({split_lines("text")})), 0)::BIGINT AS total_lines,
       coalesce(sum(len({extract_tokens("text")})), 0)::BIGINT AS total_words
FROM documents"""

WORD_TOP50 = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, word, count(*) AS occurrences
FROM (SELECT unnest({extract_words("text")}) AS word FROM documents) GROUP BY word QUALIFY rank <= 50"""

WORD_TOP_PER_LANGUAGE = f"""
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word) AS rank, word,
       count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM (SELECT lang, unnest({extract_words("text")}) AS word FROM documents)
GROUP BY lang, word QUALIFY rank <= 50"""
