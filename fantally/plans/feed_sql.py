"""DuckDB reference queries for the plans in ``feed``."""

from fantally.plans.shared_sql import POSTED_AT, RECORDS, parse_csv_fields, to_utc

_ODD_QUOTES = """(length(line) - length(replace(line, '"', ''))) % 2 = 1"""


def _replace_line_breaks(column: str) -> str:
    return f"nullif(replace(replace({column}, chr(13), ' '), chr(10), ' '), '') AS {column}"


FEED_CSV_INGEST = f"""
WITH {RECORDS}
SELECT file_id, line_no, id, time_text, user_name, text, country,
       CASE WHEN {_ODD_QUOTES} THEN 'quote' WHEN len(fields) < 5 THEN 'short'
            WHEN len(fields) > 5 THEN 'long' WHEN fields[1] NOT NULL AND id IS NULL THEN 'bad_id'
       END AS problem
FROM record"""

FEED_CSV_EXPORT = f"""
SELECT id, {_replace_line_breaks("time_text")}, {_replace_line_breaks("user_name")}, {_replace_line_breaks("text")},
       {_replace_line_breaks("country")}
FROM posts"""

FEED_RECORD_RECOVERY = rf"""
WITH unmarked AS (
    SELECT file_id, line_no, if(line[1] = chr(65279), line[2:], line) AS line FROM feed_lines),
kinded AS (
    SELECT *, {_ODD_QUOTES} AS odd,
           list_sort(string_split(line, ',')) = ['country', 'id', 'text', 'timestamp', 'user']
           AS is_header
    FROM unmarked),
placed AS (
    SELECT *, count(*) FILTER (NOT odd) OVER in_file AS run,
           lead(if(odd, line, NULL)) OVER in_file AS next_odd_line,
           coalesce(last_value(if(is_header, line, NULL) IGNORE NULLS) OVER in_file,
                    'id,timestamp,user,text,country') AS header
    FROM kinded WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)),
started AS (
    SELECT *, odd AND next_odd_line NOT NULL AS joined FROM placed
    QUALIFY NOT odd OR row_number() OVER (PARTITION BY file_id, run, odd ORDER BY line_no) % 2 = 1),
repaired AS (
    SELECT file_id, line_no, string_split(header, ',') AS names,
           {parse_csv_fields("if(joined, line || chr(10) || next_odd_line, line)")} AS fields,
           CASE WHEN joined THEN 'joined'
                WHEN header <> 'id,timestamp,user,text,country' THEN 'reordered'
                WHEN line_no = 1 THEN 'headerless' END AS repair
    FROM started WHERE NOT is_header AND replace(line, ' ', '') <> '')
SELECT file_id, line_no, repair,
       try_cast(regexp_extract(fields[list_position(names, 'id')], '^[+-]?\d+$') AS INT) AS id,
       fields[list_position(names, 'timestamp')] AS time_text,
       fields[list_position(names, 'user')] AS user_name,
       fields[list_position(names, 'text')] AS text,
       fields[list_position(names, 'country')] AS country
FROM repaired WHERE repair NOT NULL"""

FEED_TIME_NORMALIZE = f"""
SELECT *, epoch_ms(date_trunc('millisecond', posted_at)) AS epoch_ms,
       replace(strftime(posted_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS iso_utc
FROM (SELECT file_id, id, time_text, {POSTED_AT} AS posted_at FROM posts)"""

_LEADING_ID = r'^(\d{1,9}|"\d{1,9}"),'
FEED_FILE_AUDIT = f"""
WITH checked AS (
    SELECT *, replace(line, ' ', '') = '' AS blank, line_no <> 1 AND NOT blank AS is_data,
           if(is_data, try_cast(trim(regexp_extract(line, '{_LEADING_ID}', 1), '"') AS BIGINT),
              NULL) AS id
    FROM feed_lines)
SELECT file_id,
       bool_or(line_no = 1 AND if(line[1] = chr(65279), line[2:], line)
                               = 'id,timestamp,user,text,country') AS header_ok,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (line_no <> 1 AND blank) AS blank_lines,
       count(*) FILTER (is_data AND {_ODD_QUOTES}) AS odd_quote_lines,
       count(id) - count(DISTINCT id) AS repeated_ids,
       coalesce(max(id), 0) - count(DISTINCT nullif(id, 0)) AS missing_ids
FROM checked GROUP BY file_id"""

_STAMPED = r"(?s)^(.+)_(\d{1,10})\.csv$"
_PRODUCER = f"coalesce(nullif(regexp_extract(file_name, '{_STAMPED}', 1), ''), '--')"
FEED_PRODUCER_HEALTH = f"""
WITH delivery AS (
    SELECT file_name, {_PRODUCER} AS producer,
           try_cast(regexp_extract(file_name, '{_STAMPED}', 2) AS BIGINT) AS stamp,
           epoch(date_trunc('second', {to_utc("landed_at")}))::BIGINT AS landed,
           (SELECT count(*) FROM posts WHERE posts.file_id = feed_files.file_id) AS posts
    FROM feed_files),
spaced AS (
    SELECT *, landed - lag(landed) OVER (PARTITION BY producer ORDER BY landed) AS gap
    FROM delivery)
SELECT producer, count(*) AS files, count(*) - count(DISTINCT file_name) AS name_clashes,
       sum(posts)::BIGINT AS posts, max(gap) AS longest_gap_seconds,
       max(landed - stamp) AS longest_delay_seconds
FROM spaced GROUP BY producer"""

FEED_REJECTS = f"""
SELECT {_PRODUCER} AS producer, problem, count(*) AS lines, count(DISTINCT file_id) AS files,
       count(*) / sum(count(*)) OVER (PARTITION BY producer) AS share
FROM ({FEED_CSV_INGEST}) LEFT JOIN feed_files USING (file_id)
GROUP BY producer, problem QUALIFY problem NOT NULL"""

FEED_REDELIVERED_FILES = """
WITH content AS (
    SELECT file_id, list_sort(list((id, time_text, user_name, text, country))) AS records
    FROM posts GROUP BY file_id)
SELECT file_id,
       first(file_id) OVER (PARTITION BY records ORDER BY landed_at NULLS LAST, file_id)
       AS original_file_id,
       len(records) AS posts
FROM content LEFT JOIN feed_files USING (file_id) QUALIFY file_id <> original_file_id"""

FEED_REDELIVERY_COMPACTION = f"""
SELECT time_text, user_name, text, country,
       first(file_id ORDER BY landed_at NULLS LAST, file_id) AS first_file_id,
       min({to_utc("landed_at")})::DATE AS landed_day, count(*) AS copies
FROM posts LEFT JOIN feed_files USING (file_id) GROUP BY time_text, user_name, text, country"""
