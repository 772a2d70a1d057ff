"""DuckDB reference queries that the plans in ``streams`` must match, regardless of batching."""

from fantally.plans.shared_sql import ESSAY_WORDS, POSTS, RANKING, RECORDS, to_utc

LIVE_MENTION_RANKING_JOB = f"WITH {RECORDS}, posts AS (FROM record), {POSTS} {RANKING}"

LIVE_MENTION_RANKING_RESTART = f"WITH {POSTS} {RANKING}"

LIVE_FEED_REPLAY_JOB = f"""
WITH {POSTS},
delivered AS (
    SELECT file_id, landed_at, count(*) AS posts, count(team) AS mentions
    FROM post JOIN listed USING (file_id)
    LEFT JOIN (SELECT post_no, team FROM mention) USING (post_no)
    GROUP BY file_id, landed_at),
batched AS (
    SELECT *, (row_number() OVER (ORDER BY landed_at, file_id) - 1)
              // least((count(*) OVER () + 4) // 5, 5000) AS batch_no
    FROM delivered)
SELECT file_id, 'replay_' || floor(epoch(landed_at))::BIGINT || '.csv' AS file_name, batch_no,
       posts, mentions, (sum(mentions) OVER (ORDER BY batch_no))::BIGINT AS total_mentions
FROM batched"""

STREAM_RANKING_ASOF = f"""
WITH {POSTS},
portioned AS (
    SELECT file_id,
           (row_number() OVER (ORDER BY landed_at, file_id) - 1) * 3 // count(*) OVER () AS portion
    FROM listed),
batches AS (
    SELECT portion AS last_portion, row_number() OVER (ORDER BY portion) - 1 AS batch
    FROM post JOIN portioned USING (file_id) GROUP BY portion)
SELECT batch, row_number() OVER (PARTITION BY batch ORDER BY count(*) DESC, team, country) AS rank,
       team, country, count(*) AS mentions
FROM mention JOIN portioned USING (file_id) JOIN batches ON portion <= last_portion
GROUP BY batch, team, country"""

STREAM_FEED_ARCHIVE = f"""
WITH {RECORDS}
SELECT file_id, file_name AS source_file, id, time_text, user_name, text, country
FROM record LEFT JOIN feed_files USING (file_id)"""

STREAM_POST_MENTIONS = f"""
WITH {POSTS},
numbered AS (
    SELECT post_no, team, arg_min(code, place) AS team_code,
           (row_number() OVER (PARTITION BY post_no ORDER BY min(place)))::INT AS mention_no
    FROM team_tag GROUP BY post_no, team)
SELECT file_id, id, time_text, user_name, mention_no, team, team_code, country
FROM post JOIN numbered USING (post_no)"""

_LEDGER = f"""{POSTS},
ledger AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY landed_at, file_id) AS file_no, file_id, team, country,
           count(*) AS delta,
           (sum(count(*)) OVER (PARTITION BY team, country ORDER BY landed_at, file_id))::BIGINT
           AS mentions
    FROM mention JOIN listed USING (file_id) GROUP BY landed_at, file_id, team, country)"""

STREAM_MENTION_LEDGER = f"WITH {_LEDGER} SELECT * EXCLUDE (file_no) FROM ledger"

STREAM_LEADER_CHANGES = f"""
WITH {_LEDGER},
moment AS (
    SELECT * FROM (SELECT DISTINCT country, file_no, file_id FROM ledger)
    JOIN (SELECT DISTINCT country, team FROM ledger) USING (country)),
leader AS (
    SELECT m.*, l.mentions FROM moment m ASOF JOIN ledger l
        ON m.country = l.country AND m.team = l.team AND m.file_no >= l.file_no
    QUALIFY row_number() OVER (
        PARTITION BY m.country, m.file_no ORDER BY mentions DESC, m.team) = 1)
SELECT country, file_id, team, mentions,
       lag(team) OVER (PARTITION BY country ORDER BY file_no) AS previous_team
FROM leader QUALIFY team IS DISTINCT FROM previous_team"""

STREAM_WATERMARKED_MENTIONS = f"""
WITH {POSTS},
timed AS (SELECT * FROM mention JOIN listed USING (file_id) WHERE posted_at <= landed_at),
mark AS (
    SELECT file_id, max(max(posted_at)) OVER (
               ORDER BY landed_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 1 HOUR AS watermark
    FROM timed GROUP BY landed_at, file_id)
SELECT date_trunc('hour', posted_at) AS hour_start, team,
       count(*) FILTER (watermark IS NULL OR posted_at >= watermark) AS on_time,
       count(*) FILTER (posted_at < watermark) AS late
FROM timed JOIN mark USING (file_id) GROUP BY 1, 2"""

STREAM_HOURLY_RANKING = f"""
WITH {POSTS}
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, team, country) AS rank,
       team, country, count(*) AS mentions
FROM (SELECT *, date_trunc('hour', posted_at) AS hour_start FROM mention WHERE posted_at NOT NULL)
GROUP BY hour_start, team, country"""

STREAM_TRENDING_HASHTAGS = f"""
WITH {POSTS},
windowed AS (
    SELECT hashtag, time_bucket(INTERVAL 15 MINUTE, posted_at) - to_minutes(unnest([0, 15, 30, 45]))
           AS window_start
    FROM holds JOIN post USING (post_no) WHERE posted_at NOT NULL)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, hashtag) AS rank,
       hashtag, count(*) AS posts
FROM windowed GROUP BY window_start, hashtag QUALIFY rank <= 10"""

STREAM_DEDUPLICATED_MENTIONS = f"""
WITH {POSTS}
SELECT team, country, count(*) AS mentions
FROM (SELECT DISTINCT time_text, user_name, text, written_country, team, country FROM mention)
GROUP BY team, country"""

STREAM_USER_SESSIONS = f"""
WITH {POSTS},
spaced AS (
    SELECT *, posted_at > lag(posted_at) OVER (PARTITION BY account ORDER BY posted_at)
              + INTERVAL 30 MINUTE AS after_silence
    FROM mention WHERE account NOT NULL AND posted_at NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY account ORDER BY posted_at)
              AS visit
    FROM spaced)
SELECT user_name, min(posted_at) AS session_start, max(posted_at) AS session_end,
       count(*) AS mentions, count(DISTINCT team) AS teams
FROM numbered GROUP BY user_name, visit"""

STREAM_WORD_FREQUENCY = f"""
WITH {ESSAY_WORDS}
SELECT word, count(*) AS occurrences, count(DISTINCT essay_id) AS essays,
       max({to_utc("saved_at")}) AS last_seen
FROM essay_word GROUP BY word"""
