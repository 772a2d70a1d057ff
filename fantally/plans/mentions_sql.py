"""DuckDB SQL equivalents of the plans in ``mentions``."""

from fantally.plans.shared_sql import (
    HASHTAG_PATTERN,
    HOUR_MICROS,
    POSTS,
    RANKING,
    ascii_lower,
    ascii_upper,
    pad_cell,
    extract_words,
)

_POST_WORDS = extract_words(f"regexp_replace(text, '{HASHTAG_PATTERN}', ' ', 'g')")
_FOLDED = f"folded AS MATERIALIZED (SELECT post_no, {ascii_lower('text')} AS haystack FROM post)"


def _contains_term(excluded_prefix_chars: str) -> str:
    pattern = rf"'(^|[^{excluded_prefix_chars}])' || regexp_escape(needle) || '(\W|$)'"
    return f"CASE WHEN contains(haystack, needle) THEN regexp_matches(haystack, {pattern}) END"


POST_FIRST_MENTION = f"""
WITH {POSTS}
SELECT file_id, id, time_text, user_name, text, '#' || spelling AS matched_hashtag, team, country
FROM mention"""

MENTION_RANKING_BACKFILL = f"WITH {POSTS} {RANKING}"

MENTION_REPORT = f"""
WITH {POSTS},
cells(line_no, a, b, c, d) AS (
    SELECT 0, 'RANK', 'TEAM', 'COUNTRY', 'MENTIONS'
    UNION ALL SELECT rank, rank::VARCHAR, team, country, printf('%,d', mentions) FROM ({RANKING}))
SELECT line_no, concat_ws('  ', {pad_cell("a", 4, True)}, {pad_cell("b", 18)}, {pad_cell("c", 8)},
                          {pad_cell("d", 10, True)}) AS line
FROM cells
UNION ALL SELECT 1, '(no mentions yet)' WHERE NOT EXISTS (FROM mention)"""

MENTION_STATE_MERGE = f"""
WITH {POSTS},
saved AS (
    SELECT team, coalesce(nullif(country, ''), '--') AS country, sum(mentions)::BIGINT AS n
    FROM mention_state GROUP BY 1, 2),
fresh AS (SELECT team, country, count(*) AS n FROM mention GROUP BY ALL)
SELECT coalesce(s.team, f.team) AS team, coalesce(s.country, f.country) AS country,
       coalesce(s.n, 0) AS prior, coalesce(f.n, 0) AS delta, prior + delta AS mentions
FROM saved s FULL JOIN fresh f ON s.team = f.team AND s.country = f.country"""

MENTION_RANK_MOVEMENT = f"""
SELECT row_number() OVER (ORDER BY mentions DESC, team NULLS FIRST, country) AS rank,
       team, country, delta, mentions,
       if(prior > 0, row_number() OVER (ORDER BY prior DESC, team NULLS FIRST, country), NULL)
       AS prior_rank,
       prior_rank - rank AS places_gained
FROM ({MENTION_STATE_MERGE})"""

MENTION_ALL_TAGS_RANKING = f"""
WITH {POSTS}
SELECT row_number() OVER (ORDER BY count(DISTINCT post_no) DESC, team, country) AS rank,
       team, country, count(DISTINCT post_no) AS mentions, count(*) AS hashtags
FROM post JOIN team_tag USING (post_no) GROUP BY team, country"""

MENTION_COUNTRY_FALLBACK = f"""
WITH {POSTS}
SELECT team, coalesce(nullif(written_country, ''), code) AS country, count(*) AS mentions,
       count(*) FILTER (coalesce(written_country, '') = '') AS filled_in
FROM mention GROUP BY 1, 2"""

COUNTRY_VALIDATED_RANKING = f"""
WITH {POSTS},
tidied AS (SELECT *, {ascii_upper("trim(written_country, ' ')")} AS tidy FROM mention),
checked AS (
    SELECT team, written_country,
           CASE WHEN coalesce(tidy, '') IN ('', '--') THEN '--'
                WHEN tidy IN (SELECT code FROM teams) THEN tidy ELSE '??' END AS country
    FROM tidied)
SELECT row_number() OVER (ORDER BY count(*) DESC, country) AS rank, country, count(*) AS mentions,
       count(DISTINCT team) AS teams, count(DISTINCT written_country) AS spellings
FROM checked GROUP BY country"""

COUNTRY_TOP_TEAMS = f"""
WITH {POSTS}
SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, team) AS rank, team,
       count(*) AS mentions, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM mention GROUP BY country, team QUALIFY rank <= 3"""

MENTION_SUBTOTALS = f"""
WITH {POSTS}
SELECT ['team_country', 'team', 'country', 'total'][grouping(team, country) + 1] AS level,
       team, country, count(*) AS mentions, count(DISTINCT account) AS users
FROM mention GROUP BY CUBE (team, country)"""

TEAM_DAILY_STANDINGS = f"""
WITH {POSTS},
daily AS (
    SELECT posted_at::DATE AS day, team, count(*) AS mentions
    FROM mention WHERE posted_at NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, mentions / sum(mentions) OVER (PARTITION BY day) AS share,
           row_number() OVER (PARTITION BY day ORDER BY mentions DESC, team) AS rank
    FROM daily)
SELECT t.*, y.rank AS previous_rank
FROM ranked t LEFT JOIN ranked y ON y.team = t.team AND y.day = t.day - 1"""

TEAM_MENTION_SPIKES = f"""
WITH {POSTS},
hourly AS (
    SELECT team, date_trunc('hour', posted_at) AS hour_start, count(*) AS mentions
    FROM mention WHERE posted_at NOT NULL GROUP BY ALL)
SELECT h.team, h.hour_start, h.mentions, coalesce(sum(b.mentions), 0) / 24 AS baseline
FROM hourly h LEFT JOIN hourly b ON b.team = h.team
    AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR AND b.hour_start < h.hour_start
GROUP BY h.team, h.hour_start, h.mentions
HAVING h.mentions >= 10 AND 8 * h.mentions >= coalesce(sum(b.mentions), 0)"""

MENTION_RANKING_HISTORY = f"""
WITH {POSTS}
SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, team, country) AS rank,
       team, country, count(*) FILTER (landed_at::DATE = day) AS delta, count(*) AS mentions
FROM mention JOIN listed USING (file_id)
JOIN (SELECT DISTINCT landed_at::DATE AS day FROM listed) ON landed_at::DATE <= day
GROUP BY day, team, country"""

TEAM_TOP_USERS = f"""
WITH {POSTS}, total AS (SELECT team, count(*) AS posts FROM mention GROUP BY team)
SELECT team, row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, user_name) AS rank,
       user_name, count(*) AS mentions, count(*) / min(posts) AS share
FROM mention JOIN total USING (team) WHERE account NOT NULL
GROUP BY team, user_name QUALIFY rank <= 10"""

USER_TEAM_LOYALTY = f"""
WITH {POSTS},
followed AS (
    SELECT user_name, team, count(*) OVER (PARTITION BY user_name, team) AS of_team,
           lag(team) OVER (PARTITION BY user_name ORDER BY posted_at, team) AS previous
    FROM mention WHERE account NOT NULL AND posted_at NOT NULL)
SELECT user_name, count(*) AS mentions, count(DISTINCT team) AS teams,
       first(team ORDER BY of_team DESC, team) AS favourite, max(of_team) / count(*) AS loyalty,
       count(*) FILTER (team <> previous) AS switches
FROM followed GROUP BY user_name"""

TEAM_FAN_RETENTION = f"""
WITH {POSTS},
active AS (
    SELECT team, account, posted_at::DATE AS day,
           min(posted_at::DATE) OVER (PARTITION BY team, account) AS first_day
    FROM mention WHERE account NOT NULL AND posted_at NOT NULL),
cohort AS (SELECT team, first_day, count(DISTINCT account) AS members FROM active GROUP BY ALL)
SELECT team, first_day, (day - first_day)::INT AS days_after, count(DISTINCT account) AS users,
       count(DISTINCT account) / min(members) AS retained
FROM active JOIN cohort USING (team, first_day) GROUP BY 1, 2, 3"""

FLOOD_ADJUSTED_RANKING = f"""
WITH {POSTS},
judged AS (
    SELECT team, account NOT NULL AND 10 < count(*) OVER (
               PARTITION BY account ORDER BY epoch_us(posted_at)
               RANGE BETWEEN {HOUR_MICROS - 1} PRECEDING AND CURRENT ROW) AS floods
    FROM mention WHERE posted_at NOT NULL),
counted AS (
    SELECT team, count(*) FILTER (NOT floods) AS mentions, count(*) FILTER (floods) AS flooded
    FROM judged GROUP BY team)
SELECT row_number() OVER (ORDER BY mentions DESC, team) AS rank, * FROM counted"""

TEAM_AUDIENCE_OVERLAP = f"""
WITH {POSTS},
audience AS (
    SELECT team, account, count(*) OVER (PARTITION BY team) AS users
    FROM mention WHERE account NOT NULL GROUP BY team, account)
SELECT a.team AS team_a, b.team AS team_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS overlap
FROM audience a JOIN audience b ON a.account = b.account AND a.team < b.team GROUP BY 1, 2, 3, 4"""

TEAM_CO_MENTIONS = f"""
WITH {POSTS},
tagging AS (
    SELECT team, post_no, count(*) OVER (PARTITION BY team) AS posts
    FROM team_tag GROUP BY team, post_no)
SELECT a.team AS team_a, b.team AS team_b, count(*) AS posts,
       count(*) / (min(a.posts) + min(b.posts) - count(*)) AS overlap
FROM tagging a JOIN tagging b ON a.post_no = b.post_no AND a.team < b.team GROUP BY 1, 2"""

TEAM_TOP_WORDS = f"""
WITH {POSTS}
SELECT team, row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, word) AS rank, word,
       count(*) AS occurrences
FROM (SELECT team, unnest({_POST_WORDS}) AS word FROM mention)
GROUP BY team, word QUALIFY rank <= 50"""

TEAM_DISTINCTIVE_WORDS = f"""
WITH {POSTS},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY team) AS team_size, count(*) OVER () AS feed_size
    FROM mention),
counted AS (
    SELECT team, word, team_size, feed_size, count(*) AS posts,
           (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS all_posts
    FROM (SELECT team, team_size, feed_size, unnest(list_distinct({_POST_WORDS})) AS word
          FROM sized)
    GROUP BY 1, 2, 3, 4)
SELECT team, word, posts, all_posts, (posts / team_size) / (all_posts / feed_size) AS lift
FROM counted WHERE posts >= 5 AND posts * feed_size >= 2 * all_posts * team_size"""

TEMPLATED_POST_CAMPAIGNS = f"""
WITH {POSTS}
SELECT replace(regexp_replace(text, '{HASHTAG_PATTERN}', '#', 'g'), team, '{{team}}') AS wording,
       count(*) AS posts, count(DISTINCT account) AS users, count(DISTINCT team) AS teams
FROM mention GROUP BY 1 HAVING count(DISTINCT account) >= 5 AND count(DISTINCT team) >= 3"""

TEMPLATE_TONE_COUNTS = """
WITH rendering AS (
    SELECT replace(replace(wording, '{team}', name), '{tag}', tag) AS text, name AS team, tone
    FROM post_templates, teams
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY template_id, tag) = 1)
SELECT team, tone, count(*) AS posts, count(*) / sum(count(*)) OVER (PARTITION BY team) AS share
FROM posts JOIN rendering USING (text) GROUP BY team, tone"""

_NOT_A_WORD = r"\w"
WATCH_TERM_MENTIONS = f"""
WITH {POSTS}, {_FOLDED},
sought AS MATERIALIZED (
    SELECT term_id, {ascii_lower("term")} AS needle FROM watch_terms WHERE term <> ''),
hit AS (SELECT term_id, count(*) AS n FROM folded, sought WHERE {_contains_term(_NOT_A_WORD)} GROUP BY 1)
SELECT term_id, term, name AS team, coalesce(n, 0) AS posts
FROM watch_terms LEFT JOIN hit USING (term_id) LEFT JOIN teams USING (tag)"""

UNTAGGED_TEAM_NAMES = f"""
WITH {POSTS}, {_FOLDED},
sought AS MATERIALIZED (SELECT tag AS hashtag, {ascii_lower("name")} AS needle FROM teams),
hit AS MATERIALIZED (SELECT post_no, hashtag FROM folded, sought WHERE {_contains_term(_NOT_A_WORD + "#")})
SELECT name AS team,
       (SELECT count(*) FROM holds WHERE hashtag = tag) AS tagged,
       (SELECT count(*) FROM hit WHERE hashtag = tag) AS named,
       (SELECT count(*) FROM (FROM hit EXCEPT FROM holds) WHERE hashtag = tag) AS named_only
FROM teams"""

HASHTAG_RANKING = f"""
WITH {POSTS},
usual AS (
    SELECT hashtag, spelling FROM occurrence GROUP BY hashtag, spelling
    QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY count(*) DESC, spelling) = 1)
SELECT row_number() OVER (ORDER BY count(*) DESC, hashtag) AS rank, hashtag, spelling, name AS team,
       count(*) AS posts, count(DISTINCT account) AS users
FROM holds JOIN post USING (post_no) JOIN usual USING (hashtag) LEFT JOIN teams ON hashtag = tag
GROUP BY hashtag, spelling, name"""

HASHTAG_NEAR_MISSES = rf"""
WITH {POSTS},
glued AS (
    SELECT DISTINCT post_no, lower(unnest(regexp_extract_all(text, '\b#(\w+)', 1))) AS form
    FROM post)
SELECT name AS team, 'glued' AS kind, form, count(*) AS posts
FROM glued JOIN teams ON form = tag GROUP BY name, form
UNION ALL
SELECT arg_max(name, length(tag)), 'extended', hashtag, count(DISTINCT post_no)
FROM holds JOIN teams ON starts_with(hashtag, tag) AND tag <> ''
WHERE hashtag NOT IN (SELECT tag FROM teams) GROUP BY hashtag"""

HASHTAG_ALIAS_CANDIDATES = f"""
WITH {POSTS},
counted AS (
    SELECT hashtag, team, (sum(count(*)) OVER (PARTITION BY hashtag))::BIGINT AS posts,
           count(*) AS team_posts
    FROM holds JOIN mention USING (post_no) WHERE hashtag NOT IN (SELECT tag FROM teams)
    GROUP BY hashtag, team)
SELECT *, team_posts / posts AS share
FROM counted WHERE posts >= 5 AND 5 * team_posts >= 4 * posts"""

_LINKS = f"""{POSTS},
node AS MATERIALIZED (SELECT DISTINCT hashtag FROM holds),
link AS MATERIALIZED (
    SELECT a.hashtag, b.hashtag AS other, count(*) AS posts
    FROM holds a JOIN holds b ON a.post_no = b.post_no AND a.hashtag <> b.hashtag GROUP BY 1, 2)"""

HASHTAG_COMPONENTS = f"""
WITH RECURSIVE {_LINKS},
reaches(origin, hashtag) AS (
    SELECT hashtag, hashtag FROM node
    UNION
    SELECT origin, other FROM reaches JOIN link USING (hashtag) WHERE posts >= 2 AND origin < other)
SELECT hashtag, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reaches GROUP BY hashtag"""

HASHTAG_NEAREST_TEAM = f"""
WITH RECURSIVE {_LINKS},
reached(hashtag, hops, names) USING KEY (hashtag) AS (
    SELECT tag, 0, [name] FROM teams
    UNION ALL
    SELECT other, min(hops) + 1, list_distinct(flatten(list(names)))
    FROM reached JOIN link USING (hashtag)
    WHERE other NOT IN (SELECT hashtag FROM recurring.reached) GROUP BY other)
SELECT hashtag, hops, list_min(names) AS team, coalesce(len(names), 0) AS nearest_teams
FROM node LEFT JOIN reached USING (hashtag)"""
