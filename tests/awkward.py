"""Small tables of the edge cases most likely to break an analysis.

All posts, accounts and essays here are synthetic, and the malformed data is intentional.
"""

import csv
import io
import random
from datetime import datetime, timedelta, timezone

from fantally.sources.feed_csv import HEADER

START_TIME = datetime(2025, 3, 8, 22, tzinfo=timezone.utc)
UNLISTED_FILE_ID = 99

TEAMS = [
    ("arl", "Arl", "AR"),
    ("arland", "Arland", "AR"),
    ("kite", "Kite Isles and the Far Shoals", "KI"),
    ("ile", "Île 😀", "IL"),
    ("zed_9", "Zed (B)", "ZE"),
    ("zeds", "Zed (B)", "ZS"),
    ("silent", "Silent", "SI"),
    ("Upper", "Upper", "UP"),
    ("a.b", 'Dot "A\\B"', "DO"),
    ("", "Tagless", "TA"),
]

TEXTS = [
    None,
    "",
    " ",
    "#",
    "##arl",
    "#arl#kite",
    "go#arl",
    "#arlfans",
    "(#ARL)",
    "é#Arland",
    "#arlé",
    "#arl_",
    "#other #kite #arl #KITE",
    "#\N{KELVIN SIGN}ite #İle",
    "#zed_9 #zeds",
    "#Upper #a.b",
    'she said "no", twice \\ #ile',
    "line\nbreak\r\n#arl\ttab",
    "null",
    "  padded #arl  ",
    '"',
    "中文#kite中文 abc中文",
    "Arland beat ARL, not Arlo",
    "#Arl Arl arl_",
    "île 😀 and Île 😀 #ile",
    "Zed (B)! c++ costs $AR, \\E too",
    "Well played Arl #arl",
    "Well played Arl #arl ",
    "Arland, Arland! #arland #arland",
    "#lone",
    "#far #farther",
    "#far #farther",
    "#near #far",
    "#near #kite #arl",
    "#x #y #z",
    "#y #z",
    "#z #x #w",
    "nul\0byte #arl",
    "\N{BYTE ORDER MARK}#arl",
    "next\x85line\N{LINE SEPARATOR}#kite",
    "long " * 3000 + "#ile",
]

TIMES = [
    None,
    "",
    "yesterday",
    "2025-03-08T22:00:00",
    "2025-03-08 22:00:00Z",
    "2025-02-30T00:00:00Z",
    "2025-03-08T24:00:00Z",
    "2025-03-08T23:59:60Z",
    "2025-03-08T22:00:00+18:00",
    "2025-03-08T22:00:00+18:01",
    "2025-03-08T22:00:00+05:60",
    "2025-03-08T22:00:00-00:00",
    "2025-03-08T22:00:00.5Z",
    "2025-03-08T22:00:00.1234567Z",
    "2025-03-08T22:00:00.Z",
    "2025-03-08T22:00:00Z\n",
    " 2025-03-08T22:00:00Z",
    "1969-12-31T23:59:59.999999Z",
    "1970-01-01T00:00:00+00:00",
    "2024-02-29T23:30:00-03:30",
    "1500-03-01T00:00:00Z",
    "2999-01-01T00:00:00Z",
    "２025-03-08T22:00:00Z",
]

COUNTRIES = [
    "AR",
    "AR",
    "AR",
    "KI",
    "IL",
    None,
    "",
    " ",
    "--",
    "ar",
    " AR ",
    "kı",
    "😀",
    "￮",
]
USERS = [None, "", " ", "Ann", "ann", "bo", "cy", "di", "ed", "flo", "😀", "￮"]

BODIES = [
    None,
    "",
    "\n",
    "\r\n\r\n",
    " \t\n",
    "one",
    "one\n",
    "a\r\nb\rc\n\nd\n",
    "a\n\rb",
    "' '' don't",
    "The the THE, the; The!",
    "abc中文 中文abc 中 文",
    "café naïve it’s well-known under_score",
    "\N{BYTE ORDER MARK}ﬁne Ｆｕｌｌ ½ ㎏ ¨x a¨b",
    "\N{KELVIN SIGN}elvin İstanbul aΣ aΣb ẞ1",
    "v\vtab f\ffeed no\N{NO-BREAK SPACE}break next\x85line",
    "😀 x😀y",
    "...",
    "z" * 45,
    "ping pong " * 400,
    "same same same same same same same",
]

RAW_LINES = [
    "",
    "   ",
    "\t",
    HEADER,
    "1",
    "1,t",
    ",,,,",
    '"","","","",""',
    "2,t,u,#arl,AR,extra",
    '"3","t","u","#kite, ""yes""","KI"',
    '4,t,u,"cut #arl',
    'in two",AR',
    '5,t,u,"',
    '5,t,u,"""',
    '6,t,u,bare "quote" #ile,IL',
    '7,t,u,"back\\",\\',
    " 8 , t , u , #arl , AR ",
    "+9,t,u,#arl,",
    "-0,t,u,#arl,AR",
    "007,t,u,#arl,AR",
    "0,t,u,#arl,AR",
    "2147483647,t,u,#zeds,ZS",
    "2147483648,t,u,#zeds,ZS",
    "1.0,t,u,#arl,AR",
    "１,t,u,#arl,AR",
    "#arl,t,u,#arl,null",
    "999999999,t,u,x,AR",
    '"12,t,u,#arl,AR',
    "13,t,u,nul\0byte #arl,AR",
    "\N{BYTE ORDER MARK}14,t,u,#kite,KI",
    "15,t,u," + "long " * 3000 + "#ile,IL",
]

FILE_NAMES = [
    "north_1741471000.csv",
    "north_1741471000.csv",
    "North_1741471001.csv",
    "a_b_7.csv",
    "_5.csv",
    "north_12345678901.csv",
    "north_1741471000.CSV",
    "notes.txt",
    "--_9.csv",
    "north_1741999999.csv",
]

TERMS = [
    "arl",
    "ARL",
    "Arland",
    "#arl",
    "Zed (B)",
    "c++",
    "$AR",
    "\\E",
    "île",
    "Île 😀",
    "中文",
    " ",
    ",",
    "played arl",
    "line\nbreak",
    "absent",
    "k",
    "",
    None,
]

TEMPLATES = [
    (3, "praise", "Well played {team} #{tag}"),
    (1, "neutral", "Well played Arl #{tag}"),
    (2, "criticism", "{team}, {team}! #{tag} #{tag}"),
    (4, "neutral", "null"),
]

SAVED_COUNTS = [
    ("Arl", "AR", 2**40),
    ("Arl", "AR", 1),
    ("Arl", None, 2),
    ("Arl", "", 3),
    ("Arl", "--", None),
    (None, "AR", 4),
    (None, "AR", 4),
    (None, None, None),
    ("Gone", "XX", 0),
    ("", " ", 5),
]


def build_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table."""
    rng = random.Random(11)
    posts = _generate_posts(rng)
    return {
        "teams": TEAMS,
        "posts": posts,
        "feed_files": _files(rng),
        "feed_lines": _generate_feed_lines(posts),
        "mention_state": SAVED_COUNTS,
        "post_templates": TEMPLATES,
        "watch_terms": [
            (index, term, rng.choice(["arl", "kite", "unknown", None]))
            for index, term in enumerate(TERMS)
        ],
        "tone_labels": [
            (index - 7, text, rng.choice(["praise", "neutral", "Neutral", "", None]))
            for index, text in enumerate(TEXTS * 2)
        ],
        "essays": _generate_essays(rng),
        "documents": [
            (index, body, rng.choice(["en", "EN", "", None]))
            for index, body in enumerate(BODIES * 2)
        ],
    }


def _files(rng: random.Random) -> list[tuple]:
    """Generate feed files whose arrival times include ties, skip a day and are not in id order."""
    hours = [0, 0, 1, 2, 2, 3, 5, 26, 27, 75]
    files = [
        (
            file_id,
            rng.choice(FILE_NAMES),
            START_TIME + timedelta(hours=rng.choice(hours)),
        )
        for file_id in range(-1, 24)
    ]
    same_second = START_TIME + timedelta(hours=5, milliseconds=300)
    return [*files, (30, "twin_1.csv", same_second), (31, "twin_2.csv", same_second)]


def _generate_posts(rng: random.Random) -> list[tuple]:
    def make_post(
        time_text: str | None, text: str | None, user: str | None = None
    ) -> tuple:
        file_id = rng.choice([*range(-1, 18), UNLISTED_FILE_ID])
        post_id = rng.choice([None, 1, 2, 3, -4, 2**40])
        user = user or rng.choice(USERS)
        return file_id, post_id, time_text, user, text, rng.choice(COUNTRIES)

    def random_boundary_time(steps: int) -> str:
        """Return a time within a microsecond of a five-minute mark, to test window boundaries."""
        minutes = 5 * rng.randrange(-24, steps)
        micros = rng.choice([0, 0, 0, 1, -1])
        return (
            START_TIME + timedelta(minutes=minutes, microseconds=micros)
        ).isoformat()

    def random_mention_text() -> str:
        tag, name, _ = rng.choice(TEAMS[:6])
        return f"Up {name} #{tag} {rng.choice(['', f'#go{tag} {tag}ish', '#cup'])}"

    posts = [make_post(random_boundary_time(400), text) for text in TEXTS]
    posts += [make_post(time_text, random_mention_text()) for time_text in TIMES]
    posts += [
        make_post(random_boundary_time(400), random_mention_text()) for _ in range(200)
    ]
    posts += [
        make_post(random_boundary_time(120), random_mention_text(), "ticker")
        for _ in range(130)
    ]
    duplicates = posts[-40:] + [
        (rng.randrange(18), *row[1:]) for row in posts[-160:-100]
    ]
    posts += duplicates + [(3, None, None, None, None, None)] * 2
    file_records = [row[1:] for row in posts if row[0] == 3]
    redelivered = [(30, *record) for record in reversed(file_records)]
    redelivered += [(UNLISTED_FILE_ID + 1, *record) for record in file_records]
    return posts + redelivered + [(31, *record) for record in file_records[:-1]]


def _generate_feed_lines(posts: list[tuple]) -> list[tuple]:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(row[1:] for row in posts[-200:])
    valid_lines = buffer.getvalue().splitlines()
    files = {
        18: [HEADER, *RAW_LINES],
        19: ["\N{BYTE ORDER MARK}" + HEADER, *valid_lines[:100]],
        20: valid_lines[100:150],
        21: [HEADER],
        22: ["", *valid_lines[150:160]],
        -5: ["id,user,timestamp,text,country", *valid_lines[160:]],
    }
    lines = [
        (file, n, line) for file in files for n, line in enumerate(files[file], start=1)
    ]
    return [*lines, (23, 7, "1,t,u,no first line #kite,KI")]


def _generate_essays(rng: random.Random) -> list[tuple]:
    def random_body() -> str:
        words = [f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(120))]
        return "".join(word + rng.choice("     ,\n\r") for word in words)

    timestamps = [
        None,
        *(START_TIME + timedelta(hours=hours) for hours in (0, 2, 3, 50, -500_000)),
    ]
    bodies = [*BODIES, *BODIES[7:12], *(random_body() for _ in range(25))]
    essays = [
        (index - 3, rng.choice(["a", "A", "", None]), rng.choice(timestamps), body)
        for index, body in enumerate(bodies)
    ]
    return [*essays, (1000, "wordless", START_TIME + timedelta(days=9), "...")]
