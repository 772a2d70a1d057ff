"""Default lookup tables for the command-line jobs."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fantally.sources.tables import SCHEMAS

# The 48 national teams and their ISO 3166 codes. A tag is the name in lower case without spaces.
TEAM_CODES = {
    "Argentina": "AR",
    "Australia": "AU",
    "Belgium": "BE",
    "Brazil": "BR",
    "Cameroon": "CM",
    "Canada": "CA",
    "Chile": "CL",
    "Colombia": "CO",
    "Croatia": "HR",
    "Denmark": "DK",
    "Ecuador": "EC",
    "Egypt": "EG",
    "England": "GB",
    "France": "FR",
    "Germany": "DE",
    "Ghana": "GH",
    "Iran": "IR",
    "Ireland": "IE",
    "Italy": "IT",
    "Ivory Coast": "CI",
    "Jamaica": "JM",
    "Japan": "JP",
    "Jordan": "JO",
    "Mexico": "MX",
    "Morocco": "MA",
    "Netherlands": "NL",
    "New Zealand": "NZ",
    "Nigeria": "NG",
    "Norway": "NO",
    "Panama": "PA",
    "Paraguay": "PY",
    "Peru": "PE",
    "Poland": "PL",
    "Portugal": "PT",
    "Qatar": "QA",
    "Saudi Arabia": "SA",
    "Scotland": "GB",
    "Senegal": "SN",
    "Serbia": "RS",
    "South Korea": "KR",
    "Spain": "ES",
    "Sweden": "SE",
    "Switzerland": "CH",
    "Tunisia": "TN",
    "Turkey": "TR",
    "Ukraine": "UA",
    "United States": "US",
    "Uruguay": "UY",
}

# Text templates for synthetic posts, by tone.
TEMPLATES_BY_TONE = {
    "praise": (
        "Could watch {team} pass it around all night #matchday #{tag}",
        "Still hoarse from that {team} winner, what a finish #{tag}",
        'The radio just called {team} "unplayable", quite right #{tag}',
        "#{tag} Every tackle won, every run tracked. Bravo {team}!",
    ),
    "criticism": (
        "Ninety minutes and not one idea from {team} #matchday #{tag}",
        "Somebody tell {team} that the goal is the white frame #{tag}",
        "Paid good money to see {team} stand still, never again #{tag}",
    ),
    "neutral": (
        "Line-up for {team} is out, two changes #matchday #{tag}",
        "Gates open at five for the {team} tie #{tag}",
        "#{tag} {team} switch ends after winning the toss",
        "Four minutes added on, {team} with the throw #{tag}",
    ),
}


def teams(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load the team lookup ``(tag, name, code)`` from Parquet at ``path``, or use the defaults."""
    if path:
        return spark.read.schema(SCHEMAS["teams"]).parquet(path)
    tags = [name.lower().replace(" ", "") for name in TEAM_CODES]
    columns = {"tag": tags, "name": list(TEAM_CODES), "code": list(TEAM_CODES.values())}
    return spark.createDataFrame(pa.table(columns))


def templates(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load post templates ``(template_id, tone, wording)`` from ``path``, or use the defaults."""
    if path:
        return spark.read.schema(SCHEMAS["post_templates"]).parquet(path)
    tones, texts = zip(
        *(
            (tone, text)
            for tone in TEMPLATES_BY_TONE
            for text in TEMPLATES_BY_TONE[tone]
        )
    )
    columns = {"template_id": range(len(tones)), "tone": tones, "wording": texts}
    return spark.createDataFrame(pa.table(columns))
