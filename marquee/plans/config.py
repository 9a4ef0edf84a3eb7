"""Film-specific key lists and policies, kept as data so the operators stay generic."""

from __future__ import annotations

# A record is a film when it has one of these director keys...
DIRECTOR_KEYS = ["Director", "Directed by"]
# ...and a film-database link...
LINK_KEY = "imdb_link"
# ...and no episode count (television pages carry one, sometimes null).
EPISODES_KEY = "No. of episodes"

# The twenty alternate-title keys folded into ``alt_titles`` (exact spelling,
# McCune–Reischauer with an en dash).
ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French",
    "Hangul", "Hebrew", "Hepburn", "Japanese", "Literally",
    "Mandarin", "McCune–Reischauer", "Original title", "Polish",
    "Revised Romanization", "Romanized", "Russian",
    "Simplified", "Traditional", "Yiddish",
]

# Synonymous infobox keys: target, then its sources with the highest precedence first.
# A target takes its first present source (even a null), else keeps its own value.
SYNONYMS = [
    ("Writer(s)", ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by"]),
    ("Country", ["Country of origin"]),
    ("Director", ["Directed by"]),
    ("Distributor", ["Distributed by"]),
    ("Editor(s)", ["Edited by"]),
    ("Running time", ["Length"]),
    ("Release date", ["Released", "Release Date", "Original release"]),
    ("Composer(s)", ["Theme music composer", "Music by"]),
    ("Producer(s)", ["Producer", "Produced by"]),
    ("Production company(s)", ["Productioncompany ", "Productioncompanies "]),
]

# Film-database id: "tt" and seven digits, case-sensitive; longer runs are cut to seven.
IMDB_ID_PATTERN = r"tt\d{7}"

# Raw keys of the free-text fields and their cleaned column names.
BOX_OFFICE_KEY = "Box office"
BUDGET_KEY = "Budget"
RELEASE_DATE_KEY = "Release date"
RUNNING_TIME_KEY = "Running time"
LANGUAGE_KEY = "Language"

# Merged credit keys kept as string arrays, in output column order.
ARRAY_COLUMNS = [
    ("Country", "country"),
    ("Distributor", "distributor"),
    ("Producer(s)", "producers"),
    ("Director", "director"),
    ("Starring", "starring"),
    ("Cinematography", "cinematography"),
    ("Editor(s)", "editors"),
    ("Writer(s)", "writers"),
    ("Composer(s)", "composers"),
    ("Based on", "based_on"),
    ("Production company(s)", "production_company"),
]

# A key survives as a column only if fewer than this share of the deduplicated records lack it.
MAX_NULL_RATIO = 0.9

# Bad matches: a record dated after the first date paired with a catalogue row dated
# before the second.
CONFLICT_WIKI_AFTER = "1996-01-01"
CONFLICT_CATALOG_BEFORE = "1965-01-01"

# Catalogue measures that use 0 for "unknown" and the record column that fills them.
GAP_FILLS = [
    ("runtime", "runtime", "running_time"),
    ("budget", "budget_kaggle", "budget_wiki"),
    ("revenue", "revenue", "box_office"),
]

# The movies table: output name and source column of the joined pairs, in order.
MOVIES_COLUMNS = [
    ("imdb_id", "imdb_id"),
    ("kaggle_id", "id"),
    ("title", "title_kaggle"),
    ("original_title", "original_title"),
    ("tagline", "tagline"),
    ("belongs_to_collection", "belongs_to_collection"),
    ("wikipedia_url", "url"),
    ("imdb_link", "imdb_link"),
    ("runtime", "runtime"),
    ("budget", "budget_kaggle"),
    ("revenue", "revenue"),
    ("release_date", "release_date_kaggle"),
    ("popularity", "popularity"),
    ("vote_average", "vote_average"),
    ("vote_count", "vote_count"),
    ("genres", "genres"),
    ("original_language", "original_language"),
    ("overview", "overview"),
    ("spoken_languages", "spoken_languages"),
    ("country", "country"),
    ("production_companies", "production_companies"),
    ("production_countries", "production_countries"),
    ("distributor", "distributor"),
    ("producers", "producers"),
    ("director", "director"),
    ("starring", "starring"),
    ("cinematography", "cinematography"),
    ("editors", "editors"),
    ("writers", "writers"),
    ("composers", "composers"),
    ("based_on", "based_on"),
]

# Ratings are loaded in batches of at most this many rows.
LOAD_BATCH_ROWS = 1_000_000
