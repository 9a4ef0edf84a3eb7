"""Plain-Python versions of the film job, for checking the Spark jobs on small tables.

They work row by row on Python values with Python's ``re`` and ``json``, the way the
rules are stated, and share no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

ALT = ["Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn", "Japanese",
       "Literally", "Mandarin", "McCune–Reischauer", "Original title", "Polish", "Revised Romanization",
       "Romanized", "Russian", "Simplified", "Traditional", "Yiddish"]

# For each canonical key, the keys it takes its value from, the preferred one first.
PRECEDENCE = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by"],
    "Country": ["Country of origin"],
    "Director": ["Directed by"],
    "Distributor": ["Distributed by"],
    "Editor(s)": ["Edited by"],
    "Running time": ["Length"],
    "Release date": ["Released", "Release Date", "Original release"],
    "Composer(s)": ["Theme music composer", "Music by"],
    "Producer(s)": ["Producer", "Produced by"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies "],
}

ARRAYS = [("Country", "country"), ("Distributor", "distributor"), ("Producer(s)", "producers"),
          ("Director", "director"), ("Starring", "starring"), ("Cinematography", "cinematography"),
          ("Editor(s)", "editors"), ("Writer(s)", "writers"), ("Composer(s)", "composers"),
          ("Based on", "based_on"), ("Production company(s)", "production_company")]

# An amount in words ("$1.5 million") and one in figures ("$1,500,000").
WORDS = re.compile(r"\$\s*(?P<number>\d+\.?\d*)\s*(?P<unit>[mb])illi?on", re.IGNORECASE)
FIGURES = re.compile(r"\$\s*(?P<number>\d{1,3}([,.]\d{3})+)(?!\s[mb]illion)", re.IGNORECASE)
UNITS = {"m": 1e6, "b": 1e9}
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]
MON = "(?:" + "|".join(MONTHS) + ")"
DATE_RE = (r"(" + MON + r")\s([123][0-9]),\s([0-9]{4})|([0-9]{4}).([01][0-9]).([123][0-9])|(" + MON + r")\s([0-9]{4})|([0-9]{4})")


def is_film(rec: dict) -> bool:
    return ("Director" in rec or "Directed by" in rec) and "imdb_link" in rec and "No. of episodes" not in rec


def merge(rec: dict) -> dict:
    """Canonical keys with the value of their first present source, alternate titles gathered under one key."""
    moved = {name for sources in PRECEDENCE.values() for name in sources}
    out = {k: v for k, v in rec.items() if k not in moved and k not in ALT}
    for target, sources in PRECEDENCE.items():
        present = [name for name in sources if name in rec]
        if present:
            out[target] = rec[present[0]]
    titles = {k: rec[k] for k in ALT if k in rec}
    return out | ({"alt_titles": titles} if titles else {})


def imdb_link(rec: dict):
    v = rec.get("imdb_link")
    return v if isinstance(v, str) else None


def imdb_id(link):
    if link is None:
        return None
    m = re.search(r"tt\d{7}", link)
    return m.group(0) if m else None


def joined(v):
    if isinstance(v, list):
        return " ".join(str(x) for x in v if x is not None)
    if isinstance(v, str):
        return v
    return None


def upper_end(line: str) -> str:
    """A range of dollars reduced to its upper end: all between the first "$" and the last dash that no word follows goes."""
    first = line.find("$")
    dashes = [i for i, c in enumerate(line) if i > first >= 0 and c in "-–—" and not "a" <= line[i + 1 : i + 2] <= "z"]
    return line[:first] + "$" + line[dashes[-1] + 1 :] if dashes else line


def money(v, citations: bool):
    text = joined(v)
    if text is None:
        return None
    text = "\n".join(map(upper_end, text.split("\n")))
    if citations:
        text = re.sub(r"\[\d+\]\s*", "", text)
    for place in (i for i, c in enumerate(text) if c == "$"):
        if found := WORDS.match(text, place):
            return float(found["number"]) * UNITS[found["unit"].lower()]
        if found := FIGURES.match(text, place):
            plain = found["number"].replace(",", "")
            return float(plain) if plain.count(".") < 2 else None
    return None


def release_date(v):
    s = joined(v)
    if s is None:
        return None
    m = re.search(DATE_RE, s)
    if not m:
        return None
    g = m.groups()
    try:
        if g[0]:
            return dt.date(int(g[2]), MONTHS.index(g[0]) + 1, int(g[1]))
        if g[3]:
            return dt.date(int(g[3]), int(g[4]), int(g[5]))
        if g[6]:
            return dt.date(int(g[7]), MONTHS.index(g[6]) + 1, 1)
        return dt.date(int(g[8]), 1, 1)
    except ValueError:
        return None


def running_time(v):
    if v is None:
        return None
    if isinstance(v, list):
        s = joined(v)
    elif isinstance(v, str):
        s = v
    elif isinstance(v, bool):
        s = "true" if v else "false"
    elif isinstance(v, (int, float)):
        s = str(v)
    else:
        s = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    m = re.search(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m", s)
    if not m:
        return 0.0
    h, mi, n = (float(x) if x else 0.0 for x in m.groups())
    return n if n != 0 else h * 60 + mi


def as_array(v):
    if v is None:
        return None
    if isinstance(v, list):
        return [x if isinstance(x, str) or x is None else str(x) for x in v]
    if isinstance(v, bool):
        return ["true" if v else "false"]
    return [v if isinstance(v, str) else str(v)]


def compact(v) -> str:
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parsed(rows):
    """[(rec_pos, body)] -> [(rec_pos, body, dict)] in rec_pos order."""
    return [(p, b, json.loads(b)) for p, b in sorted(rows)]


def kept_films(rows):
    """{imdb_id: (rec_pos, merged dict, link)} keeping the smallest rec_pos per id (None is an id)."""
    kept = {}
    for pos, _, rec in parsed(rows):
        if not is_film(rec):
            continue
        m = merge(rec)
        link = imdb_link(m)
        key = imdb_id(link)
        if key not in kept or pos < kept[key][0]:
            kept[key] = (pos, m, link)
    return kept


def clean_wiki(rows):
    out = []
    for key, (pos, m, link) in kept_films(rows).items():
        row = {
            "imdb_id": key, "rec_pos": pos,
            "url": m.get("url") if isinstance(m.get("url"), str) else None,
            "title": m.get("title") if isinstance(m.get("title"), str) else None,
            "imdb_link": link,
            "box_office": money(m.get("Box office"), False),
            "budget": money(m.get("Budget"), True),
            "release_date": release_date(m.get("Release date")),
            "running_time": running_time(m.get("Running time")),
            "language": compact(m["Language"]) if m.get("Language") is not None else None,
        }
        for k, name in ARRAYS:
            row[name] = as_array(m.get(k))
        out.append(row)
    return out


INT_RE = re.compile(r"-?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def iso_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def clean_catalog(meta_rows):
    """meta_rows: list of dicts. Raises ValueError like a failing run."""
    out = []
    for r in meta_rows:
        if r["adult"] != "False":
            continue
        for f in ("budget", "id"):
            if r[f] is None or not INT_RE.fullmatch(r[f]):
                raise ValueError(f)
        if r["popularity"] is None or not DEC_RE.fullmatch(r["popularity"]):
            raise ValueError("popularity")
        if r["release_date"] is not None and iso_date(r["release_date"]) is None:
            raise ValueError("release_date")
        row = {k: v for k, v in r.items() if k != "adult"}
        row["video"] = r["video"] == "True"
        row["budget"] = int(r["budget"])
        row["id"] = int(r["id"])
        row["popularity"] = float(r["popularity"])
        row["release_date"] = iso_date(r["release_date"])
        for f in ("revenue", "runtime", "vote_average"):
            row[f] = float(r[f]) if r[f] is not None and DEC_RE.fullmatch(r[f]) else None
        row["vote_count"] = int(float(r["vote_count"])) if r["vote_count"] is not None and DEC_RE.fullmatch(r["vote_count"]) else None
        out.append(row)
    return out


def movies(wiki_rows, meta_rows):
    w = clean_wiki(wiki_rows)
    c = clean_catalog(meta_rows)
    by_id = defaultdict(list)
    for r in c:
        if r["imdb_id"] is not None:
            by_id[r["imdb_id"]].append(r)
    out = []
    for a in w:
        if a["imdb_id"] is None:
            continue
        for b in by_id.get(a["imdb_id"], []):
            wd, kd = a["release_date"], b["release_date"]
            if wd is not None and kd is not None and wd > dt.date(1996, 1, 1) and kd < dt.date(1965, 1, 1):
                continue

            def fill(x, y):
                if x is None:
                    return None
                return (None if y is None else float(y)) if x == 0 else float(x)

            out.append({
                "imdb_id": b["imdb_id"], "kaggle_id": b["id"], "title": b["title"],
                "original_title": b["original_title"], "tagline": b["tagline"],
                "belongs_to_collection": b["belongs_to_collection"], "wikipedia_url": a["url"],
                "imdb_link": a["imdb_link"], "runtime": fill(b["runtime"], a["running_time"]),
                "budget": fill(b["budget"], a["budget"]), "revenue": fill(b["revenue"], a["box_office"]),
                "release_date": b["release_date"], "popularity": b["popularity"],
                "vote_average": b["vote_average"], "vote_count": b["vote_count"], "genres": b["genres"],
                "original_language": b["original_language"], "overview": b["overview"],
                "spoken_languages": b["spoken_languages"], "country": a["country"],
                "production_companies": b["production_companies"],
                "production_countries": b["production_countries"], "distributor": a["distributor"],
                "producers": a["producers"], "director": a["director"], "starring": a["starring"],
                "cinematography": a["cinematography"], "editors": a["editors"], "writers": a["writers"],
                "composers": a["composers"], "based_on": a["based_on"],
            })
    return out


def rating_counts(rating_rows):
    """rating_rows: (userId, movieId, rating, timestamp) -> Counter[(movieId, rating)]."""
    return Counter((m, r) for u, m, r, _ in rating_rows if u is not None)


def quantile(sorted_values, p):
    n = len(sorted_values)
    pos = p * (n - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, n - 1)
    return sorted_values[lo] + (sorted_values[hi] - sorted_values[lo]) * (pos - lo)
