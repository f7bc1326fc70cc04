"""String cleaning for lead files: ZIP codes, states, names, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters stripped from raw ZIP text, in the order they are removed.
ZIP_JUNK = ["=", '"', ".0", ",", "$"]


def _without_zip_junk(c) -> Column:
    x = _c(c)
    for junk in ZIP_JUNK:
        x = F.replace(x, F.lit(junk), F.lit(""))
    return x


def zip5(c) -> Column:
    """Five-digit ZIP from raw text ('7901.0', '="07901"', '07901-1234').

    The junk strings are removed in order; the first five characters of the
    rest must all be ASCII digits, otherwise null; longer values keep the
    first five, shorter ones are left-padded with '0'.
    """
    head = F.substring(_without_zip_junk(c), 1, 5)
    return F.when(head.rlike(r"^[0-9]{1,5}\z"), F.lpad(head, 5, "0"))


def zip_plus4(c) -> Column:
    """The four digits behind a ZIP ('07901-1234', '079011234'), else null."""
    rest = F.regexp_replace(F.substring(_without_zip_junk(c), 6, 1 << 20), "^-", "")
    return F.when(zip5(c).isNotNull() & rest.rlike(r"^[0-9]{4}\z"), rest)


# The 50 US states and the District of Columbia: full name -> postal code.
US_STATES = {
    "Alabama": "AL", "Alaska": "AK", "Arizona": "AZ", "Arkansas": "AR",
    "California": "CA", "Colorado": "CO", "Connecticut": "CT", "Delaware": "DE",
    "District Of Columbia": "DC", "Florida": "FL", "Georgia": "GA", "Hawaii": "HI",
    "Idaho": "ID", "Illinois": "IL", "Indiana": "IN", "Iowa": "IA", "Kansas": "KS",
    "Kentucky": "KY", "Louisiana": "LA", "Maine": "ME", "Maryland": "MD",
    "Massachusetts": "MA", "Michigan": "MI", "Minnesota": "MN", "Mississippi": "MS",
    "Missouri": "MO", "Montana": "MT", "Nebraska": "NE", "Nevada": "NV",
    "New Hampshire": "NH", "New Jersey": "NJ", "New Mexico": "NM", "New York": "NY",
    "North Carolina": "NC", "North Dakota": "ND", "Ohio": "OH", "Oklahoma": "OK",
    "Oregon": "OR", "Pennsylvania": "PA", "Rhode Island": "RI", "South Carolina": "SC",
    "South Dakota": "SD", "Tennessee": "TN", "Texas": "TX", "Utah": "UT",
    "Vermont": "VT", "Virginia": "VA", "Washington": "WA", "West Virginia": "WV",
    "Wisconsin": "WI", "Wyoming": "WY",
}


def _state_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in US_STATES.items() for x in kv])


def title_case(c) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter;
    lower-case every other letter (the rule of Python's ``str.title``).

    The text is cut into runs of letters and runs of other characters;
    each letter run is capitalised, so the work is per run, not per
    character."""
    x = F.col(c) if isinstance(c, str) else c
    runs = F.regexp_extract_all(x, F.lit("(\\p{L}+|[^\\p{L}]+)"), 1)
    out = F.transform(runs, lambda r: F.when(r.rlike("^\\p{L}"), F.initcap(r)).otherwise(r))
    return F.when(x.isNotNull(), F.array_join(out, ""))


def state_code(c) -> Column:
    """Two-character values stay; full state names (any case) map to codes."""
    x = _c(c)
    return F.when(F.length(x) == 2, x).otherwise(
        F.try_element_at(_state_map(), title_case(x)))


# Name parts removed when stripping an owner name (exact, case-sensitive).
SALUTATIONS = ["Mr.", "Ms.", "Mrs.", "Dr.", "Miss", "Sir", "Madam", "Sir/Madam",
               "Jr", "Sr", "Jr.", "Sr."]


def clean_name(c) -> Column:
    """Drop '(hidden)', delete characters other than ASCII letters and
    . , ' - space, collapse white space runs to one space (no trim)."""
    x = F.replace(_c(c), F.lit("(hidden)"), F.lit(""))
    x = F.regexp_replace(x, "[^a-zA-Z.,' \\-]", "")
    return F.regexp_replace(x, "\\s+", " ")


def strip_name(c) -> Column:
    """Keep the white-space separated parts longer than one character that
    are not salutations, joined by single spaces."""
    parts = F.split(_c(c), "\\s+")
    kept = F.filter(parts, lambda p: (F.length(p) > 1) & ~p.isin(*SALUTATIONS))
    return F.when(_c(c).isNotNull(), F.array_join(kept, " "))


# Generational suffix patterns, tried in this order (whole word, any case).
SUFFIX_PATTERNS = [
    r"\bJR\b\.?", r"\bSR\b\.?", r"\b(?:II|III)\b", r"\bIV\b", r"\bV\b",
    r"\bVI\b", r"\bJUNIOR\b", r"\bSENIOR\b",
]


def _squeeze(x: Column) -> Column:
    return F.trim(F.regexp_replace(x, "\\s+", " "))


def split_suffix(c) -> Column:
    """struct(name, suffix): the first suffix pattern found is removed
    everywhere and returned upper-cased without '.'."""
    x = _c(c)
    name = _squeeze(x)
    suffix = F.lit(None).cast("string")
    for pat in reversed(SUFFIX_PATTERNS):
        rx = "(?i)" + pat
        found = x.rlike(rx)
        removed = _squeeze(F.regexp_replace(F.regexp_replace(x, rx, ""), ",\\s*$", ""))
        name = F.when(found, removed).otherwise(name)
        suffix = F.when(found, F.upper(F.replace(F.regexp_extract(x, rx, 0), F.lit("."), F.lit(""))))\
            .otherwise(suffix)
    return F.struct(name.alias("name"), suffix.alias("suffix"))


# Accepted spellings of boolean flags (exact match).
TRUE_SPELLINGS = ["TRUE", "True", "true", "1", "YES", "Yes", "yes"]
FALSE_SPELLINGS = ["FALSE", "False", "false", "0", "NO", "No", "no"]


# Spellings of a flag that is set or not; a marker such as 'X' sets it.
YES_TOKENS = ["y", "yes", "true", "1", "x", "t"]
NO_TOKENS = ["n", "no", "false", "0", "f"]


def read_flag(c) -> Column:
    """True or false from a free-text flag in any common spelling, else null."""
    t = F.lower(F.trim(_c(c)))
    return F.when(t.isin(*YES_TOKENS), True).when(t.isin(*NO_TOKENS), False)


def parse_flag(c, default: bool = False) -> Column:
    """Boolean from a free-text flag; null/'' -> default; unknown -> null."""
    x = _c(c)
    return (F.when(x.isNull() | (x == ""), F.lit(default))
            .when(x.isin(*TRUE_SPELLINGS), F.lit(True))
            .when(x.isin(*FALSE_SPELLINGS), F.lit(False)))


def flag_unknown(c) -> Column:
    """1 when the flag text is neither empty nor a known spelling, else 0."""
    x = _c(c)
    known = x.isNull() | (x == "") | x.isin(*TRUE_SPELLINGS) | x.isin(*FALSE_SPELLINGS)
    return F.when(known, 0).otherwise(1)


def is_blank(c) -> Column:
    """Null or empty after trimming white space."""
    return F.coalesce(F.trim(_c(c)) == "", F.lit(True))
