"""DuckDB SQL equivalents of the column functions, for the reference queries used in tests.

They favour readability and deliberately use a different approach from the Spark expressions (token
lists instead of regex lookarounds), so that the two implementations are unlikely to share a bug.
"""

from sirenlog.rules import DEFAULT_ZONE, INCIDENT_WORDS, TYPE_KEYWORDS, UNIT_KINDS

UNIT_CODE = f"({'|'.join(UNIT_KINDS)})-?[0-9]{{1,3}}"
RADIO_CODE = "10-[0-9]+(-[0-9]+)?"
LINK = r"https?://[^\x09-\x0D ]+"

_NON_WORD_CHAR = r"[^\pL\p{Mn}\p{Nd}_]"
DISPATCH_PREFIX = (
    f"(?s)^[Ss][Aa][Ll][Ee][Nn]?({_NON_WORD_CHAR}.*?)??{_NON_WORD_CHAR}[Aa] "
)


def parse_timestamp(text: str) -> str:
    """Parse a post's time string into a UTC timestamp, truncated to seconds."""
    pattern = (
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    )
    return f"""case when regexp_full_match({text}, '{pattern}')
        then try_cast({text}[:19] as timestamp) - case when {text}[-6] in ('+', '-')
            then to_minutes(({text}[-6] || '1')::int * ({text}[-5:-4]::int * 60 + {text}[-2:]::int))
            else interval 0 minute end end"""


def to_local_time(utc_timestamp: str, zone: str = DEFAULT_ZONE) -> str:
    """Convert a UTC timestamp to local time in `zone`."""
    return f"timezone('{zone}', timezone('UTC', {utc_timestamp}))"


def parse_cell_date(cell: str) -> str:
    """Parse the leading ISO date in a cell."""
    return rf"""case when regexp_full_match(trim({cell}, ' '), '(?s)\d{{4}}-\d\d-\d\d([ T].*)?')
        then try_cast(trim({cell}, ' ')[:10] as date) end"""


def normalise_cell(cell: str) -> str:
    """Trim a cell and convert missing-value markers to null."""
    trimmed = f"trim({cell}, ' ')"
    return f"case when {trimmed} not in ('', 'nan', 'NaN', 'NaT') then {trimmed} end"


def upper(text: str) -> str:
    """Convert Latin text to upper case, following Unicode's full case mapping."""
    return f"upper(replace({text}, 'ß', 'SS'))"


def collapse_whitespace(text: str) -> str:
    """Collapse runs of whitespace to single spaces and trim the result."""
    return rf"trim(regexp_replace({text}, '[\x09-\x0D ]+', ' ', 'g'), ' ')"


def clean(text: str) -> str:
    """Remove URLs, normalise Unicode dashes and collapse whitespace."""
    return collapse_whitespace(
        f"translate(regexp_replace({text}, '{LINK}', '', 'g'), '–—−', '---')"
    )


def tokens(text: str) -> str:
    """Split text into tokens on spaces and commas."""
    return f"string_split(replace({text}, ',', ' '), ' ')"


def filter_unit_codes(token_list: str) -> str:
    """Filter a token list to unit codes."""
    return f"list_filter({token_list}, lambda t: regexp_full_match(t, '{UNIT_CODE}'))"


def normalise_unit_codes(token_list: str) -> str:
    """Return the unit codes in a token list, normalised to their hyphenated form."""
    hyphenated_code = (
        "regexp_extract(t, '[A-Z]+') || '-' || regexp_extract(t, '[0-9]+')"
    )
    return (
        f"list_transform({filter_unit_codes(token_list)}, lambda t: {hyphenated_code})"
    )


def join_items(items: str, separator: str = ", ") -> str:
    """Join a list with `separator`, returning an empty string if there are no items."""
    return f"coalesce(array_to_string({items}, '{separator}'), '')"


def describe_unit(code: str) -> str:
    """Map a unit code's letter prefix to its description."""
    cases = " ".join(
        f"when '{kind}' then '{description}'"
        for kind, description in UNIT_KINDS.items()
    )
    return f"case regexp_extract({code}, '^[A-Z]*') {cases} end"


def matching_types(upper_text: str) -> str:
    """Return the labels of all matching rules, in rule order."""
    cases = (
        f"case when regexp_matches({upper_text}, '{'|'.join(keywords)}') then '{label}' end"
        for label, keywords in TYPE_KEYWORDS.items()
    )
    return f"list_filter([{', '.join(cases)}], lambda t: t is not null)"


def classify_incident_type(upper_text: str) -> str:
    """Return the label of the first matching rule."""
    return f"coalesce({matching_types(upper_text)}[1], 'Incidente')"


def extract_location(core_text: str) -> str:
    """Extract the display location used in the standard tables."""
    without_radio_codes = (
        f"regexp_replace({core_text}, '10[- ]?[0-9]+([- ]?[0-9]+)?', ' ', 'g')"
    )
    remaining_text = f"if(regexp_full_match(upper({without_radio_codes}), '{UNIT_CODE}'), '', {without_radio_codes})"
    location = collapse_whitespace(
        f"regexp_replace({remaining_text}, '{'|'.join(INCIDENT_WORDS)}', ' ', 'gi')"
    )
    return f"nullif({location}, '') || ', Chile'"


def place(upper_text: str) -> str:
    """Build the place key used to match posts about the same incident."""
    is_noise = (
        f"regexp_full_match(t, '{UNIT_CODE}|{RADIO_CODE}') or t in {INCIDENT_WORDS}"
    )
    predicate = f"regexp_matches(t, '[A-Za-z0-9]') and not ({is_noise})"
    return f"nullif({join_items(f'list_filter({tokens(upper_text)}, lambda t: {predicate})', ' ')}, '')"


def with_parsed_fields(posts: str) -> str:
    """Build a subquery that extends `posts` with the fields parsed from their timestamp and text."""
    distinct_mentions = (
        "list_filter(mentions, lambda t, i: list_position(mentions, t) = i)"
    )
    return f"""(
    with cleaned as materialized (
        select *, {parse_timestamp("created_at")} as posted_at, {clean("text")} as text_clean from {posts}
    ), cut as materialized (
        select *, regexp_replace(text_clean, '{DISPATCH_PREFIX}', '') as text_core,
            {upper("text_core")} as core_upper, {normalise_unit_codes(tokens(upper("text_clean")))} as mentions
        from cleaned
    )
    select *, {to_local_time("posted_at")}::date as fecha,
        {classify_incident_type("core_upper")} as tipo_incidente,
        {extract_location("text_core")} as ubicacion,
        {join_items(normalise_unit_codes("string_split(core_upper, ' ')"))} as unidades,
        {place("core_upper")} as place,
        coalesce({distinct_mentions}, []) as codes,
        coalesce(text_core <> text_clean, false) as is_dispatch
    from cut)"""
