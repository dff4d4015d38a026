"""Reference SQL (DuckDB dialect) for the raw-text listing features; view ``listings`` must exist.

Cleaned-text features (stop words need look-around, which DuckDB's regular
expressions lack) are checked by the tests against a plain Python version instead.
"""

CURRENT_CTE = r"""
WITH cur AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)
"""


def _words(c: str) -> str:
    return f"CAST(CASE WHEN {c} IS NULL THEN NULL ELSE len(regexp_extract_all({c}, '\\p{{L}}+')) END AS BIGINT)"


def _sentences(c: str) -> str:
    trimmed = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    ends = "[^\\s.!?][.!?]+[\"''’”)\\]]*\\s+"
    return (
        f"CAST(CASE WHEN {c} IS NULL OR regexp_matches({c}, '^\\s*$') THEN 0 "
        f"ELSE 1 + len(regexp_extract_all({trimmed}, '{ends}')) END AS BIGINT)"
    )


def _capped(c: str, cap: int | None) -> str:
    n = f"CAST(length({c}) AS BIGINT)"
    return n if cap is None else f"CASE WHEN {n} > {cap} THEN {cap} ELSE {n} END"


LISTING_LENGTHS_SQL = CURRENT_CTE + f"""
SELECT id, {_capped('name', 35)} AS length_of_listing_name, {_capped('summary', None)} AS length_of_summary,
       {_capped('space', 1000)} AS length_of_space, {_capped('description', 1000)} AS length_of_description,
       {_capped('notes', None)} AS length_of_note, {_capped('transit', None)} AS length_of_transit,
       {_capped('host_about', None)} AS length_of_host_about
FROM cur
"""

LISTING_WORD_COUNTS_SQL = CURRENT_CTE + "SELECT id, " + ", ".join(
    f"{_words(f)} AS nb_words_{f}" for f in ["name", "summary", "space", "description", "notes", "transit", "host_about"]
) + " FROM cur"

LISTING_SENTENCE_COUNTS_SQL = CURRENT_CTE + "SELECT id, " + ", ".join(
    f"{_sentences(f)} AS {f}_nb_sent" for f in ["summary", "space", "description", "notes", "transit", "host_about"]
) + " FROM cur"


def _ari(chars: str, words: str, sentences: str) -> str:
    return (
        f"CASE WHEN ({chars}) IS NULL OR ({words}) IS NULL OR ({sentences}) IS NULL OR ({words}) = 0 "
        f"OR ({sentences}) = 0 THEN NULL ELSE 4.71 * ({chars}) / ({words}) + 0.5 * ({words}) / ({sentences}) - 21.43 END"
    )


LISTING_READABILITY_SQL = CURRENT_CTE + f"""
SELECT id,
  {_ari(_capped('name', 35), _words('name'), '1')} AS name_ARI,
  {_ari(_capped('summary', None), _words('summary'), _sentences('summary'))} AS summary_ARI,
  {_ari(_capped('space', 1000), _words('space'), _sentences('space'))} AS space_ARI,
  {_ari(_capped('description', 1000), _words('description'), _sentences('description'))} AS description_ARI
FROM cur
"""

OVERLONG_NAMES_SQL = CURRENT_CTE + """
SELECT id, name, CAST(length(name) AS BIGINT) AS name_length FROM cur WHERE length(name) > 50
"""

AMENITY_FLAGS_SQL = CURRENT_CTE + """
SELECT id, CAST(CASE WHEN contains(amenities, 'Air Conditioning') THEN 1 ELSE 0 END AS INTEGER) AS has_amenity FROM cur
"""

AREA_FLAGS_SQL = CURRENT_CTE + """
, focus AS (
    SELECT neighbourhood FROM cur WHERE neighbourhood IS NOT NULL
    GROUP BY neighbourhood ORDER BY count(*) DESC, neighbourhood LIMIT 9
)
SELECT id, neighbourhood,
       CAST(CASE WHEN neighbourhood IN (SELECT neighbourhood FROM focus) THEN 1 ELSE 0 END AS INTEGER) AS in_focus
FROM cur
"""
