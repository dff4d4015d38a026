"""Reference SQL (DuckDB dialect) for the feed and listing-level jobs; view ``listings`` must exist."""

CURRENT_CTE = r"""
WITH cur AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)
"""


def _money(c: str) -> str:
    return f"TRY_CAST(trim(regexp_replace({c}, '[$,]', '', 'g')) AS DECIMAL(12,2))"


def _bad_money(c: str) -> str:
    stripped = f"trim(regexp_replace({c}, '[$,]', '', 'g'))"
    return f"({stripped} <> '' AND TRY_CAST({stripped} AS DECIMAL(12,2)) IS NULL)"


def _flag(c: str) -> str:
    v = f"lower(trim({c}))"
    return f"CASE WHEN {v} IN ('t', 'true') THEN true WHEN {v} IN ('f', 'false') THEN false END"


def _bad_flag(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND lower(trim({c})) NOT IN ('t', 'f', 'true', 'false'))"


MONEY = ["price", "weekly_price", "monthly_price", "security_deposit", "cleaning_fee", "extra_people"]
FLAGS = ["host_is_superhost", "host_has_profile_pic", "host_identity_verified", "is_location_exact", "instant_bookable"]
MISSING_KEY = "(id IS NULL OR scrape_id IS NULL OR last_scraped IS NULL)"

CURRENT_LISTINGS_SQL = CURRENT_CTE + r"""
SELECT id, scrape_id, last_scraped, ingested_at, name, description, neighbourhood, neighbourhood_cleansed,
       host_id, room_type, price, bedrooms, beds
FROM cur
"""

INGEST_LISTINGS_SQL = (
    "SELECT id, scrape_id, last_scraped, ingested_at, neighbourhood, neighbourhood_cleansed, room_type, "
    + ", ".join(f"{_money(c)} AS {c}" for c in MONEY)
    + ", "
    + ", ".join(f"{_flag(c)} AS {c}" for c in FLAGS)
    + ", NULLIF(regexp_extract(zipcode, '(^|[^0-9])([0-9]{5})([^0-9]|$)', 2), '') AS zip5"
    + f" FROM listings WHERE NOT ({MISSING_KEY} OR coalesce({_bad_money('price')}, false))"
)

INVALID_LISTING_ROWS_SQL = "\nUNION ALL\n".join(
    [f"SELECT id, scrape_id, 'missing_key' AS reason, CAST(NULL AS VARCHAR) AS value FROM listings WHERE {MISSING_KEY}"]
    + [f"SELECT id, scrape_id, 'bad_money:{c}', {c} FROM listings WHERE coalesce({_bad_money(c)}, false)" for c in MONEY]
    + [f"SELECT id, scrape_id, 'bad_flag:{c}', {c} FROM listings WHERE coalesce({_bad_flag(c)}, false)" for c in FLAGS]
)

REDELIVERED_ROWS_SQL = r"""
WITH s AS (
    SELECT scrape_id, count(*) AS row_count, count(DISTINCT id) AS distinct_listings,
           count(*) - count(DISTINCT (id, scrape_id)) AS repeats, min(ingested_at) AS first_arrival
    FROM listings GROUP BY scrape_id
),
t AS (
    SELECT a.scrape_id, min(b.first_arrival) AS newer_first
    FROM s a LEFT JOIN s b ON b.scrape_id > a.scrape_id GROUP BY a.scrape_id
)
SELECT s.scrape_id, s.row_count, s.distinct_listings, s.repeats,
       (SELECT count(*) FROM listings x WHERE x.scrape_id = s.scrape_id AND x.ingested_at > t.newer_first) AS late_rows
FROM s JOIN t USING (scrape_id)
"""

SUPPLY_BY_SCRAPE_SQL = r"""
WITH v AS (SELECT DISTINCT id, scrape_id, neighbourhood_cleansed, room_type, price FROM listings)
SELECT scrape_id, neighbourhood_cleansed, count(DISTINCT id) AS listings,
       count(DISTINCT CASE WHEN room_type = 'Entire home/apt' THEN id END) AS entire_homes,
       CAST(avg(""" + _money("price") + r""") AS DOUBLE) AS mean_price
FROM v GROUP BY scrape_id, neighbourhood_cleansed
"""

HOST_PORTFOLIOS_SQL = CURRENT_CTE + r"""
SELECT host_id, count(*) AS listings, count(DISTINCT neighbourhood_cleansed) AS areas,
       CAST(avg(""" + _money("price") + r""") AS DOUBLE) AS mean_price, max(host_listings_count) AS reported_max
FROM cur GROUP BY host_id
"""

COMPARABLE_PRICE_PER_LISTING_SQL = CURRENT_CTE + r"""
, p AS (SELECT id, neighbourhood_cleansed, room_type, bedrooms, """ + _money("price") + r""" AS price FROM cur)
SELECT a.id, a.neighbourhood_cleansed, a.room_type, a.bedrooms, a.price,
       count(b.id) AS peers,
       CAST(avg(b.price) AS DOUBLE) AS peer_mean_price,
       CAST(a.price AS DOUBLE) - CAST(avg(b.price) AS DOUBLE) AS price_gap
FROM p a LEFT JOIN p b
  ON a.neighbourhood_cleansed = b.neighbourhood_cleansed AND a.room_type = b.room_type
 AND a.bedrooms = b.bedrooms AND a.id <> b.id AND b.price IS NOT NULL
GROUP BY a.id, a.neighbourhood_cleansed, a.room_type, a.bedrooms, a.price
"""

APPROX_PRICE_QUANTILE_COUNTS_SQL = CURRENT_CTE + r"""
SELECT neighbourhood_cleansed, room_type, count(*) AS n FROM cur
WHERE """ + _money("price") + r""" IS NOT NULL GROUP BY neighbourhood_cleansed, room_type
"""
