"""Reference SQL (DuckDB dialect) for the calendar jobs; views ``calendar`` and ``listings`` must exist."""

_NIGHTS = r"""
WITH cur AS (
    SELECT id, neighbourhood_cleansed AS neighbourhood FROM listings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC NULLS LAST) = 1
),
newest AS (
    SELECT * FROM calendar
    QUALIFY row_number() OVER (PARTITION BY listing_id, date ORDER BY scrape_id DESC NULLS LAST) = 1
),
nights AS (
    SELECT listing_id, neighbourhood, CAST(date_trunc('month', date) AS DATE) AS month,
           CASE WHEN lower(trim(available)) IN ('t', 'true') THEN true
                WHEN lower(trim(available)) IN ('f', 'false') THEN false END AS available,
           TRY_CAST(trim(regexp_replace(price, '[$,]', '', 'g')) AS DECIMAL(12,2)) AS price
    FROM newest JOIN cur ON id = listing_id
)
"""

CALENDAR_AVAILABILITY_SQL = _NIGHTS + r"""
SELECT neighbourhood, month, count(DISTINCT listing_id) AS listings, count(*) AS nights,
       count(*) FILTER (available) AS available_nights, count(*) FILTER (available) / count(*) AS available_share
FROM nights WHERE available IS NOT NULL GROUP BY ALL
"""

SEASONAL_PRICES_SQL = _NIGHTS + r""",
priced AS (
    SELECT *, CAST(price AS DOUBLE) / avg(CAST(price AS DOUBLE)) OVER (PARTITION BY listing_id) AS level
    FROM nights WHERE price > 0
)
SELECT neighbourhood, month, count(*) AS nights, avg(CAST(price AS DOUBLE)) AS mean_price, avg(level) AS price_index
FROM priced GROUP BY ALL
"""

CURRENT_CALENDAR_SQL = r"""
SELECT listing_id, date, scrape_id,
       CASE WHEN lower(trim(available)) IN ('t', 'true') THEN true
            WHEN lower(trim(available)) IN ('f', 'false') THEN false END AS available,
       TRY_CAST(trim(regexp_replace(price, '[$,]', '', 'g')) AS DECIMAL(12,2)) AS price
FROM calendar
QUALIFY row_number() OVER (PARTITION BY listing_id, date ORDER BY scrape_id DESC) = 1
"""
