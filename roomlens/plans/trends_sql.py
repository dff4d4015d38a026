"""Reference SQL (DuckDB dialect) for the trend jobs; view ``listings`` must exist."""

LISTING_PRICE_CHANGES_SQL = r"""
WITH v AS (
    SELECT DISTINCT ON (id, scrape_id) id, scrape_id, neighbourhood_cleansed,
           TRY_CAST(trim(regexp_replace(price, '[$,]', '', 'g')) AS DECIMAL(12,2)) AS price
    FROM listings ORDER BY id, scrape_id
),
w AS (
    SELECT id, scrape_id, neighbourhood_cleansed,
           lag(scrape_id) OVER (PARTITION BY id ORDER BY scrape_id) AS previous_scrape_id,
           lag(price) OVER (PARTITION BY id ORDER BY scrape_id) AS previous_price, price
    FROM v
)
SELECT id, scrape_id, neighbourhood_cleansed, previous_scrape_id, previous_price, price,
       price - previous_price AS price_change
FROM w WHERE previous_scrape_id IS NOT NULL
"""

REVIEW_SCORE_PROFILE_SQL = r"""
WITH cur AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1)
SELECT neighbourhood_cleansed AS neighbourhood, count(*) AS listings, count(review_scores_rating) AS reviewed,
       avg(review_scores_rating) AS review_scores_rating,
       avg(review_scores_accuracy) AS review_scores_accuracy,
       avg(review_scores_cleanliness) AS review_scores_cleanliness,
       avg(review_scores_checkin) AS review_scores_checkin,
       avg(review_scores_communication) AS review_scores_communication,
       avg(review_scores_location) AS review_scores_location,
       avg(review_scores_value) AS review_scores_value
FROM cur GROUP BY neighbourhood_cleansed
"""

HOST_RESPONSE_STATS_SQL = r"""
WITH cur AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1)
SELECT neighbourhood_cleansed AS neighbourhood, count(*) AS listings,
       CAST(count(CASE WHEN host_response_time = 'within an hour' THEN 1 END) AS DOUBLE) / count(*) AS within_hour_share,
       avg(TRY_CAST(regexp_replace(trim(host_response_rate), '%$', '') AS DOUBLE)) AS mean_response_rate,
       avg(TRY_CAST(regexp_replace(trim(host_acceptance_rate), '%$', '') AS DOUBLE)) AS mean_acceptance_rate
FROM cur GROUP BY neighbourhood_cleansed
"""

_CURRENT = r"""
WITH cur AS (
    SELECT *, TRY_CAST(trim(regexp_replace(price, '[$,]', '', 'g')) AS DECIMAL(12,2)) AS money
    FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC NULLS LAST) = 1
)
"""

SUPERHOST_COMPARISON_SQL = _CURRENT + r""",
flagged AS (
    SELECT *, CASE WHEN lower(trim(host_is_superhost)) IN ('t', 'true') THEN true
                   WHEN lower(trim(host_is_superhost)) IN ('f', 'false') THEN false END AS superhost FROM cur
)
SELECT neighbourhood_cleansed, superhost, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY neighbourhood_cleansed) AS share, count(DISTINCT host_id) AS hosts,
       avg(CAST(money AS DOUBLE)) AS mean_price, avg(review_scores_rating) AS mean_rating,
       avg(reviews_per_month) AS mean_reviews_per_month
FROM flagged GROUP BY neighbourhood_cleansed, superhost
"""

AMENITY_BREAKDOWN_SQL = _CURRENT + r""",
offered AS (
    SELECT DISTINCT id, neighbourhood_cleansed, money, trim(replace(entry, '"', '')) AS amenity
    FROM (SELECT id, neighbourhood_cleansed, money,
                 unnest(regexp_extract_all(regexp_replace(trim(amenities), '^\{|\}$', '', 'g'), '(?:[^,"]|"[^"]*")+')) AS entry
          FROM cur)
),
pairs AS (SELECT DISTINCT neighbourhood_cleansed, amenity FROM offered WHERE amenity <> '')
SELECT p.neighbourhood_cleansed, p.amenity, count(o.id) AS listings, count(o.id) / count(*) AS share,
       avg(CAST(c.money AS DOUBLE)) FILTER (o.id IS NOT NULL) AS mean_price_with,
       avg(CAST(c.money AS DOUBLE)) FILTER (o.id IS NULL) AS mean_price_without
FROM pairs p JOIN cur c ON c.neighbourhood_cleansed IS NOT DISTINCT FROM p.neighbourhood_cleansed
LEFT JOIN offered o ON o.id = c.id AND o.amenity = p.amenity
GROUP BY p.neighbourhood_cleansed, p.amenity
"""

LISTING_TURNOVER_SQL = r"""
WITH seen AS (SELECT DISTINCT ON (id, scrape_id) id, scrape_id, neighbourhood_cleansed FROM listings),
scrapes AS (SELECT scrape_id, lag(scrape_id) OVER (ORDER BY scrape_id) AS previous FROM (SELECT DISTINCT scrape_id FROM seen)),
events AS (
    SELECT s.scrape_id, s.neighbourhood_cleansed,
           CASE WHEN EXISTS (FROM seen p WHERE p.id = s.id AND p.scrape_id = c.previous) THEN 'stayed'
                WHEN EXISTS (FROM seen p WHERE p.id = s.id AND p.scrape_id < s.scrape_id) THEN 'returned' ELSE 'added' END AS kind
    FROM seen s JOIN scrapes c USING (scrape_id)
    UNION ALL
    SELECT c.scrape_id, p.neighbourhood_cleansed, 'gone'
    FROM scrapes c JOIN seen p ON p.scrape_id = c.previous
    WHERE NOT EXISTS (FROM seen s WHERE s.id = p.id AND s.scrape_id = c.scrape_id)
)
SELECT scrape_id, neighbourhood_cleansed, count(*) FILTER (kind <> 'gone') AS present, count(*) FILTER (kind = 'stayed') AS stayed,
       count(*) FILTER (kind = 'returned') AS returned, count(*) FILTER (kind = 'added') AS added, count(*) FILTER (kind = 'gone') AS gone
FROM events GROUP BY scrape_id, neighbourhood_cleansed
"""
