"""Reference SQL (DuckDB dialect) for the market reports, written on the plain joined table.

Each constant computes one report directly from the defining full outer join,
with no reduction, so a test can compare it with the reduced Spark plan.  Views
named ``listings``, ``area_vertices`` and ``area_recodes`` must exist.  Default
parameters are derived as the jobs derive them: the busiest outline names are
those whose key carries the most current listings (ties by name).
"""

MARKET_JOIN_CTE = r"""
WITH cur AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
),
lr AS (SELECT from_name, min(to_name) AS to_name FROM area_recodes WHERE side = 'listing' GROUP BY from_name),
pr AS (SELECT from_name, min(to_name) AS to_name FROM area_recodes WHERE side = 'polygon' GROUP BY from_name),
l AS (
    SELECT cur.*,
           coalesce(lr.to_name, cur.neighbourhood) AS listing_key,
           TRY_CAST(trim(regexp_replace(cur.price, '[$,]', '', 'g')) AS DECIMAL(12,2)) AS price_num,
           TRY_CAST(trim(regexp_replace(cur.weekly_price, '[$,]', '', 'g')) AS DECIMAL(12,2)) AS weekly_num,
           TRY_CAST(trim(regexp_replace(cur.monthly_price, '[$,]', '', 'g')) AS DECIMAL(12,2)) AS monthly_num
    FROM cur LEFT JOIN lr ON cur.neighbourhood = lr.from_name
),
v AS (
    SELECT av.*, av.latitude AS vertex_lat, av.longitude AS vertex_lon,
           coalesce(pr.to_name, av.pri_neigh) AS area_key
    FROM area_vertices av LEFT JOIN pr ON av.pri_neigh = pr.from_name
),
j AS (
    SELECT v.polygon_id, v.sub_polygon_id, v.point_id, v.vertex_lat, v.vertex_lon, v.number_of_records,
           v.pri_neigh, v.area_key, l.id, l.host_id, l.neighbourhood, l.neighbourhood_cleansed, l.listing_key,
           l.latitude, l.longitude, l.room_type, l.property_type, l.bedrooms, l.beds, l.accommodates,
           l.price_num AS price, l.weekly_num AS weekly_price, l.monthly_num AS monthly_price,
           l.bathrooms, l.name, l.bed_type, l.host_is_superhost, l.host_listings_count,
           l.host_total_listings_count
    FROM v FULL OUTER JOIN l ON l.listing_key = v.area_key
),
busiest AS (
    SELECT n.pri_neigh, coalesce(k.c, 0) AS c
    FROM (SELECT DISTINCT pri_neigh, area_key FROM v) n
    LEFT JOIN (SELECT listing_key, count(*) AS c FROM l GROUP BY listing_key) k ON n.area_key = k.listing_key
    ORDER BY c DESC, n.pri_neigh
)
"""

AREA_LISTING_JOIN_SQL = MARKET_JOIN_CTE + r"""
SELECT polygon_id, sub_polygon_id, point_id, vertex_lat, vertex_lon, number_of_records, pri_neigh, area_key,
       id, host_id, neighbourhood, neighbourhood_cleansed, listing_key, latitude, longitude, room_type,
       property_type, bedrooms, beds, accommodates, price
FROM j
"""

PRICE_MAP_SQL = MARKET_JOIN_CTE + r"""
SELECT polygon_id, sub_polygon_id, point_id, avg(vertex_lat) AS lat, avg(vertex_lon) AS lon,
       CAST(avg(price) AS DOUBLE) AS mean_price,
       CASE WHEN count(DISTINCT pri_neigh) = 1 THEN min(pri_neigh) END AS pri_neigh,
       count(DISTINCT pri_neigh) > 1 AS pri_neigh_many,
       CASE WHEN count(DISTINCT neighbourhood) = 1 THEN min(neighbourhood) END AS neighbourhood,
       count(DISTINCT neighbourhood) > 1 AS neighbourhood_many,
       CAST(sum(number_of_records) AS BIGINT) AS records,
       CAST(sum(number_of_records) - 1 AS BIGINT) AS records_less_one
FROM j GROUP BY polygon_id, sub_polygon_id, point_id
"""

AREA_PRICE_MAP_SQL = MARKET_JOIN_CTE + r"""
SELECT polygon_id, sub_polygon_id, point_id, avg(vertex_lat) AS lat, avg(vertex_lon) AS lon,
       CAST(avg(price) AS DOUBLE) AS mean_price,
       CASE WHEN count(DISTINCT pri_neigh) = 1 THEN min(pri_neigh) END AS pri_neigh,
       count(DISTINCT pri_neigh) > 1 AS pri_neigh_many,
       CASE WHEN count(DISTINCT neighbourhood) = 1 THEN min(neighbourhood) END AS neighbourhood,
       count(DISTINCT neighbourhood) > 1 AS neighbourhood_many,
       CAST(sum(number_of_records) AS BIGINT) AS records
FROM j WHERE pri_neigh IN (SELECT pri_neigh FROM busiest LIMIT 2)
GROUP BY polygon_id, sub_polygon_id, point_id
"""

_POINT_GROUPS = r"""
SELECT latitude, longitude, room_type, polygon_id, sub_polygon_id, point_id,
       CAST(avg(price) AS DOUBLE) AS mean_price,
       CAST(sum(number_of_records) AS BIGINT) AS records,
       sum(bathrooms) AS bathrooms, CAST(sum(bedrooms) AS BIGINT) AS bedrooms, CAST(sum(beds) AS BIGINT) AS beds,
       CAST(sum(host_listings_count) AS BIGINT) AS host_listings_count,
       CASE WHEN count(DISTINCT name) = 1 THEN min(name) END AS name,
       CASE WHEN count(DISTINCT neighbourhood) = 1 THEN min(neighbourhood) END AS neighbourhood,
       CASE WHEN count(DISTINCT pri_neigh) = 1 THEN min(pri_neigh) END AS pri_neigh,
       CASE WHEN count(DISTINCT host_is_superhost) = 1 THEN min(host_is_superhost) END AS host_is_superhost,
       CASE WHEN count(DISTINCT bed_type) = 1 THEN min(bed_type) END AS bed_type,
       CASE WHEN count(DISTINCT property_type) = 1 THEN min(property_type) END AS property_type,
       CASE WHEN count(DISTINCT beds) = 1 THEN min(beds) END AS beds_value,
       CASE WHEN count(DISTINCT price) = 1 THEN min(price) END AS price_value
FROM j WHERE pri_neigh = (SELECT pri_neigh FROM busiest LIMIT 1)
GROUP BY latitude, longitude, room_type, polygon_id, sub_polygon_id, point_id
"""

LISTING_POINTS_SQL = MARKET_JOIN_CTE + r"""
SELECT latitude, longitude, room_type, polygon_id, sub_polygon_id, point_id, mean_price, records, bathrooms,
       bedrooms, beds, host_listings_count, name, neighbourhood, pri_neigh, host_is_superhost, bed_type,
       property_type
FROM (""" + _POINT_GROUPS + ")"

SEARCH_LISTING_POINTS_SQL = MARKET_JOIN_CTE + r"""
SELECT latitude, longitude, room_type, polygon_id, sub_polygon_id, point_id, mean_price, records,
       beds_value, price_value, name, property_type
FROM (""" + _POINT_GROUPS + r""")
WHERE beds_value >= 1 AND price_value >= 10 AND price_value <= 4800
"""

AREA_OUTLINES_SQL = MARKET_JOIN_CTE + r"""
SELECT polygon_id, sub_polygon_id, point_id, avg(vertex_lat) AS lat, avg(vertex_lon) AS lon,
       CASE WHEN count(DISTINCT pri_neigh) = 1 THEN min(pri_neigh) END AS pri_neigh,
       count(DISTINCT pri_neigh) > 1 AS pri_neigh_many,
       CASE WHEN count(DISTINCT neighbourhood) = 1 THEN min(neighbourhood) END AS neighbourhood,
       count(DISTINCT neighbourhood) > 1 AS neighbourhood_many,
       CAST(sum(number_of_records) AS BIGINT) AS records
FROM j GROUP BY polygon_id, sub_polygon_id, point_id
"""

AREA_NAME_PAIRS_SQL = MARKET_JOIN_CTE + r"""
SELECT DISTINCT neighbourhood_cleansed, neighbourhood FROM j
"""

BEDS_DISTRIBUTION_SQL = MARKET_JOIN_CTE + r"""
SELECT beds, count(DISTINCT id) AS listings FROM j GROUP BY beds
"""

ROOM_TYPE_BY_BEDS_SQL = MARKET_JOIN_CTE + r"""
SELECT room_type, beds, CAST(sum(id) AS DECIMAL(38,0)) AS id_sum, count(DISTINCT id) AS listings
FROM j GROUP BY room_type, beds
"""

ROOM_TYPE_BY_BEDROOMS_SQL = MARKET_JOIN_CTE + r"""
SELECT room_type, bedrooms, CAST(sum(id) AS DECIMAL(38,0)) AS id_sum, count(DISTINCT id) AS listings
FROM j GROUP BY room_type, bedrooms
"""

_STATS_OF_ROWS = r"""
SELECT 'listings' AS measure, CAST(count(DISTINCT id) AS DOUBLE) AS value, 1 AS position FROM rows
UNION ALL SELECT 'hosts', CAST(count(DISTINCT host_id) AS DOUBLE), 2 FROM rows
UNION ALL SELECT 'mean_price', CAST(avg(price) AS DOUBLE), 3 FROM rows
UNION ALL SELECT 'mean_weekly_price', CAST(avg(weekly_price) AS DOUBLE), 4 FROM rows
UNION ALL SELECT 'mean_monthly_price', CAST(avg(monthly_price) AS DOUBLE), 5 FROM rows
"""

MARKET_STATS_SQL = MARKET_JOIN_CTE + ", rows AS (SELECT * FROM j)\n" + _STATS_OF_ROWS

AREA_STATS_SQL = (
    MARKET_JOIN_CTE + ", rows AS (SELECT * FROM j WHERE pri_neigh = (SELECT pri_neigh FROM busiest LIMIT 1))\n"
    + _STATS_OF_ROWS
)

AREA_BEDS_SQL = MARKET_JOIN_CTE + r"""
SELECT beds, count(DISTINCT id) AS listings FROM j
WHERE pri_neigh = (SELECT pri_neigh FROM busiest LIMIT 1) GROUP BY beds
"""

AREA_ROOM_TYPES_SQL = MARKET_JOIN_CTE + r"""
SELECT room_type, count(DISTINCT id) AS listings FROM j
WHERE pri_neigh = (SELECT pri_neigh FROM busiest LIMIT 1) GROUP BY room_type
"""

AREA_TITLE_SQL = MARKET_JOIN_CTE + r"""
SELECT DISTINCT pri_neigh FROM j WHERE pri_neigh = (SELECT pri_neigh FROM busiest LIMIT 1)
"""

COMPARABLE_PRICES_SQL = MARKET_JOIN_CTE + r"""
, keep AS (SELECT id FROM j WHERE id IS NOT NULL GROUP BY id HAVING sum(number_of_records) > 1),
rows AS (
    SELECT * FROM j
    WHERE id IN (SELECT id FROM keep)
      AND pri_neigh = (SELECT pri_neigh FROM busiest LIMIT 1)
      AND bedrooms = 1 AND accommodates >= 1
)
SELECT 'mean_price' AS measure, CAST(avg(price) AS DOUBLE) AS value, 1 AS position FROM rows
UNION ALL SELECT 'mean_weekly_price', CAST(avg(weekly_price) AS DOUBLE), 2 FROM rows
UNION ALL SELECT 'mean_monthly_price', CAST(avg(monthly_price) AS DOUBLE), 3 FROM rows
"""

AREA_MATCH_AUDIT_SQL = MARKET_JOIN_CTE + r"""
SELECT DISTINCT polygon_id, pri_neigh, neighbourhood FROM j
"""

HOST_COUNT_STATS_SQL = MARKET_JOIN_CTE + r"""
SELECT 'host_listings_count_n' AS measure, CAST(count(host_listings_count) AS BIGINT) AS value FROM j
UNION ALL
SELECT 'host_total_listings_count_distinct', CAST(count(DISTINCT host_total_listings_count) AS BIGINT) FROM j
"""

ALL_AREA_STATS_SQL = MARKET_JOIN_CTE + r"""
SELECT pri_neigh, count(DISTINCT id) AS listings, count(DISTINCT host_id) AS hosts,
       CAST(avg(price) AS DOUBLE) AS mean_price, CAST(avg(weekly_price) AS DOUBLE) AS mean_weekly_price,
       CAST(avg(monthly_price) AS DOUBLE) AS mean_monthly_price
FROM j WHERE pri_neigh IS NOT NULL GROUP BY pri_neigh
"""

ALL_AREA_ROOM_MIX_SQL = MARKET_JOIN_CTE + r"""
, g AS (
    SELECT pri_neigh, room_type, count(DISTINCT id) AS listings FROM j
    WHERE pri_neigh IS NOT NULL AND id IS NOT NULL GROUP BY pri_neigh, room_type
),
t AS (
    SELECT pri_neigh, count(DISTINCT id) AS total FROM j
    WHERE pri_neigh IS NOT NULL AND id IS NOT NULL GROUP BY pri_neigh
)
SELECT g.pri_neigh, g.room_type, g.listings, CAST(g.listings AS DOUBLE) / t.total AS share
FROM g JOIN t USING (pri_neigh)
"""

ALL_AREA_BEDS_SQL = MARKET_JOIN_CTE + r"""
SELECT pri_neigh, beds, count(DISTINCT id) AS listings FROM j
WHERE pri_neigh IS NOT NULL AND id IS NOT NULL GROUP BY pri_neigh, beds
"""

UNMATCHED_LISTING_AREAS_SQL = MARKET_JOIN_CTE + r"""
SELECT neighbourhood, min(listing_key) AS listing_key, count(*) AS listings FROM l
WHERE listing_key IS NULL OR listing_key NOT IN (SELECT area_key FROM v)
GROUP BY neighbourhood
"""

POLYGON_PATHS_SQL = r"""
SELECT polygon_id, sub_polygon_id,
       CASE WHEN count(DISTINCT pri_neigh) = 1 THEN min(pri_neigh) END AS pri_neigh,
       count(*) AS n_points,
       list({'point_id': point_id, 'lat': latitude, 'lon': longitude} ORDER BY point_id) AS path
FROM area_vertices GROUP BY polygon_id, sub_polygon_id
"""
