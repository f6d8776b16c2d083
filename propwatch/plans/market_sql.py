"""Reference SQL for the market jobs, for DuckDB over the same tables; the tests compare the jobs' rows with it."""

from propwatch.plans.reference_sql import (DAYS_ON_MARKET, PAGE_SCAN, SCRAPED_LISTINGS, SERVING_TABLE, STORE_CURRENT_ROWS,
                                           TRIMMED_DOCUMENTS)

NEARBY_PRICE_COMPARISON = f"""
WITH s AS MATERIALIZED (
  SELECT propertyDetails_id, offer_type, price_per_m2, radians(latitude) AS lat, radians(longitude) AS lon FROM ({SERVING_TABLE})
  WHERE price > 0 AND price_per_m2 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND offer_type IS NOT NULL),
n AS (
  SELECT a.propertyDetails_id, count(b.propertyDetails_id) AS n_nearby, quantile_cont(b.price_per_m2, 0.5) AS nearby_median
  FROM s a LEFT JOIN s b ON a.offer_type = b.offer_type AND a.propertyDetails_id <> b.propertyDetails_id AND
    2 * 6371 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 5
  GROUP BY a.propertyDetails_id)
SELECT propertyDetails_id, offer_type, price_per_m2, n_nearby, nearby_median, price_per_m2 / nearby_median AS ratio_to_nearby
FROM s JOIN n USING (propertyDetails_id)
"""

MARKET_PANEL = f"""
WITH states AS (
  SELECT CAST(propertyDetails_id AS VARCHAR) AS id, search_date AS state_date, 1 AS rank, doc_name, propertyDetails_livingArea AS living_area,
         propertyDetails_numberOfRooms AS rooms, propertyDetails_propertyType AS property_type
  FROM ({TRIMMED_DOCUMENTS}) WHERE propertyDetails_id IS NOT NULL
  UNION ALL
  SELECT CAST(propertyDetails_id AS VARCHAR), search_date, 0, NULL, CAST(living_area AS DOUBLE), rooms, property_type
  FROM ({STORE_CURRENT_ROWS}) WHERE search_date IS NOT NULL),
p AS (
  SELECT l.search_date, l.id, l.city, TRY_CAST(l.last_normalized_price AS BIGINT) AS page_price, s.* EXCLUDE (id, rank, doc_name),
         row_number() OVER (PARTITION BY l.search_date, l.id ORDER BY s.state_date DESC NULLS LAST, s.rank DESC, s.doc_name DESC NULLS LAST) AS n
  FROM ({SCRAPED_LISTINGS}) l LEFT JOIN states s ON s.id = l.id AND s.state_date <= l.search_date)
SELECT search_date, id, city, page_price, state_date, living_area, rooms, property_type,
       CASE WHEN living_area > 0 THEN page_price / living_area END AS page_price_per_m2
FROM p WHERE n = 1
"""

TIME_TO_DELISTING = f"""
WITH l AS (
  SELECT m.city, m.span_days, m.last_seen < p.last_crawl AS gone FROM ({DAYS_ON_MARKET}) m
  JOIN (SELECT city, max(search_date) AS last_crawl FROM ({PAGE_SCAN}) GROUP BY city) p USING (city)),
t AS (SELECT DISTINCT city, span_days AS days FROM l WHERE gone),
r AS (
  SELECT t.city, t.days, count(*) AS n_at_risk, count(*) FILTER (l.gone AND l.span_days = t.days) AS n_gone
  FROM t JOIN l ON l.city = t.city AND l.span_days >= t.days GROUP BY t.city, t.days)
SELECT city, days, n_at_risk, n_gone, product(1 - n_gone / n_at_risk) OVER (PARTITION BY city ORDER BY days) AS share_online FROM r
"""

REPAIR_STORED_TABLE = f"""
WITH d AS (
  SELECT propertyDetails_id, propertyDetails_searchDate AS document_date, doc_name, row_number() OVER (
    PARTITION BY propertyDetails_id ORDER BY propertyDetails_searchDate DESC NULLS LAST, doc_name DESC) AS n
  FROM ({TRIMMED_DOCUMENTS}) WHERE propertyDetails_id IS NOT NULL),
s AS (SELECT propertyDetails_id, max(propertyDetails_searchDate) AS stored_date FROM property_store GROUP BY 1)
SELECT d.propertyDetails_id, CASE WHEN s.propertyDetails_id IS NULL THEN 'missing' ELSE 'stale' END AS kind, stored_date, document_date, doc_name
FROM d LEFT JOIN s USING (propertyDetails_id) WHERE n = 1 AND (s.propertyDetails_id IS NULL OR document_date > stored_date)
"""

BY_QUERY = {"repair_stored_table": REPAIR_STORED_TABLE, "nearby_price_comparison": NEARBY_PRICE_COMPARISON, "market_panel": MARKET_PANEL, "time_to_delisting": TIME_TO_DELISTING}
