"""Reference SQL for the jobs, for DuckDB over the same tables (views named after
the tables).  Each constant states, independently of the Spark code, what one job
returns; the tests compare the job's rows with it.  Shared pieces are composed
with f-strings; the regular expressions match the Spark ones (RE2 has no
back-references, so the script and style alternatives are spelled out).
"""

RUN_DATE = "DATE '2026-04-14'"
LOAD_DATE = "DATE '2026-04-12'"

_PAGE_NAME = r"^([0-9]{6})_real_estate_data_(.+)_([0-9]+)_km_part_([0-9]+)\.html$"

PAGE_SCAN = f"""
SELECT file_path, search_date, city, radius, page_no, html, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, page_id DESC) AS rn FROM (
    SELECT page_id, file_path, html, landed_at,
           CAST(try_strptime('20' || regexp_extract(nm, '{_PAGE_NAME}', 1), '%Y%m%d') AS DATE) AS search_date,
           regexp_extract(nm, '{_PAGE_NAME}', 2) AS city,
           regexp_extract(nm, '{_PAGE_NAME}', 3) AS radius,
           TRY_CAST(regexp_extract(nm, '{_PAGE_NAME}', 4) AS INTEGER) AS page_no
    FROM (SELECT *, regexp_extract(file_path, '[^/]*$') AS nm FROM result_pages)
    WHERE regexp_matches(nm, '{_PAGE_NAME}'))
  WHERE search_date IS NOT NULL AND page_no IS NOT NULL)
WHERE rn = 1
"""

_CLEAN = ("replace(replace(regexp_replace(html, "
          r"'(?is)<!--.*?-->|<script(?:\s[^>]*)?>.*?</script\s*>|<style(?:\s[^>]*)?>.*?</style\s*>', '', 'g'), "
          "'&nbsp;', chr(160)), '&amp;', '&')")
_HREFS = ("list_transform(regexp_extract_all(clean, "
          r"""'(?is)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), """
          "lambda h: CASE WHEN starts_with(h, '\"') OR starts_with(h, '''') "
          "THEN substring(h, 2, length(h) - 2) ELSE h END)")
_HEADINGS = ("list_filter(list_transform(regexp_extract_all(clean, "
             r"'(?is)<h3(?:\s[^>]*)?>(.*?)</h3>', 1), lambda h: regexp_replace(h, '<[^>]*>', '', 'g')), "
             "lambda t: contains(t, 'CHF') OR contains(t, 'EUR'))")
_PRICE = (r"""regexp_replace(regexp_extract(t, '(?:CHF|EUR)[\s\x{{a0}}]*([0-9][0-9,''’\x{{a0}}]*)', 1), """
          "'[^0-9]', '', 'g')")

EXTRACTED = f"""
SELECT file_path, search_date, city, radius, page_no, hrefs,
       list_transform(list_filter(hrefs, lambda h: starts_with(h, '/en/d') AND regexp_matches(h, '[0-9]')),
                      lambda h: regexp_extract(h, '[0-9]+')) AS ids,
       headings,
       list_transform(headings, lambda t: {_PRICE.format()}) AS prices
FROM (SELECT *, {_HREFS} AS hrefs, {_HEADINGS} AS headings
      FROM (SELECT *, {_CLEAN} AS clean FROM ({PAGE_SCAN})))
"""

PAGE_LINKS = f"""
SELECT file_path, CAST(unnest(range(len(hrefs))) AS INTEGER) AS pos, unnest(hrefs) AS href
FROM (SELECT file_path, {_HREFS} AS hrefs FROM (SELECT file_path, {_CLEAN} AS clean FROM ({PAGE_SCAN})))
"""

WEB_PAGE_LINKS = f"""
SELECT page_id, CAST(unnest(range(len(hrefs))) AS INTEGER) AS pos, unnest(hrefs) AS href
FROM (SELECT page_id, {_HREFS} AS hrefs FROM (SELECT page_id, {_CLEAN} AS clean FROM pages))
"""

LISTING_IDS = f"""
SELECT file_path, CAST(unnest(range(len(ids))) AS INTEGER) AS pos, unnest(ids) AS id FROM ({EXTRACTED})
"""

LISTING_PRICES = f"""
SELECT file_path, CAST(unnest(range(len(headings))) AS INTEGER) AS pos, unnest(headings) AS heading,
       unnest(prices) AS price
FROM ({EXTRACTED})
"""

PAIR_IDS_PRICES = f"""
SELECT file_path, search_date, city, radius, page_no, CAST(unnest(range(len(ids))) AS INTEGER) AS pos,
       unnest(ids) AS id, unnest(prices) AS price
FROM ({EXTRACTED}) WHERE len(ids) = len(prices)
"""

REJECTED_PAGES = f"""
SELECT file_path, search_date, city, radius, page_no, CAST(len(ids) AS INTEGER) AS n_ids,
       CAST(len(prices) AS INTEGER) AS n_prices
FROM ({EXTRACTED}) WHERE len(ids) <> len(prices)
"""

LATEST_PRICE_PER_ID = f"""
SELECT search_date, id, price, city, radius, page_no, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY search_date, id ORDER BY page_no DESC, pos DESC, city DESC, radius DESC) AS rn
  FROM ({PAIR_IDS_PRICES})) WHERE rn = 1
"""

SCRAPED_LISTINGS = f"""
SELECT search_date, id, id || '-' || price AS fingerprint, city, radius, price AS last_normalized_price
FROM ({LATEST_PRICE_PER_ID})
"""

LAST_PAGE_NUMBER = f"""
SELECT search_date, city, radius, CAST(coalesce(max(n), 1) AS INTEGER) AS last_page FROM (
  SELECT search_date, city, radius,
         list_max(list_transform(list_filter(hrefs, lambda h: regexp_matches(h, 'pn=[0-9]')),
                                 lambda h: TRY_CAST(regexp_extract(h, 'pn=([0-9]+)', 1) AS BIGINT))) AS n
  FROM ({EXTRACTED}))
GROUP BY search_date, city, radius
"""

STORED_FINGERPRINTS = """
SELECT DISTINCT propertyDetails_id,
       CAST(propertyDetails_id AS VARCHAR) || '-' || CAST(propertyDetails_normalizedPrice AS VARCHAR) AS fingerprint
FROM property_store WHERE propertyDetails_id IS NOT NULL
"""

SCRAPED_ON_RUN_DATE = f"SELECT * FROM ({SCRAPED_LISTINGS}) WHERE search_date = {RUN_DATE}"

STORED_FOR_SCRAPED = f"""
SELECT propertyDetails_id, fingerprint FROM ({STORED_FINGERPRINTS}) f
WHERE CAST(propertyDetails_id AS VARCHAR) IN (SELECT id FROM ({SCRAPED_ON_RUN_DATE}))
"""

DAILY_CHANGE_DETECTION = f"""
SELECT id, fingerprint, city, radius, last_normalized_price FROM ({SCRAPED_ON_RUN_DATE}) s
WHERE NOT EXISTS (
  SELECT 1 FROM property_store p
  WHERE p.propertyDetails_id IS NOT NULL AND p.propertyDetails_normalizedPrice IS NOT NULL
    AND CAST(p.propertyDetails_id AS VARCHAR) = s.id
    AND CAST(p.propertyDetails_normalizedPrice AS VARCHAR) = s.last_normalized_price)
"""

NEW_OR_CHANGED_BY_ID = f"""
SELECT s.id, s.fingerprint, s.city, s.radius, s.last_normalized_price, f.fingerprint AS stored_fingerprint
FROM ({SCRAPED_ON_RUN_DATE}) s LEFT JOIN ({STORED_FINGERPRINTS}) f ON CAST(f.propertyDetails_id AS VARCHAR) = s.id
WHERE f.propertyDetails_id IS NULL OR f.fingerprint IS NULL OR f.fingerprint <> s.fingerprint
"""

CHANGED_ID_LIST = f"""
SELECT city, radius, count(*) AS n_changed, array_to_string(list_sort(list(id)), ', ') AS id_list
FROM ({DAILY_CHANGE_DETECTION}) GROUP BY city, radius
"""

DETAIL_REQUESTS = f"""
SELECT id, 'https://api.homefinder.example/v1/properties/' || id AS url, city, radius, last_normalized_price,
       {RUN_DATE} AS run_date
FROM ({DAILY_CHANGE_DETECTION})
"""

SEARCH_PAGE_URLS = f"""
WITH s AS (SELECT DISTINCT base_url, city, radius FROM searches),
l AS (SELECT city, radius, last_page FROM ({LAST_PAGE_NUMBER}) WHERE search_date = {RUN_DATE}),
e AS (SELECT s.base_url, s.city, s.radius, unnest(range(1, coalesce(l.last_page, 1) + 1)) AS page_no
      FROM s LEFT JOIN l ON s.city = l.city AND s.radius = l.radius)
SELECT base_url, city, radius, CAST(page_no AS INTEGER) AS page_no,
       base_url || city || '?pn=' || CAST(page_no AS VARCHAR) || '&r=' || radius || '&map=1' AS url,
       base_url || city || '?r=' || radius || '&map=1' AS first_look_url
FROM e
"""

RESPONSE_OUTCOMES = """
WITH r AS (SELECT DISTINCT * FROM detail_responses),
a AS (SELECT *, row_number() OVER (PARTITION BY id, run_date, attempt ORDER BY fetched_at DESC, response_id DESC) AS rn
      FROM r WHERE attempt IN (1, 2)),
k AS (SELECT DISTINCT id, run_date FROM r),
j AS (SELECT k.id, k.run_date, a1.status_code AS status_1, a2.status_code AS status_2, a1.body AS b1, a2.body AS b2
      FROM k LEFT JOIN a a1 ON a1.id = k.id AND a1.run_date = k.run_date AND a1.attempt = 1 AND a1.rn = 1
             LEFT JOIN a a2 ON a2.id = k.id AND a2.run_date = k.run_date AND a2.attempt = 2 AND a2.rn = 1),
o AS (SELECT *, CASE WHEN status_1 < 400 THEN 'ok'
                     WHEN status_1 = 503 AND status_2 < 400 THEN 'ok_after_retry' ELSE 'failed' END AS outcome FROM j)
SELECT id, run_date, outcome, status_1, status_2,
       CASE outcome WHEN 'ok' THEN b1 WHEN 'ok_after_retry' THEN b2 END AS body
FROM o
"""

STORE_CURRENT_ROWS = """
SELECT propertyDetails_id, propertyDetails_normalizedPrice AS price, propertyDetails_livingArea AS living_area,
       propertyDetails_numberOfRooms AS rooms, propertyDetails_propertyType AS property_type,
       propertyDetails_offerType AS offer_type, propertyDetails_searchCity AS city,
       propertyDetails_searchRadius AS radius, search_date, propertyDetails_address_street AS street,
       propertyDetails_address_postalCode AS postal_code, propertyDetails_address_locality AS locality,
       propertyDetails_geoCoordinates_latitude AS latitude, propertyDetails_geoCoordinates_longitude AS longitude,
       viewData_viewDataWeb_webView_title AS title, propertyDetails_tags AS tags
FROM (
  SELECT *, row_number() OVER (PARTITION BY propertyDetails_id ORDER BY search_date DESC NULLS LAST,
           propertyDetails_normalizedPrice DESC NULLS LAST, propertyDetails_livingArea DESC NULLS LAST,
           propertyDetails_lastUpdated DESC NULLS LAST, propertyDetails_description ASC NULLS FIRST) AS rn
  FROM (SELECT *, CAST(try_strptime('20' || propertyDetails_searchDate, '%Y%m%d') AS DATE) AS search_date
        FROM property_store WHERE propertyDetails_id IS NOT NULL))
WHERE rn = 1
"""

SERVING_TABLE = f"""
SELECT propertyDetails_id, price, living_area, rooms, property_type, offer_type, city, radius, search_date,
       regexp_replace(regexp_replace(locality, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS locality,
       latitude, longitude, title,
       CASE WHEN living_area > 0 THEN CAST(price AS DOUBLE) / CAST(living_area AS DOUBLE) END AS price_per_m2
FROM ({STORE_CURRENT_ROWS})
"""

VALUE_FOR_MONEY = f"""
SELECT city, CAST(rank AS INTEGER) AS rank, propertyDetails_id, price, living_area, price_per_m2 FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY price_per_m2, propertyDetails_id) AS rank
  FROM ({SERVING_TABLE}) WHERE price_per_m2 IS NOT NULL AND price > 0)
WHERE rank <= 10
"""

LOCATION_SUMMARY = f"""
SELECT city, count(price) AS n_priced, count(*) - count(price) AS n_unpriced, min(price) AS min_price,
       CAST(quantile_cont(price, 0.5) AS DOUBLE) AS median_price, max(price) AS max_price
FROM ({STORE_CURRENT_ROWS}) GROUP BY city
"""

AMENITY_SHARE_BY_CITY = f"""
WITH c AS (SELECT * FROM ({STORE_CURRENT_ROWS})),
t AS (SELECT city, count(*) AS n_listings FROM c GROUP BY city),
x AS (SELECT city, unnest(list_distinct(list_filter(tags, lambda g: g IS NOT NULL))) AS tag FROM c)
SELECT x.city, tag, count(*) AS n_with_tag, any_value(t.n_listings) AS n_listings,
       count(*) / any_value(t.n_listings) AS share
FROM x JOIN t ON x.city = t.city GROUP BY x.city, tag
"""

ROOMS_BAND_PRICE_PER_AREA = f"""
SELECT city, CAST(floor(rooms) AS INTEGER) AS band, count(*) AS n, avg(price_per_m2) AS avg_price_per_m2,
       min(price_per_m2) AS min_price_per_m2, max(price_per_m2) AS max_price_per_m2
FROM ({SERVING_TABLE}) WHERE price_per_m2 IS NOT NULL AND rooms IS NOT NULL GROUP BY 1, 2
"""

STORE_KEY_AUDIT = """
SELECT propertyDetails_id, count(*) AS n_rows, count(DISTINCT p) AS n_distinct_rows,
       count(DISTINCT propertyDetails_normalizedPrice) AS n_distinct_prices,
       count(*) - count(propertyDetails_normalizedPrice) AS n_null_prices
FROM (SELECT *, p FROM property_store p) GROUP BY propertyDetails_id
HAVING propertyDetails_id IS NULL OR count(*) >= 2
"""

EVENT_LATEST_STATE = """
SELECT user_id, event_id, ts, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM events WHERE user_id IS NOT NULL) WHERE rn = 1
"""

_MANIFEST = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name,
       CASE WHEN contains(rel, '/') THEN regexp_extract(rel, '^(.*)/[^/]*$', 1) ELSE '' END AS folder,
       length, modificationTime
FROM (SELECT *, substring(path, {n}) AS rel FROM file_manifest WHERE starts_with(path, '{root}'))
WHERE NOT regexp_matches(rel, '(^|/)[_.]')
"""

FILE_MANIFEST = _MANIFEST.format(root="/data/landing/", n=len("/data/landing/") + 1)

FILES_MODIFIED_ON = f"""
SELECT path, file_name, modificationTime
FROM ({_MANIFEST.format(root='/data/landing/html/', n=len('/data/landing/html/') + 1)})
WHERE CAST(modificationTime AS DATE) = {RUN_DATE}
"""

_DETAIL_NAME = r"^([0-9]+)_([0-9]{6})_([^_]+)_([0-9]+)km\.gz$"

FILES_NAMED_FOR_DATE = f"""
SELECT path, file_name, regexp_extract(file_name, '{_DETAIL_NAME}', 1) AS id,
       regexp_extract(file_name, '{_DETAIL_NAME}', 3) AS city, regexp_extract(file_name, '{_DETAIL_NAME}', 4) AS radius
FROM ({_MANIFEST.format(root='/data/landing/out/', n=len('/data/landing/out/') + 1)})
WHERE regexp_matches(file_name, '{_DETAIL_NAME}') AND regexp_extract(file_name, '{_DETAIL_NAME}', 2) = '260412'
"""

LANDING_FILE_FIELDS = f"""
SELECT path, kind,
       CAST(try_strptime('20' || CASE kind WHEN 'page' THEN regexp_extract(nm, '{_PAGE_NAME}', 1)
                                          WHEN 'detail' THEN regexp_extract(nm, '{_DETAIL_NAME}', 2) END,
                         '%Y%m%d') AS DATE) AS name_date,
       CASE kind WHEN 'page' THEN regexp_extract(nm, '{_PAGE_NAME}', 2)
                 WHEN 'detail' THEN regexp_extract(nm, '{_DETAIL_NAME}', 3) END AS city,
       CASE kind WHEN 'page' THEN regexp_extract(nm, '{_PAGE_NAME}', 3)
                 WHEN 'detail' THEN regexp_extract(nm, '{_DETAIL_NAME}', 4) END AS radius,
       CASE kind WHEN 'page' THEN TRY_CAST(regexp_extract(nm, '{_PAGE_NAME}', 4) AS INTEGER) END AS page_no,
       CASE kind WHEN 'detail' THEN regexp_extract(nm, '{_DETAIL_NAME}', 1) END AS listing_id,
       CAST(modificationTime AS DATE) AS mod_date
FROM (SELECT *, CASE WHEN regexp_matches(nm, '{_PAGE_NAME}') THEN 'page'
                     WHEN regexp_matches(nm, '{_DETAIL_NAME}') THEN 'detail' END AS kind
      FROM (SELECT *, regexp_extract(path, '[^/]*$') AS nm FROM file_manifest))
"""

FILE_DATE_CONFLICTS = f"""
SELECT path, kind, name_date, mod_date, CAST(mod_date - name_date AS INTEGER) AS days_late
FROM ({LANDING_FILE_FIELDS}) WHERE kind IS NOT NULL AND mod_date <> name_date
"""

DAYS_ON_MARKET = f"""
WITH s AS (SELECT l.id, p.search_date, p.city FROM ({LISTING_IDS}) l JOIN ({PAGE_SCAN}) p ON l.file_path = p.file_path),
d AS (SELECT id, search_date, min(city) AS city FROM s GROUP BY id, search_date)
SELECT id, min(search_date) AS first_seen, max(search_date) AS last_seen, CAST(count(*) AS INTEGER) AS n_days,
       CAST(max(search_date) - min(search_date) + 1 AS INTEGER) AS span_days, arg_max(city, search_date) AS city
FROM d GROUP BY id
"""

PRICE_CHANGE_EVENTS = f"""
SELECT id, search_date, previous_date, old_price, new_price FROM (
  SELECT id, search_date, CAST(last_normalized_price AS BIGINT) AS new_price,
         lag(search_date) OVER (PARTITION BY id ORDER BY search_date) AS previous_date,
         lag(CAST(last_normalized_price AS BIGINT)) OVER (PARTITION BY id ORDER BY search_date) AS old_price
  FROM ({SCRAPED_LISTINGS}) WHERE last_normalized_price <> '')
WHERE previous_date IS NOT NULL AND old_price IS DISTINCT FROM new_price
"""

PRICE_DROP_ALERTS = f"""
SELECT * FROM (
  SELECT id, arg_max(city, search_date) AS city, min(search_date) AS first_date,
         arg_min(CAST(last_normalized_price AS BIGINT), search_date) AS first_price, max(search_date) AS last_date,
         arg_max(CAST(last_normalized_price AS BIGINT), search_date) AS last_price,
         CAST(arg_min(CAST(last_normalized_price AS BIGINT), search_date)
              - arg_max(CAST(last_normalized_price AS BIGINT), search_date) AS DOUBLE)
           / arg_min(CAST(last_normalized_price AS BIGINT), search_date) AS drop_share
  FROM ({SCRAPED_LISTINGS}) WHERE last_normalized_price <> '' GROUP BY id)
WHERE first_price > 0 AND drop_share >= 0.05
"""

CROSS_SEARCH_OVERLAP = f"""
SELECT search_date, id, CAST(count(*) AS INTEGER) AS n_searches, array_to_string(list_sort(list(s)), ', ') AS searches
FROM (SELECT DISTINCT search_date, id, city || '/' || radius AS s FROM ({PAIR_IDS_PRICES}))
GROUP BY search_date, id HAVING count(*) >= 2
"""

SEARCH_INVENTORY_DAILY = f"""
WITH p AS (SELECT search_date, city, radius, count(*) AS n_pages FROM ({PAGE_SCAN}) GROUP BY ALL),
r AS (SELECT search_date, city, radius, count(*) AS n_rejected FROM ({REJECTED_PAGES}) GROUP BY ALL),
k AS (SELECT DISTINCT CAST(propertyDetails_id AS VARCHAR) AS id FROM property_store WHERE propertyDetails_id IS NOT NULL),
s AS (SELECT search_date, city, radius, count(*) AS n_listings,
             count(*) FILTER (WHERE last_normalized_price = '') AS n_unpriced,
             count(*) FILTER (WHERE id NOT IN (SELECT id FROM k)) AS n_unknown
      FROM ({SCRAPED_LISTINGS}) GROUP BY ALL)
SELECT p.search_date, p.city, p.radius, n_pages, coalesce(n_rejected, 0) AS n_rejected,
       coalesce(n_listings, 0) AS n_listings, coalesce(n_unpriced, 0) AS n_unpriced, coalesce(n_unknown, 0) AS n_unknown
FROM p LEFT JOIN r USING (search_date, city, radius) LEFT JOIN s USING (search_date, city, radius)
"""

DELISTED_LISTINGS = f"""
WITH pg AS (SELECT * FROM ({PAGE_SCAN}) WHERE search_date = {RUN_DATE}),
ids AS (SELECT l.id FROM ({LISTING_IDS}) l JOIN pg ON l.file_path = pg.file_path)
SELECT propertyDetails_id, city, radius, search_date, price FROM ({STORE_CURRENT_ROWS}) c
WHERE EXISTS (SELECT 1 FROM pg WHERE pg.city = c.city AND pg.radius = c.radius)
  AND CAST(propertyDetails_id AS VARCHAR) NOT IN (SELECT id FROM ids)
"""

RAW_PUBLISH_RERUN = """
SELECT doc_name, search_date, uploaded_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_name ORDER BY uploaded_at DESC) AS rn FROM raw_documents)
WHERE rn = 1
"""

STAGE_REFRESH = f"SELECT doc_name, uploaded_at, body FROM ({RAW_PUBLISH_RERUN}) WHERE search_date = {LOAD_DATE}"

DISTINCT_LISTINGS_EXACT = f"""
SELECT search_date, city, count(DISTINCT id) AS approx_ids FROM ({PAIR_IDS_PRICES}) GROUP BY ALL
"""

SNAPSHOT_INPUT_NOTE = "snapshots and flattening read JSON; they are checked by round trips in the tests"

STREAMING_PAGE_CHANGES = f"""
SELECT search_date, id, fingerprint, city, radius, last_normalized_price FROM ({SCRAPED_LISTINGS}) s
WHERE NOT EXISTS (
  SELECT 1 FROM property_store p
  WHERE p.propertyDetails_id IS NOT NULL AND p.propertyDetails_normalizedPrice IS NOT NULL
    AND CAST(p.propertyDetails_id AS VARCHAR) = s.id
    AND CAST(p.propertyDetails_normalizedPrice AS VARCHAR) = s.last_normalized_price)
"""

# JSON functions are applied only to ``vb``: the body when it is valid JSON, else NULL.
_VALID_BODY = "CASE WHEN coalesce(json_valid(body), false) THEN body END AS vb"
_IS_OBJECT = "coalesce(json_type(vb) = 'OBJECT', false)"


def _json_int(doc: str, path: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({doc}, '{path}') AS BIGINT) END")


ACCEPTED_BODIES = f"""
SELECT id, run_date, outcome, reason IS NULL AS accepted, reason, body FROM (
  SELECT *, CASE WHEN outcome = 'failed' THEN 'fetch_failed'
                 WHEN NOT {_IS_OBJECT} THEN 'unparsable'
                 WHEN coalesce(json_type(vb, '$.propertyDetails'), 'NULL') <> 'OBJECT' THEN 'no_property_details'
            END AS reason
  FROM (SELECT *, {_VALID_BODY} FROM ({RESPONSE_OUTCOMES})))
"""

ATTACH_DETAILS = f"""
SELECT c.id, c.city, c.radius, c.last_normalized_price, a.outcome, a.body
FROM ({DAILY_CHANGE_DETECTION}) c JOIN ({ACCEPTED_BODIES}) a
  ON a.id = c.id AND a.accepted AND a.run_date = {RUN_DATE}
"""

RETRY_QUEUE = f"""
SELECT c.id, c.city, c.radius, c.last_normalized_price, coalesce(a.reason, 'not_requested') AS reason
FROM ({DAILY_CHANGE_DETECTION}) c LEFT JOIN ({ACCEPTED_BODIES}) a ON a.id = c.id AND a.run_date = {RUN_DATE}
WHERE c.id NOT IN (SELECT id FROM ({ATTACH_DETAILS}))
"""

FETCH_FAILURE_SUMMARY = f"""
SELECT run_date, count(*) AS n_requested, count(*) FILTER (WHERE outcome = 'ok') AS n_ok,
       count(*) FILTER (WHERE outcome = 'ok_after_retry') AS n_ok_after_retry,
       count(*) FILTER (WHERE outcome = 'failed') AS n_failed, count(*) FILTER (WHERE status_1 = 404) AS n_not_found,
       count(*) FILTER (WHERE outcome = 'failed' AND status_1 = 503) AS n_retry_failed,
       count(*) FILTER (WHERE reason = 'unparsable') AS n_unparsable,
       count(*) FILTER (WHERE reason = 'no_property_details') AS n_no_property_details
FROM (SELECT a.*, o.status_1 FROM ({ACCEPTED_BODIES}) a JOIN ({RESPONSE_OUTCOMES}) o USING (id, run_date))
GROUP BY run_date
"""

RUN_COUNTS = f"""
SELECT 'pages' AS stage, count(*) AS n FROM ({PAGE_SCAN}) WHERE search_date = {RUN_DATE}
UNION ALL SELECT 'rejected_pages', count(*) FROM ({REJECTED_PAGES}) WHERE search_date = {RUN_DATE}
UNION ALL SELECT 'listings', count(*) FROM ({SCRAPED_ON_RUN_DATE})
UNION ALL SELECT 'changes', count(*) FROM ({DAILY_CHANGE_DETECTION})
UNION ALL SELECT 'responses_ok', count(*) FROM ({RESPONSE_OUTCOMES})
          WHERE run_date = {RUN_DATE} AND outcome IN ('ok', 'ok_after_retry')
UNION ALL SELECT 'responses_failed', count(*) FROM ({RESPONSE_OUTCOMES}) WHERE run_date = {RUN_DATE} AND outcome = 'failed'
UNION ALL SELECT 'bodies_rejected', count(*) FROM ({ACCEPTED_BODIES})
          WHERE run_date = {RUN_DATE} AND reason IN ('unparsable', 'no_property_details')
UNION ALL SELECT 'documents', count(*) FROM ({ATTACH_DETAILS})
"""

PAGE_VS_DETAIL_PRICE_GAP = f"""
SELECT id, city, page_price, api_price, api_price - page_price AS gap FROM (
  SELECT id, city, CASE WHEN last_normalized_price <> '' THEN TRY_CAST(last_normalized_price AS BIGINT) END AS page_price,
         {_json_int('vb', '$.propertyDetails.normalizedPrice')} AS api_price
  FROM (SELECT *, {_VALID_BODY} FROM ({ATTACH_DETAILS})))
WHERE page_price IS DISTINCT FROM api_price
"""

DETAIL_DOCUMENT_SCAN = f"""
SELECT doc_name, uploaded_at, ok AS parsed,
       CASE WHEN ok THEN {_json_int('vb', '$.propertyDetails.id')} END AS listing_id,
       CASE WHEN ok AND json_type(vb, '$.propertyDetails.propertyId') = 'VARCHAR'
            THEN json_extract_string(vb, '$.propertyDetails.propertyId') END AS property_id,
       CASE WHEN ok THEN {_json_int('vb', '$.propertyDetails.normalizedPrice')} END AS normalized_price,
       CASE WHEN ok AND json_type(vb, '$.propertyDetails.livingArea') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(vb, '$.propertyDetails.livingArea') AS DOUBLE) END AS living_area,
       CASE WHEN ok THEN coalesce(json_type(vb, '$.viewData') = 'OBJECT', false) END AS has_view
FROM (SELECT *, {_IS_OBJECT} AS ok FROM (SELECT *, {_VALID_BODY} FROM raw_documents))
"""

def _json_text(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"


def _json_number(doc: str, path: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) END")


_TRANSIT_PATH = "$.propertyDetails.commuteTimes.defaultPois.transportations"

RAW_FIELDS = f"""
SELECT doc_name, search_date, {_json_int('vb', '$.propertyDetails.id')} AS id,
       {_json_int('vb', '$.propertyDetails.normalizedPrice')} AS normalized_price,
       {_json_number('vb', '$.propertyDetails.livingArea')} AS living_area,
       {_json_text('vb', '$.propertyDetails.searchCity')} AS search_city,
       {_json_text('vb', '$.viewData.viewDataWeb.webView.title')} AS title,
       CASE WHEN json_type(vb, '{_TRANSIT_PATH}') = 'ARRAY' THEN json_extract(vb, '{_TRANSIT_PATH}') END AS stops
FROM (SELECT *, {_VALID_BODY} FROM ({RAW_PUBLISH_RERUN}))
"""


def snapshot_sql(as_of: str) -> str:
    """Reference SQL of the snapshot on ``as_of``."""
    return f"""
SELECT id AS propertyDetails_id, doc_name, search_date, normalized_price, living_area, search_city, title FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY search_date DESC, doc_name DESC) AS rn
  FROM ({RAW_FIELDS}) WHERE id IS NOT NULL AND search_date <= {as_of}) WHERE rn = 1
"""


SNAPSHOT_AS_OF = snapshot_sql("DATE '2026-04-08'")

SNAPSHOT_DIFF = f"""
SELECT a.propertyDetails_id, CASE WHEN b.propertyDetails_id IS NULL THEN 'added' ELSE 'price_changed' END AS kind,
       b.normalized_price AS price_before, a.normalized_price AS price_after
FROM ({snapshot_sql("DATE '2026-04-12'")}) a LEFT JOIN ({snapshot_sql("DATE '2026-04-05'")}) b USING (propertyDetails_id)
WHERE b.propertyDetails_id IS NULL OR a.normalized_price IS DISTINCT FROM b.normalized_price
"""

TRANSIT_PROXIMITY = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY search_date DESC, doc_name DESC) AS rn
                 FROM ({RAW_FIELDS}) WHERE id IS NOT NULL) WHERE rn = 1),
e AS (SELECT id, {_json_int('x', '$.minutes')} AS minutes, {_json_text('x', '$.name')} AS name
      FROM (SELECT id, unnest(CAST(stops AS JSON[])) AS x FROM latest)),
m AS (SELECT id, min(minutes) AS min_minutes FROM e GROUP BY id),
n AS (SELECT e.id, min(e.name) AS nearest_name FROM e JOIN m ON e.id = m.id AND e.minutes = m.min_minutes GROUP BY e.id)
SELECT l.id AS propertyDetails_id, l.search_city, m.min_minutes, n.nearest_name,
       CAST(coalesce(json_array_length(l.stops), 0) AS INTEGER) AS n_stops
FROM latest l LEFT JOIN m ON m.id = l.id LEFT JOIN n ON n.id = l.id
"""

COMMUTE_BUCKETS = f"""
SELECT search_city, CASE WHEN min_minutes IS NULL THEN 'none' WHEN min_minutes <= 5 THEN '0-5'
                         WHEN min_minutes <= 10 THEN '6-10' WHEN min_minutes <= 20 THEN '11-20' ELSE '21+' END AS bucket,
       count(*) AS n
FROM ({TRANSIT_PROXIMITY}) GROUP BY ALL
"""

TRANSIT_TYPE_SHARE_BY_CITY = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY search_date DESC, doc_name DESC) AS rn
                 FROM ({RAW_FIELDS}) WHERE id IS NOT NULL) WHERE rn = 1),
e AS (SELECT id, {_json_int('x', '$.minutes')} AS minutes, {_json_text('x', '$.name')} AS name,
             {_json_text('x', '$.transportType')} AS kind
      FROM (SELECT id, unnest(CAST(stops AS JSON[])) AS x FROM latest)),
nearest AS (
  SELECT id, kind FROM (SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY minutes, name NULLS LAST, kind NULLS LAST) AS rn FROM e WHERE minutes IS NOT NULL) WHERE rn = 1)
SELECT c.search_city, c.kind AS transit_type, c.n, t.n_listings, c.n / t.n_listings AS share
FROM (SELECT search_city, kind, count(*) AS n FROM latest JOIN nearest USING (id) WHERE kind IS NOT NULL GROUP BY ALL) c
JOIN (SELECT search_city, count(*) AS n_listings FROM latest GROUP BY ALL) t
  ON c.search_city IS NOT DISTINCT FROM t.search_city
"""

def _pd(field: str) -> str:
    return f"$.propertyDetails.{field}"


_TAGS = (f"CASE WHEN json_type(vb, '{_pd('tags')}') = 'ARRAY' THEN list_transform("
         f"CAST(json_extract(vb, '{_pd('tags')}') AS JSON[]), "
         "lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END) END")

def _trimmed(source: str, stamped: bool = False, extra: str = "") -> str:
    """Typed, trimmed fields of the JSON ``body`` of each ``source`` row; with ``stamped``,
    the four search-context fields come from the row (id, city, radius, run date)."""
    def ctx(field: str, value: str) -> str:
        return value if stamped else _json_text("vb", _pd(field))

    return f"""
SELECT doc_name, search_date, {extra}
  {_json_text('vb', _pd('description'))} AS propertyDetails_description,
  {_json_text('vb', '$.propertyDetails."energy.label"')} AS propertyDetails_energy_label,
  {_json_int('vb', _pd('floorLevel'))} AS propertyDetails_floorLevel,
  {_json_int('vb', _pd('id'))} AS propertyDetails_id,
  {_json_text('vb', _pd('lastUpdated'))} AS propertyDetails_lastUpdated,
  {_json_number('vb', _pd('livingArea'))} AS propertyDetails_livingArea,
  {_json_int('vb', _pd('normalizedPrice'))} AS propertyDetails_normalizedPrice,
  {_json_number('vb', _pd('numberOfRooms'))} AS propertyDetails_numberOfRooms,
  {_json_text('vb', _pd('offerType'))} AS propertyDetails_offerType,
  {ctx('propertyId', 'id')} AS propertyDetails_propertyId,
  {_json_text('vb', _pd('propertyType'))} AS propertyDetails_propertyType,
  {ctx('searchCity', 'city')} AS propertyDetails_searchCity,
  {ctx('searchDate', "strftime(search_date, '%y%m%d')")} AS propertyDetails_searchDate,
  {ctx('searchRadius', 'radius')} AS propertyDetails_searchRadius,
  {_TAGS} AS propertyDetails_tags,
  {_json_int('vb', _pd('yearBuilt'))} AS propertyDetails_yearBuilt,
  {_json_text('vb', _pd('address.locality'))} AS propertyDetails_address_locality,
  {_json_text('vb', _pd('address.postalCode'))} AS propertyDetails_address_postalCode,
  {_json_text('vb', _pd('address.street'))} AS propertyDetails_address_street,
  {_json_number('vb', _pd('geoCoordinates.latitude'))} AS propertyDetails_geoCoordinates_latitude,
  {_json_number('vb', _pd('geoCoordinates.longitude'))} AS propertyDetails_geoCoordinates_longitude,
  {_json_text('vb', '$.viewData.viewDataWeb.webView.title')} AS viewData_viewDataWeb_webView_title
FROM (SELECT *, {_VALID_BODY} FROM ({source}))
"""


TRIMMED_DOCUMENTS = _trimmed(RAW_PUBLISH_RERUN)
DAY_DOCUMENTS = _trimmed(f"""
SELECT id || '_' || strftime({RUN_DATE}, '%y%m%d') || '_' || city || '_' || radius || 'km.gz' AS doc_name,
       {RUN_DATE} AS search_date, id, city, radius, body
FROM ({ATTACH_DETAILS})""", stamped=True)

DROP_BULKY_COLUMNS = f"SELECT * EXCLUDE (search_date) FROM ({TRIMMED_DOCUMENTS})"

_STORE_COLUMNS = ("propertyDetails_id, propertyDetails_normalizedPrice, propertyDetails_livingArea, "
                  "propertyDetails_numberOfRooms, propertyDetails_yearBuilt, propertyDetails_propertyType, "
                  "propertyDetails_offerType, propertyDetails_tags, propertyDetails_description, "
                  "propertyDetails_lastUpdated, propertyDetails_propertyId, propertyDetails_searchCity, "
                  "propertyDetails_searchRadius, propertyDetails_searchDate, propertyDetails_address_street, "
                  "propertyDetails_address_postalCode, propertyDetails_address_locality, "
                  "propertyDetails_geoCoordinates_latitude, propertyDetails_geoCoordinates_longitude, "
                  "viewData_viewDataWeb_webView_title")


def _kept_source(where: str, docs: str = TRIMMED_DOCUMENTS) -> str:
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY propertyDetails_id
                               ORDER BY propertyDetails_searchDate DESC NULLS LAST, doc_name DESC) AS rn
  FROM ({docs}) WHERE propertyDetails_id IS NOT NULL AND {where}) WHERE rn = 1
"""


UPSERT = f"""
WITH src AS ({_kept_source(f"search_date = {LOAD_DATE}")})
SELECT {_STORE_COLUMNS} FROM property_store
WHERE propertyDetails_id IS NULL OR propertyDetails_id NOT IN (SELECT propertyDetails_id FROM src)
UNION ALL
SELECT {_STORE_COLUMNS.replace("propertyDetails_livingArea,",
                               "TRY_CAST(trunc(propertyDetails_livingArea) AS BIGINT) AS propertyDetails_livingArea,")}
FROM src
"""

_EVOLVED = _STORE_COLUMNS + ", propertyDetails_floorLevel, propertyDetails_energy_label"
_TARGET_EVOLVED = _STORE_COLUMNS.replace(
    "propertyDetails_livingArea,", "CAST(propertyDetails_livingArea AS DOUBLE) AS propertyDetails_livingArea,") + \
    ", CAST(NULL AS BIGINT) AS propertyDetails_floorLevel, CAST(NULL AS VARCHAR) AS propertyDetails_energy_label"


def _evolving(where: str, docs: str = TRIMMED_DOCUMENTS) -> str:
    return f"""
WITH src AS ({_kept_source(where, docs)})
SELECT {_TARGET_EVOLVED} FROM property_store
WHERE propertyDetails_id IS NULL OR propertyDetails_id NOT IN (SELECT propertyDetails_id FROM src)
UNION ALL
SELECT {_EVOLVED} FROM src
"""


UPSERT_EVOLVING = _evolving("true")
LOAD_DAY_UPSERT = _evolving(f"search_date = {LOAD_DATE}")
DAILY_REFRESH = _evolving("true", DAY_DOCUMENTS)
LOAD_DAY_OVERWRITE = f"SELECT {_EVOLVED} FROM ({TRIMMED_DOCUMENTS}) WHERE search_date = {LOAD_DATE}"

RESUME_PAGE_DOWNLOAD = f"""
WITH conf AS (SELECT city, radius, min(base_url) AS base_url FROM searches GROUP BY city, radius),
g AS (SELECT DISTINCT p.search_date, p.city, p.radius, conf.base_url FROM ({PAGE_SCAN}) p
      JOIN conf ON conf.city = p.city AND conf.radius = p.radius),
e AS (SELECT g.*, unnest(range(1, coalesce(l.last_page, 1) + 1)) AS page_no
      FROM g LEFT JOIN ({LAST_PAGE_NUMBER}) l USING (search_date, city, radius))
SELECT search_date, city, radius, CAST(page_no AS INTEGER) AS page_no,
       base_url || city || '?pn=' || CAST(page_no AS VARCHAR) || '&r=' || radius || '&map=1' AS url
FROM e WHERE NOT EXISTS (SELECT 1 FROM ({PAGE_SCAN}) p WHERE p.search_date = e.search_date AND p.city = e.city
                         AND p.radius = e.radius AND p.page_no = e.page_no)
"""

LISTING_PRICES_LEGACY = f"""
SELECT file_path, pos, heading,
       regexp_replace(CASE WHEN e > b THEN substring(heading, b + 1, e - b) ELSE '' END, '[^0-9]', '', 'g') AS price_legacy,
       price,
       regexp_replace(CASE WHEN e > b THEN substring(heading, b + 1, e - b) ELSE '' END, '[^0-9]', '', 'g') = price AS agree
FROM (SELECT *, CASE WHEN strpos(heading, 'CHF') > 0 THEN strpos(heading, 'CHF') + 3 ELSE 3 END AS b,
             CASE WHEN strpos(heading, '.' || chr(226) || chr(128) || chr(148)) > 0
                  THEN strpos(heading, '.' || chr(226) || chr(128) || chr(148)) - 1 ELSE length(heading) - 1 END AS e
      FROM ({LISTING_PRICES}))
"""


def _struct_list(path: str, fields: list[tuple[str, str]]) -> str:
    """A JSON list of objects as a list of structs with strictly typed fields."""
    readers = {"int": _json_int, "text": _json_text}
    members = ", ".join(f"{name} := {readers[kind]('x', '$.' + name)}" for name, kind in fields)
    return (f"CASE WHEN json_type(vb, '{path}') = 'ARRAY' THEN list_transform("
            f"CAST(json_extract(vb, '{path}') AS JSON[]), lambda x: struct_pack({members})) END")


_IMAGES = _struct_list(_pd("images"), [("height", "int"), ("url", "text"), ("width", "int")])
_PDFS = _struct_list(_pd("pdfs"), [("url", "text")])
_STOPS = _struct_list(_TRANSIT_PATH, [("minutes", "int"), ("name", "text"), ("transportType", "text")])

FLATTEN_STRUCTS = f"""
SELECT doc_name, propertyDetails_description, propertyDetails_energy_label, propertyDetails_floorLevel,
       propertyDetails_id, images AS propertyDetails_images, propertyDetails_lastUpdated, propertyDetails_livingArea,
       propertyDetails_normalizedPrice, propertyDetails_numberOfRooms, propertyDetails_offerType,
       pdfs AS propertyDetails_pdfs, propertyDetails_propertyId, propertyDetails_propertyType,
       propertyDetails_searchCity, propertyDetails_searchDate, propertyDetails_searchRadius, propertyDetails_tags,
       propertyDetails_yearBuilt, propertyDetails_address_locality, propertyDetails_address_postalCode,
       propertyDetails_address_street, propertyDetails_geoCoordinates_latitude,
       propertyDetails_geoCoordinates_longitude,
       stops AS propertyDetails_commuteTimes_defaultPois_transportations,
       structured AS viewData_viewDataWeb_webView_structuredData, viewData_viewDataWeb_webView_title
FROM ({_trimmed(RAW_PUBLISH_RERUN, extra=(
    f"{_IMAGES} AS images, {_PDFS} AS pdfs, {_STOPS} AS stops, "
    f"{_json_text('vb', '$.viewData.viewDataWeb.webView.structuredData')} AS structured,"))})
"""

FLATTEN_EXPLODE = f"""
SELECT doc_name, propertyDetails_id, CAST(pos AS INTEGER) AS pos, s.minutes AS transit_minutes,
       s.name AS transit_name, s.transportType AS transit_type
FROM (SELECT doc_name, propertyDetails_id, unnest(range(len(l))) AS pos, unnest(l) AS s
      FROM (SELECT *, propertyDetails_commuteTimes_defaultPois_transportations AS l FROM ({FLATTEN_STRUCTS}))
      WHERE len(l) > 0)
UNION ALL
SELECT doc_name, propertyDetails_id, NULL, NULL, NULL, NULL FROM ({FLATTEN_STRUCTS})
WHERE coalesce(len(propertyDetails_commuteTimes_defaultPois_transportations), 0) = 0
"""

RELISTING_GROUPS = f"""
WITH RECURSIVE m AS (
  SELECT DISTINCT propertyDetails_id AS id, img.url AS url
  FROM (SELECT propertyDetails_id, unnest(propertyDetails_images) AS img FROM ({FLATTEN_STRUCTS})
        WHERE propertyDetails_id IS NOT NULL)
  WHERE img.url IS NOT NULL),
e AS (SELECT DISTINCT a.id AS a, b.id AS b FROM m a JOIN m b ON a.url = b.url),
reach(id, other) AS (SELECT a, b FROM e UNION SELECT reach.id, e.b FROM reach JOIN e ON e.a = reach.other),
g AS (SELECT id, min(other) AS group_id FROM reach GROUP BY id),
sz AS (SELECT group_id, count(*) AS group_size FROM g GROUP BY group_id)
SELECT g.id AS propertyDetails_id, g.group_id, sz.group_size FROM g JOIN sz USING (group_id) WHERE group_size >= 2
"""

def _stamped(body: str, listing_id: str, city: str, radius: str) -> str:
    patch = (f"json_object('propertyDetails', json_object('propertyId', {listing_id}, 'searchCity', {city}, "
             f"'searchRadius', {radius}, 'searchDate', strftime({RUN_DATE}, '%y%m%d')))")
    return f"CAST(json_merge_patch({body}, {patch}) AS VARCHAR)"


STAMP_SEARCH_CONTEXT = f"""
SELECT id, city AS search_city, radius AS search_radius, strftime({RUN_DATE}, '%y%m%d') AS search_date_text,
       {_stamped('body', 'id', 'city', 'radius')} AS document
FROM ({ATTACH_DETAILS})
"""

LAND_DETAIL_DOCUMENTS = f"""
SELECT id || '_' || strftime({RUN_DATE}, '%y%m%d') || '_' || city || '_' || radius || 'km.gz' AS doc_name,
       {RUN_DATE} AS search_date, id, city, radius,
       {_json_int('vb', _pd('normalizedPrice'))} AS normalized_price,
       {_stamped('body', 'id', 'city', 'radius')} AS document
FROM (SELECT *, {_VALID_BODY} FROM ({ATTACH_DETAILS}))
"""

RAW_PUBLISH = f"""
WITH new AS (SELECT doc_name, search_date, document FROM ({LAND_DETAIL_DOCUMENTS}))
SELECT doc_name, search_date, body AS document FROM ({RAW_PUBLISH_RERUN})
WHERE doc_name NOT IN (SELECT doc_name FROM new)
UNION ALL SELECT * FROM new
"""

SCHEMA_DRIFT_REPORT = f"""
WITH RECURSIVE docs AS (
  SELECT DISTINCT doc_name || '|' || CAST(uploaded_at AS VARCHAR) AS doc_key, search_date, CAST(vb AS JSON) AS v
  FROM (SELECT *, {_VALID_BODY} FROM raw_documents) WHERE {_IS_OBJECT}),
walk(doc_key, search_date, path, v) AS (
  SELECT doc_key, search_date, '', v FROM docs
  UNION ALL
  SELECT doc_key, search_date,
         CASE WHEN json_type(w.v) = 'OBJECT' THEN w.path || '/' || c.k ELSE w.path || '/[]' END,
         c.cv
  FROM walk w, LATERAL (
    SELECT k, json_extract(w.v, '$."' || k || '"') AS cv FROM (SELECT unnest(json_keys(w.v)) AS k)
    WHERE json_type(w.v) = 'OBJECT'
    UNION ALL
    SELECT NULL, x FROM (SELECT unnest(CAST(w.v AS JSON[])) AS x) WHERE json_type(w.v) = 'ARRAY') c),
kinds AS (
  SELECT DISTINCT doc_key, search_date, substring(path, 2) AS path,
         CASE json_type(v) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
              WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'BIGINT' THEN 'integer'
              WHEN 'UBIGINT' THEN 'integer' ELSE 'number' END AS kind
  FROM walk WHERE path <> '')
SELECT path, kind, count(*) AS n_docs, min(search_date) AS first_date, max(search_date) AS last_date
FROM kinds GROUP BY path, kind
"""

LISTING_PRICE_HISTORY = f"""
WITH p AS (SELECT id, search_date, CAST(last_normalized_price AS BIGINT) AS price, city
           FROM ({SCRAPED_LISTINGS}) WHERE last_normalized_price <> ''),
f AS (SELECT *, CASE WHEN lag(price) OVER (PARTITION BY id ORDER BY search_date) IS NOT DISTINCT FROM price
                     THEN 0 ELSE 1 END AS new FROM p),
s AS (SELECT *, CAST(sum(new) OVER (PARTITION BY id ORDER BY search_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell FROM f)
SELECT id, spell, any_value(price) AS price, min(search_date) AS first_date, max(search_date) AS last_date,
       CAST(count(*) AS INTEGER) AS n_days, arg_max(city, search_date) AS city
FROM s GROUP BY id, spell
"""

TRUNCATED_PAGES = f"""
SELECT file_path, search_date, city, radius, page_no, landed_at, length(html) AS n_chars FROM ({PAGE_SCAN})
WHERE NOT regexp_matches(lower(html), '</html\\s*>\\s*$')
"""

BY_QUERY = {
    "page_scan": PAGE_SCAN, "page_links": PAGE_LINKS, "web_page_links": WEB_PAGE_LINKS,
    "listing_ids": LISTING_IDS, "listing_prices": LISTING_PRICES, "pair_ids_prices": PAIR_IDS_PRICES,
    "rejected_pages": REJECTED_PAGES, "latest_price_per_id": LATEST_PRICE_PER_ID,
    "scraped_listings": SCRAPED_LISTINGS, "last_page_number": LAST_PAGE_NUMBER,
    "search_page_urls": SEARCH_PAGE_URLS, "stored_fingerprints": STORED_FINGERPRINTS,
    "stored_for_scraped": STORED_FOR_SCRAPED, "new_or_changed_by_id": NEW_OR_CHANGED_BY_ID,
    "daily_change_detection": DAILY_CHANGE_DETECTION, "changed_id_list": CHANGED_ID_LIST,
    "detail_requests": DETAIL_REQUESTS, "response_outcomes": RESPONSE_OUTCOMES,
    "store_current_rows": STORE_CURRENT_ROWS, "serving_table": SERVING_TABLE, "value_for_money": VALUE_FOR_MONEY,
    "location_summary": LOCATION_SUMMARY, "amenity_share_by_city": AMENITY_SHARE_BY_CITY,
    "rooms_band_price_per_area": ROOMS_BAND_PRICE_PER_AREA, "store_key_audit": STORE_KEY_AUDIT,
    "event_latest_state": EVENT_LATEST_STATE,
    
    
    "days_on_market": DAYS_ON_MARKET, "price_change_events": PRICE_CHANGE_EVENTS,
    "price_drop_alerts": PRICE_DROP_ALERTS, "cross_search_overlap": CROSS_SEARCH_OVERLAP,
    "search_inventory_daily": SEARCH_INVENTORY_DAILY, "delisted_listings": DELISTED_LISTINGS,
    "raw_publish_rerun": RAW_PUBLISH_RERUN, "stage_refresh": STAGE_REFRESH,
    "streaming_page_changes": STREAMING_PAGE_CHANGES, "streaming_response_outcomes": RESPONSE_OUTCOMES,
    "streaming_raw_latest": RAW_PUBLISH_RERUN,
    "accepted_bodies": ACCEPTED_BODIES, "attach_details": ATTACH_DETAILS, "retry_queue": RETRY_QUEUE,
    "fetch_failure_summary": FETCH_FAILURE_SUMMARY, "run_counts": RUN_COUNTS,
    "page_vs_detail_price_gap": PAGE_VS_DETAIL_PRICE_GAP, "detail_document_scan": DETAIL_DOCUMENT_SCAN,
    "snapshot_as_of": SNAPSHOT_AS_OF, "snapshot_diff": SNAPSHOT_DIFF, "transit_proximity": TRANSIT_PROXIMITY,
    "transit_type_share_by_city": TRANSIT_TYPE_SHARE_BY_CITY, "commute_buckets": COMMUTE_BUCKETS, "drop_bulky_columns": DROP_BULKY_COLUMNS, "upsert": UPSERT,
    "upsert_evolving": UPSERT_EVOLVING, "load_day_upsert": LOAD_DAY_UPSERT, "load_day_overwrite": LOAD_DAY_OVERWRITE,
    "resume_page_download": RESUME_PAGE_DOWNLOAD, "daily_refresh": DAILY_REFRESH, "page_ingest": PAGE_SCAN,
    "listing_prices_legacy": LISTING_PRICES_LEGACY, "flatten_structs": FLATTEN_STRUCTS,
    "flatten_explode": FLATTEN_EXPLODE, "relisting_groups": RELISTING_GROUPS,
    "stamp_search_context": STAMP_SEARCH_CONTEXT, "land_detail_documents": LAND_DETAIL_DOCUMENTS,
    "schema_drift_report": SCHEMA_DRIFT_REPORT, "listing_price_history": LISTING_PRICE_HISTORY,
    "truncated_pages": TRUNCATED_PAGES,
    "raw_publish": RAW_PUBLISH, "raw_document_export": f"SELECT doc_name, search_date, body AS document "
                                                      f"FROM ({RAW_PUBLISH_RERUN})",
}
