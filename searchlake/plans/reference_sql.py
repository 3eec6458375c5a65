"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

The input tables are registered as views under their own names. Each constant
recomputes its result from the raw tables with plain SQL: the slug uses
``strip_accents`` (canonical accents only, enough for the catalog and log
text), and the keyword search is a brute-force join over all shared grams.
"""

# Building blocks shared by the statements below; each is a list of CTEs.
SLUG = ("regexp_replace(regexp_replace(lower(regexp_replace(strip_accents({x}), '[^\\x00-\\x7F]', '', 'g')),"
        " '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g')")


def _slug(x: str) -> str:
    return SLUG.format(x=x)


MATCH_CTES = f"""
cat AS (SELECT _id, slug, title, genres FROM title_catalog),
n_docs AS (SELECT count(*)::DOUBLE AS n FROM cat),
cat_grams AS (
  SELECT _id, g AS gram, count(*) AS cnt FROM (
    SELECT _id, substr(slug, i::INTEGER, 2) AS g FROM cat, range(1, length(slug)) t(i)
    UNION ALL
    SELECT _id, substr(slug, i::INTEGER, 3) AS g FROM cat, range(1, length(slug) - 1) t(i)
  ) GROUP BY ALL),
gram_stats AS (SELECT gram, count(*) AS df, sum(cnt) AS total_count FROM cat_grams GROUP BY gram),
vocab AS (
  SELECT gram, df, total_count, ln((1 + n) / (1 + df)) + 1 AS idf
  FROM gram_stats, n_docs WHERE df >= 2 AND df <= 0.95 * n
  ORDER BY total_count DESC, gram LIMIT 30000),
cat_raw AS (SELECT _id, c.gram, cnt * idf AS raw FROM cat_grams c JOIN vocab v USING (gram)),
cat_w AS (SELECT _id, gram, raw / sqrt(sum(raw * raw) OVER (PARTITION BY _id)) AS weight FROM cat_raw),
q AS (SELECT DISTINCT {_slug("coalesce(keyword, 'None')")} AS q FROM search_log),
q_slugs AS (SELECT q FROM q WHERE q <> ''),
q_grams AS (
  SELECT q, g AS gram, count(*) AS cnt FROM (
    SELECT q, substr(q, i::INTEGER, 2) AS g FROM q_slugs, range(1, length(q)) t(i)
    UNION ALL
    SELECT q, substr(q, i::INTEGER, 3) AS g FROM q_slugs, range(1, length(q) - 1) t(i)
  ) GROUP BY ALL),
q_raw AS (SELECT q, g.gram, cnt * idf AS raw FROM q_grams g JOIN vocab v USING (gram)),
q_w AS (SELECT q, gram, raw / sqrt(sum(raw * raw) OVER (PARTITION BY q)) AS weight FROM q_raw),
scores AS (
  SELECT q, _id, round(sum(qw.weight * cw.weight), 6) AS score
  FROM q_w qw JOIN cat_w cw USING (gram) GROUP BY q, _id),
ranked AS (
  SELECT s.q, s._id, c.title, c.slug AS title_slug, c.genres, s.score,
         row_number() OVER (PARTITION BY s.q ORDER BY s.score DESC, c.slug, s._id) AS rn
  FROM scores s JOIN cat c USING (_id) WHERE s.score > 0),
keyword_match AS (
  SELECT qs.q AS keyword_slug, r._id AS title_id, r.title, r.title_slug,
         coalesce(r.score, 0.0) AS score, coalesce(r.score, 0.0) >= 0.5 AS matched, r.genres
  FROM q_slugs qs LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON r.q = qs.q)
"""

NORMALIZED_CTES = MATCH_CTES + f""",
rows_in_day AS (
  SELECT eventid AS event_id, datetime AS date_log,
         coalesce(nullif(user_id, ''), '00000000') AS user_id, keyword AS original_keyword, category,
         proxy_isp, platform, networkType AS networktype, action, userPlansMap AS userplansmap,
         replace(substr(datetime, 1, 10), '-', '') AS date_key,
         {_slug("coalesce(keyword, 'None')")} AS original_keyword_slug
  FROM search_log WHERE replace(substr(datetime, 1, 10), '-', '') = log_date),
normalized AS (
  SELECT r.*,
    CASE WHEN m.matched THEN array_to_string(list_filter(
           list_transform(regexp_split_to_array(coalesce(m.genres, ''), '[|,/;]'), lambda x: trim(x)),
           lambda x: length(x) > 0), '; ') ELSE 'not_matched' END AS keyword_category,
    CASE WHEN m.matched THEN m.title ELSE 'not_matched' END AS keyword_normalized,
    CASE WHEN m.matched THEN m.title_slug ELSE 'not_matched' END AS keyword_normalized_slug
  FROM rows_in_day r LEFT JOIN keyword_match m ON m.keyword_slug = r.original_keyword_slug
  WHERE r.original_keyword_slug <> '')
"""

STAR_CTES = NORMALIZED_CTES + """,
dim_category AS (
  SELECT row_number() OVER (ORDER BY first_day, category_name)::INTEGER AS category_key, category_name
  FROM (SELECT trim(n) AS category_name, min(date_key) AS first_day
        FROM (SELECT date_key, unnest(string_split(keyword_category, ';')) AS n FROM normalized)
        GROUP BY 1)),
dim_platform AS (
  SELECT row_number() OVER (ORDER BY first_day, platform)::INTEGER AS platform_key, platform
  FROM (SELECT coalesce(lower(trim(platform)), 'unknown') AS platform, min(date_key) AS first_day
        FROM normalized GROUP BY 1)),
net_rows AS (
  SELECT date_key, coalesce(lower(trim(proxy_isp)), 'unknown') AS proxy_isp,
    CASE WHEN lower(trim(networktype)) = 'wifi' THEN 'wifi'
         WHEN lower(trim(networktype)) IN ('ethernet', 'cab') THEN 'ethernet'
         WHEN lower(trim(networktype)) IN ('3g', '4g', '5g', 'wwan') THEN 'cellular'
         WHEN contains(lower(trim(networktype)), 'tethering') THEN 'tethering'
         WHEN lower(trim(networktype)) = 'no_internet' THEN 'no_internet'
         ELSE 'others' END AS network_type,
    CASE WHEN lower(trim(proxy_isp)) IN ('cmc', 'fpt', 'hanot telecom', 'htvc', 'mobipone', 'netnam', 'sctv',
                                         'spt', 'viettel', 'vinaphone', 'vnpt', 'vtc') THEN 'local'
         WHEN lower(trim(proxy_isp)) IN ('akamai', 'alibaba', 'amazon', 'aws', 'azure', 'cloudflare',
              'digitalocean', 'fastly', 'gcp', 'google', 'ibm', 'linode', 'microsoft', 'oracle', 'ovh')
         THEN 'international' ELSE 'unknown' END AS isp_group
  FROM normalized),
dim_network AS (
  SELECT row_number() OVER (ORDER BY first_day, proxy_isp, network_type)::INTEGER AS network_key,
         proxy_isp, network_type, isp_group
  FROM (SELECT proxy_isp, network_type, isp_group, min(date_key) AS first_day FROM net_rows GROUP BY ALL)),
plan_rows AS (
  SELECT user_id, trim(split_part(item, ':', 1)) AS plan_name, trim(split_part(item, ':', 2)) AS plan_type,
         CAST(strptime(log_date, '%Y%m%d') AS DATE) AS day
  FROM (SELECT user_id, log_date, datetime, unnest(userPlansMap) AS item FROM search_log)
  WHERE contains(item, ':') AND CAST(TRY_CAST(datetime AS TIMESTAMP) AS DATE) = CAST(strptime(log_date, '%Y%m%d') AS DATE)),
new_subs AS (
  SELECT lower(plan_name) AS plan_name, lower(plan_type) AS plan_type, min(day) AS first_day
  FROM plan_rows GROUP BY 1, 2),
dim_subscription AS (
  SELECT subscription_key, plan_name, plan_type, is_paid FROM prior_subscriptions
  UNION ALL
  SELECT (SELECT max(subscription_key) FROM prior_subscriptions)
         + row_number() OVER (ORDER BY first_day, plan_name, plan_type),
         plan_name, plan_type, CASE WHEN plan_type = 'giftcode' THEN 0 ELSE 1 END
  FROM new_subs n WHERE NOT EXISTS (SELECT 1 FROM prior_subscriptions p
                                    WHERE p.plan_name = n.plan_name AND p.plan_type = n.plan_type)),
obs AS (
  SELECT DISTINCT p.user_id, s.subscription_key, p.day
  FROM plan_rows p JOIN dim_subscription s ON s.plan_name = lower(p.plan_name) AND s.plan_type = lower(p.plan_type)),
win AS (SELECT CAST(strptime(min(log_date), '%Y%m%d') AS DATE) AS w0,
               CAST(strptime(max(log_date), '%Y%m%d') AS DATE) AS w1 FROM search_log),
runs AS (
  SELECT user_id, subscription_key, min(day) AS run_start, max(day) AS run_end FROM (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id, subscription_key ORDER BY day) AS INTEGER) AS grp
    FROM obs) GROUP BY user_id, subscription_key, grp),
ext AS (
  SELECT r.user_id, r.subscription_key, r.run_end FROM runs r, win
  JOIN prior_plan_spells p ON p.is_effective = 1 AND p.user_id IS NOT DISTINCT FROM r.user_id
       AND p.subscription_key = r.subscription_key
  WHERE r.run_start = win.w0),
prior_next AS (
  SELECT p.user_plan_key, p.user_id, p.subscription_key,
    CASE WHEN p.is_effective = 1 AND e.run_end IS NOT NULL AND e.run_end = w1 THEN 1
         WHEN p.is_effective = 1 THEN 0 ELSE p.is_effective END AS is_effective,
    p.first_effective_date,
    CASE WHEN p.is_effective = 1 AND e.run_end IS NOT NULL THEN e.run_end ELSE p.recent_effective_date END
      AS recent_effective_date,
    CASE WHEN p.is_effective = 1 AND e.run_end IS NOT NULL AND e.run_end <> w1 THEN e.run_end
         WHEN p.is_effective = 1 AND e.run_end IS NULL THEN p.recent_effective_date
         ELSE p.last_effective_date END AS last_effective_date
  FROM prior_plan_spells p CROSS JOIN win
  LEFT JOIN ext e ON e.user_id IS NOT DISTINCT FROM p.user_id AND e.subscription_key = p.subscription_key),
fresh AS (
  SELECT r.* FROM runs r WHERE NOT EXISTS (
    SELECT 1 FROM ext e WHERE e.user_id IS NOT DISTINCT FROM r.user_id AND e.subscription_key = r.subscription_key
      AND e.run_end = r.run_end)),
bridge AS (
  SELECT * FROM prior_next
  UNION ALL
  SELECT (SELECT max(user_plan_key) FROM prior_plan_spells)
           + row_number() OVER (ORDER BY run_start, user_id, subscription_key),
         user_id, subscription_key, CASE WHEN run_end = w1 THEN 1 ELSE 0 END,
         run_start, run_end, CASE WHEN run_end = w1 THEN NULL ELSE run_end END
  FROM fresh CROSS JOIN win),
fact AS (
  SELECT DISTINCT n.event_id, TRY_CAST(n.date_log AS TIMESTAMP) AS datetime_log, n.date_key, n.user_id,
    CASE WHEN n.keyword_normalized <> 'not_matched' THEN n.keyword_normalized ELSE n.original_keyword END AS keyword,
    CASE WHEN n.keyword_normalized <> 'not_matched' THEN n.keyword_normalized_slug ELSE n.original_keyword_slug END
      AS keyword_slug,
    n.category, n.action, dn.network_key, dp.platform_key,
    c0.category_key AS main_keyword_category, c1.category_key AS sub1_keyword_category,
    c2.category_key AS sub2_keyword_category, c3.category_key AS sub3_keyword_category
  FROM normalized n
  LEFT JOIN dim_network dn ON dn.proxy_isp = lower(trim(n.proxy_isp)) AND dn.network_type =
    CASE WHEN lower(trim(n.networktype)) = 'wifi' THEN 'wifi'
         WHEN lower(trim(n.networktype)) IN ('ethernet', 'cab') THEN 'ethernet'
         WHEN lower(trim(n.networktype)) IN ('3g', '4g', '5g', 'wwan') THEN 'cellular'
         WHEN contains(lower(trim(n.networktype)), 'tethering') THEN 'tethering'
         WHEN lower(trim(n.networktype)) = 'no_internet' THEN 'no_internet' ELSE 'others' END
  LEFT JOIN dim_platform dp ON dp.platform = lower(trim(n.platform))
  LEFT JOIN dim_category c0 ON c0.category_name = trim(string_split(n.keyword_category, ';')[1])
  LEFT JOIN dim_category c1 ON c1.category_name = trim(string_split(n.keyword_category, ';')[2])
  LEFT JOIN dim_category c2 ON c2.category_name = trim(string_split(n.keyword_category, ';')[3])
  LEFT JOIN dim_category c3 ON c3.category_name = trim(string_split(n.keyword_category, ';')[4])),
dim_date AS (
  SELECT strftime(d, '%Y%m%d') AS date_key, CAST(d AS DATE) AS date, year(d)::INTEGER AS year,
         month(d)::INTEGER AS month, day(d)::INTEGER AS day, (dayofweek(d) + 1)::INTEGER AS day_of_week
  FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)),
base AS (
  SELECT f.event_id, f.date_key, d.day, d.month, d.year, d.day_of_week,
    CASE WHEN hour(f.datetime_log) BETWEEN 1 AND 4 THEN 'Late Night'
         WHEN hour(f.datetime_log) BETWEEN 5 AND 8 THEN 'Early Morning'
         WHEN hour(f.datetime_log) BETWEEN 9 AND 12 THEN 'Morning'
         WHEN hour(f.datetime_log) BETWEEN 13 AND 16 THEN 'Afternoon'
         WHEN hour(f.datetime_log) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_slot,
    f.user_id,
    CASE WHEN f.user_id = '00000000' THEN 'guest'
         WHEN EXISTS (SELECT 1 FROM bridge b WHERE b.user_id = f.user_id AND b.first_effective_date <= d.date
                      AND (b.recent_effective_date IS NULL OR b.recent_effective_date >= d.date)) THEN 'plan'
         ELSE 'noplan' END AS user_state_at_search,
    CASE WHEN p.platform IS NULL THEN NULL
         WHEN p.platform IN ('android', 'ios') THEN 'mobile' WHEN contains(p.platform, 'smart') THEN 'smarttv'
         WHEN contains(p.platform, 'ottbox') THEN 'ottbox' WHEN contains(p.platform, 'web') THEN 'web'
         ELSE 'others' END AS device_type,
    n.proxy_isp AS network_name, n.isp_group AS network_location, f.keyword,
    c0.category_name AS main_category, c1.category_name AS sub1_category,
    c2.category_name AS sub2_category, c3.category_name AS sub3_category
  FROM fact f JOIN dim_date d USING (date_key)
  LEFT JOIN dim_platform p ON p.platform_key = f.platform_key
  LEFT JOIN dim_network n ON n.network_key = f.network_key
  LEFT JOIN dim_category c0 ON c0.category_key = f.main_keyword_category
  LEFT JOIN dim_category c1 ON c1.category_key = f.sub1_keyword_category
  LEFT JOIN dim_category c2 ON c2.category_key = f.sub2_keyword_category
  LEFT JOIN dim_category c3 ON c3.category_key = f.sub3_keyword_category
  WHERE f.category = 'enter'),
cat_mart AS (
  SELECT DISTINCT event_id, date_key, month, year, day, day_of_week, time_slot, user_id,
         user_state_at_search, device_type, category
  FROM (SELECT *, unnest(list_distinct(list_filter([main_category, sub1_category, sub2_category, sub3_category],
                                                   lambda x: x IS NOT NULL))) AS category
        FROM base WHERE main_category IS NOT NULL AND main_category <> 'not_matched'))
"""


def _with(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select.strip()


KEYWORD_TITLE_MATCH_SQL = _with(MATCH_CTES, """
SELECT keyword_slug, title_id, title, title_slug, score, matched FROM keyword_match""")

CATALOG_VOCABULARY_SQL = _with(MATCH_CTES, "SELECT gram, df, total_count, idf FROM vocab")

CATALOG_TFIDF_SQL = _with(MATCH_CTES, "SELECT _id, gram, weight FROM cat_w WHERE weight > 0")

NORMALIZE_SEARCHES_SQL = _with(NORMALIZED_CTES, """
SELECT event_id, date_log, user_id, original_keyword, category, proxy_isp, platform, networktype, action,
       userplansmap, date_key, original_keyword_slug, keyword_category, keyword_normalized,
       keyword_normalized_slug FROM normalized""")

TOP_CORRECTED_TITLES_SQL = _with(NORMALIZED_CTES, """
SELECT CAST(row_number() OVER (ORDER BY searches DESC, keyword NULLS LAST) AS INTEGER) AS rank, keyword, searches
FROM (SELECT CASE WHEN keyword_normalized <> 'not_matched' THEN keyword_normalized ELSE original_keyword END AS keyword,
             count(*) AS searches FROM normalized WHERE category = 'enter' GROUP BY 1)
ORDER BY searches DESC, keyword NULLS LAST LIMIT 10""")

UNMATCHED_KEYWORDS_SQL = _with(NORMALIZED_CTES, """
SELECT original_keyword_slug AS keyword_slug, count(*) AS searches, count(DISTINCT user_id) AS users
FROM normalized WHERE category = 'enter' AND keyword_normalized = 'not_matched' GROUP BY 1""")

MATCH_RATE_DAILY_SQL = _with(NORMALIZED_CTES, """
SELECT date_key, count(*) AS searches, count(*) FILTER (WHERE keyword_normalized <> 'not_matched') AS matched,
       (count(*) FILTER (WHERE keyword_normalized <> 'not_matched'))::DOUBLE / count(*) AS match_rate
FROM normalized WHERE category = 'enter' GROUP BY date_key""")

DIM_CATEGORY_SQL = _with(STAR_CTES, "SELECT category_key, category_name FROM dim_category")
DIM_PLATFORM_SQL = _with(STAR_CTES, "SELECT platform_key, platform FROM dim_platform")
DIM_NETWORK_SQL = _with(STAR_CTES, "SELECT network_key, proxy_isp, network_type, isp_group FROM dim_network")
DIM_SUBSCRIPTION_SQL = _with(STAR_CTES, "SELECT subscription_key, plan_name, plan_type, is_paid FROM dim_subscription")
BRIDGE_USER_PLAN_SQL = _with(STAR_CTES, """
SELECT user_plan_key, user_id, subscription_key, is_effective, first_effective_date, recent_effective_date,
       last_effective_date FROM bridge""")
FACT_SEARCH_SQL = _with(STAR_CTES, "SELECT * FROM fact")
MART_SEARCH_BASE_SQL = _with(STAR_CTES, "SELECT * FROM base")
MART_SEARCH_CATEGORY_SQL = _with(STAR_CTES, "SELECT * FROM cat_mart")
MART_PLAN_MONTH_SQL = _with(STAR_CTES, """
SELECT strftime(m, '%m/%Y') AS monthly_date_key, s.plan_name, s.plan_type, count(DISTINCT um.user_id) AS user_count
FROM (SELECT DISTINCT date_trunc('month', d.date) AS m, f.user_id FROM fact f JOIN dim_date d USING (date_key)
      WHERE f.category = 'enter') um
JOIN bridge b ON b.user_id = um.user_id AND b.first_effective_date <= last_day(um.m)
     AND (b.recent_effective_date IS NULL OR b.recent_effective_date >= um.m)
JOIN dim_subscription s ON s.subscription_key = b.subscription_key
GROUP BY m, s.plan_name, s.plan_type ORDER BY m, s.plan_name, s.plan_type""")
KPI_TOTALS_SQL = _with(STAR_CTES, """
SELECT count(*) AS searches, count(DISTINCT user_id) FILTER (WHERE user_id <> '00000000') AS logged_in_users
FROM base""")
VOLUME_BY_USER_STATE_SQL = _with(STAR_CTES, """
SELECT date_key, user_state_at_search, count(*) AS searches FROM base GROUP BY ALL""")
SLOT_CATEGORY_HEATMAP_SQL = _with(STAR_CTES, "SELECT time_slot, category, count(*) AS searches FROM cat_mart GROUP BY ALL")
TOP_KEYWORDS_SQL = _with(STAR_CTES, """
SELECT CAST(row_number() OVER (ORDER BY searches DESC, keyword NULLS LAST) AS INTEGER) AS rank, keyword, searches
FROM (SELECT keyword, count(*) AS searches FROM base GROUP BY keyword)
ORDER BY searches DESC, keyword NULLS LAST LIMIT 10""")
DAILY_ACTIVE_USERS_SQL = _with(STAR_CTES, """
SELECT date_key, count(DISTINCT user_id) FILTER (WHERE user_id <> '00000000') AS active_users,
       count(*) FILTER (WHERE user_id = '00000000') AS guest_searches, count(*) AS searches
FROM base GROUP BY date_key""")
READY_TO_CONVERT_USERS_SQL = _with(STAR_CTES, """
SELECT CAST(rank AS INTEGER) AS rank, user_id, searches FROM (
  SELECT user_id, searches, row_number() OVER (ORDER BY searches DESC, user_id) AS rank,
         count(*) OVER () AS n
  FROM (SELECT user_id, count(*) AS searches FROM base WHERE user_state_at_search = 'noplan' GROUP BY user_id))
WHERE rank <= ceil(0.3 * n)""")

LATE_EVENTS_SQL = """
SELECT log_date, substr(datetime, 1, 10) AS event_date,
       CAST(date_diff('day', strptime(log_date, '%Y%m%d')::DATE, TRY_CAST(substr(datetime, 1, 10) AS DATE))
            AS INTEGER) AS days_off,
       count(*) AS rows
FROM search_log
WHERE datetime IS NULL OR replace(substr(datetime, 1, 10), '-', '') <> log_date
GROUP BY 1, 2"""

MALFORMED_PLAN_ENTRIES_SQL = """
SELECT log_date, eventid, user_id, item, reason FROM (
  SELECT *, CASE WHEN item IS NULL OR NOT contains(item, ':') THEN 'no_separator'
                 WHEN trim(split_part(item, ':', 1)) = '' THEN 'empty_name'
                 WHEN trim(split_part(item, ':', 2)) = '' THEN 'empty_type'
                 WHEN len(string_split(item, ':')) > 2 THEN 'extra_pieces' END AS reason
  FROM (SELECT log_date, eventid, user_id, unnest(userPlansMap) AS item
        FROM search_log WHERE userPlansMap IS NOT NULL))
WHERE reason IS NOT NULL"""

_PROFILED = ["eventid", "datetime", "user_id", "keyword", "category", "proxy_isp", "platform", "networkType",
             "action"]

RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    [f"""SELECT log_date, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE trim({c}, ' ') = '') AS blanks FROM search_log GROUP BY log_date"""
     for c in _PROFILED]
    + ["""SELECT log_date, 'userPlansMap' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE userPlansMap IS NULL) AS nulls,
       count(*) FILTER (WHERE len(userPlansMap) = 0) AS blanks FROM search_log GROUP BY log_date"""])

CATALOG_GENRE_NORMALIZE_SQL = """
SELECT _id, array_to_string(l, '; ') AS genres_normalized, len(l)::INTEGER AS genre_count FROM (
  SELECT _id, list_filter(list_transform(regexp_split_to_array(genres, '[|,/;]'), lambda x: trim(x)),
                          lambda x: length(x) > 0) AS l
  FROM title_catalog)"""

DUPLICATE_EVENT_IDS_SQL = """
SELECT eventid, count(*) AS rows,
       count(DISTINCT (log_date, datetime, user_id, keyword, category, proxy_isp, platform, networkType, action,
                       userPlansMap)) AS versions,
       count(DISTINCT (log_date, datetime, user_id, keyword, category, proxy_isp, platform, networkType, action,
                       userPlansMap)) > 1 AS conflicting
FROM search_log WHERE eventid IS NOT NULL GROUP BY eventid HAVING count(*) > 1"""

ATTRIBUTE_CLASSIFY_SQL = """
SELECT platform, proxy_isp, networkType,
  CASE WHEN lower(trim(platform)) IN ('android', 'ios') THEN 'mobile'
       WHEN contains(lower(trim(platform)), 'smart') THEN 'smarttv'
       WHEN contains(lower(trim(platform)), 'ottbox') THEN 'ottbox'
       WHEN contains(lower(trim(platform)), 'web') THEN 'web' ELSE 'others' END AS device_type,
  CASE WHEN lower(trim(networkType)) = 'wifi' THEN 'wifi'
       WHEN lower(trim(networkType)) IN ('ethernet', 'cab') THEN 'ethernet'
       WHEN lower(trim(networkType)) IN ('3g', '4g', '5g', 'wwan') THEN 'cellular'
       WHEN contains(lower(trim(networkType)), 'tethering') THEN 'tethering'
       WHEN lower(trim(networkType)) = 'no_internet' THEN 'no_internet' ELSE 'others' END AS network_type,
  CASE WHEN lower(trim(proxy_isp)) IN ('cmc', 'fpt', 'hanot telecom', 'htvc', 'mobipone', 'netnam', 'sctv', 'spt',
                                       'viettel', 'vinaphone', 'vnpt', 'vtc') THEN 'local'
       WHEN lower(trim(proxy_isp)) IN ('akamai', 'alibaba', 'amazon', 'aws', 'azure', 'cloudflare', 'digitalocean',
                                       'fastly', 'gcp', 'google', 'ibm', 'linode', 'microsoft', 'oracle', 'ovh')
       THEN 'international' ELSE 'unknown' END AS isp_group,
  count(*) AS rows
FROM search_log GROUP BY platform, proxy_isp, networkType"""

CATALOG_DUPLICATE_SLUGS_SQL = """
SELECT slug, count(DISTINCT _id) AS titles, list_sort(list(DISTINCT _id)) AS ids
FROM title_catalog GROUP BY slug HAVING count(DISTINCT _id) > 1"""
