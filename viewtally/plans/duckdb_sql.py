"""DuckDB SQL stating what the queries return, used by the tests as an independent check.

The statements run over the input tables registered as views under their own
names (``view_log``, ``summary_shards``, ``shows``).  They restate the cleaning
rules with DuckDB's own functions (RE2 regular expressions, ``trim`` with a
character set, ``TRY_CAST``), so they share no expression code with the Spark
jobs.  Queries whose output carries the run's clock (``processed_ts``, the
report time) or an estimate have no statement here.
"""

from __future__ import annotations

from viewtally.functions.numbers import unicode_digit_table

# Python's white-space characters (what ``str.strip`` removes), by code point.
_WS_CODES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
             0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WS_CHARS_SQL = "||".join(f"chr({c})" for c in _WS_CODES)
WS_CLASS_RE2 = "[" + "".join(f"\\x{{{c:X}}}" for c in _WS_CODES) + "]"

CSV_FIELD_RE2 = r',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)'
QUOTED_RE2 = r'(?s)^"((?:[^"]|"")*)(?:"(.*))?$'
NUMBER_RE2 = (r"[+-]?(?:[0-9]+(?:_[0-9]+)*(?:\.(?:[0-9]+(?:_[0-9]+)*)?)?|\.[0-9]+(?:_[0-9]+)*)"
              r"(?:[eE][+-]?[0-9]+(?:_[0-9]+)*)?")
_SRC_DIGITS, _DST_DIGITS = unicode_digit_table()


def _decode(raw: str) -> str:
    return (f"CASE WHEN starts_with({raw}, '\"') THEN replace(regexp_extract({raw}, '{QUOTED_RE2}', 1), "
            f"'\"\"', '\"') || regexp_extract({raw}, '{QUOTED_RE2}', 2) ELSE {raw} END")


def _valid_date(col: str) -> str:
    return (f"(regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr({col}, 1, 4) <> '0000' "
            f"AND try_strptime({col}, '%Y-%m-%d') IS NOT NULL)")


def _as_date(col: str) -> str:
    return f"CASE WHEN {_valid_date(col)} THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"


_EXPORT_TEXT = "regexp_extract(file_name, '^view_log_([0-9]{4}-[0-9]{2}-[0-9]{2})_', 1)"
EXPORT_DATE_SQL = _as_date(_EXPORT_TEXT)

# Every view-log line with its outcome and parsed fields, then the clean rows.
CLEANING_CTE = f"""
WITH firsts AS (
  SELECT file_name, min(line_no) AS first_line_no FROM view_log GROUP BY file_name
), bodies AS (
  SELECT v.file_name, v.line_no, v.line, regexp_replace(v.line, '\\r$', '') AS body,
         v.line_no = f.first_line_no AS is_first
  FROM view_log v JOIN firsts f USING (file_name)
), split AS (
  SELECT *, CASE WHEN contains(body, '"') THEN regexp_extract_all(',' || body, '{CSV_FIELD_RE2}', 1)
                 ELSE string_split(body, ',') END AS raw
  FROM bodies
), decoded AS (
  SELECT *, len(raw) AS n_fields,
         {_decode('raw[1]')} AS f1, {_decode('raw[2]')} AS f2, {_decode('raw[3]')} AS f3,
         {_decode('raw[4]')} AS f4, {_decode('raw[5]')} AS f5
  FROM split
), typed AS (
  SELECT *, trim(f1, {WS_CHARS_SQL}) AS user_id, trim(f2, {WS_CHARS_SQL}) AS show_id,
         translate(trim(f3, {WS_CHARS_SQL}), '{_SRC_DIGITS}', '{_DST_DIGITS}') AS dur_text,
         trim(f4, {WS_CHARS_SQL}) AS device_type, trim(f5, {WS_CHARS_SQL}) AS view_date
  FROM decoded
), numbered AS (
  SELECT *, coalesce(regexp_full_match(dur_text, '{NUMBER_RE2}')
                     AND TRY_CAST(replace(dur_text, '_', '') AS DOUBLE) >= -9223372036854775808.0
                     AND TRY_CAST(replace(dur_text, '_', '') AS DOUBLE) < 9223372036854775808.0, false) AS dur_ok
  FROM typed
), classified AS (
  SELECT file_name, line_no, line, body, n_fields, dur_ok,
         CASE WHEN is_first THEN 'first_line' WHEN body = '' THEN 'empty'
              WHEN n_fields < 5 THEN 'too_few_fields' WHEN NOT dur_ok THEN 'bad_duration'
              ELSE 'clean' END AS outcome,
         user_id, show_id,
         CASE WHEN n_fields >= 5 AND dur_ok THEN CAST(trunc(TRY_CAST(replace(dur_text, '_', '') AS DOUBLE)) AS BIGINT)
         END AS duration_minutes,
         device_type, view_date, f1, f2, f3, f4, f5
  FROM numbered
), clean AS (
  SELECT file_name, line_no, user_id, show_id, duration_minutes, device_type, view_date, 'Unknown' AS genre
  FROM classified WHERE outcome = 'clean'
), rejects AS (
  SELECT file_name, line_no, line, outcome AS reject_reason
  FROM classified WHERE outcome IN ('too_few_fields', 'bad_duration')
)"""

_METRICS = ("CAST(sum(duration_minutes) AS BIGINT) AS total_watch_time, count(*) AS total_views, "
            "count(DISTINCT user_id) AS unique_users")
_HOURS = "round(CAST(sum(duration_minutes) AS BIGINT) / 60.0, 2)"

CLEAN_VIEWS = CLEANING_CTE + "\nSELECT * FROM clean"
REJECTED_LINES = CLEANING_CTE + "\nSELECT * FROM rejects"
REJECT_SUMMARY = CLEANING_CTE + """
SELECT file_name, reject_reason, count(*) AS n_lines, min(line_no) AS first_line_no,
       arg_min(line, line_no) AS sample_line
FROM rejects GROUP BY file_name, reject_reason"""
DEDUPLICATED_VIEWS = CLEANING_CTE + """
SELECT user_id, show_id, duration_minutes, device_type, view_date, genre, count(*) AS n_copies
FROM clean GROUP BY ALL"""
RAW_LOGS_TABLE = CLEANING_CTE + """
SELECT file_name, line_no, f1 AS user_id, f2 AS show_id, f3 AS duration_minutes, f4 AS device_type, f5 AS view_date
FROM classified WHERE outcome NOT IN ('first_line', 'empty')"""
INPUT_MANIFEST = f"""
SELECT file_name, count(*) AS n_lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS n_bytes,
       {EXPORT_DATE_SQL} AS export_date
FROM view_log GROUP BY file_name"""

_HEADER_NORM = (f"lower(trim(regexp_replace(regexp_replace(body, '^\\x{{FEFF}}', ''), "
                f"'{WS_CLASS_RE2}*,{WS_CLASS_RE2}*', ',', 'g'), {WS_CHARS_SQL}))")
HEADER_AUDIT = CLEANING_CTE + f""", heads AS (
  SELECT file_name, line AS first_line,
         {_HEADER_NORM} IN ('user_id,show_id,duration_minutes,device_type,view_date',
                            'user_id,show_id,duration_minutes,device_type,view_date,genre') AS has_header,
         body <> '' AND n_fields >= 5 AND dur_ok AS would_be_clean
  FROM classified WHERE outcome = 'first_line'
)
SELECT file_name, first_line, has_header, NOT has_header AND would_be_clean AS lost_record FROM heads"""
INVALID_VIEW_DATES = CLEANING_CTE + f"""
SELECT view_date, count(*) AS n_rows, count(DISTINCT file_name) AS n_files
FROM clean WHERE NOT {_valid_date('view_date')} GROUP BY view_date"""
DUPLICATE_LINE_REPORT = CLEANING_CTE + """, groups AS (
  SELECT view_date, duration_minutes, count(*) AS n_copies FROM clean
  GROUP BY user_id, show_id, duration_minutes, device_type, view_date, genre
)
SELECT view_date, CAST(sum(n_copies) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(n_copies - 1) AS BIGINT) AS n_extra, CAST(sum((n_copies - 1) * duration_minutes) AS BIGINT) AS extra_minutes
FROM groups GROUP BY view_date"""
LATE_ARRIVALS = CLEANING_CTE + f""", dated AS (
  SELECT {EXPORT_DATE_SQL} AS export_date, {_as_date('view_date')} AS view_day, duration_minutes FROM clean
)
SELECT export_date, CAST(export_date - view_day AS INTEGER) AS lag_days, count(*) AS n_rows,
       CAST(sum(duration_minutes) AS BIGINT) AS total_minutes
FROM dated WHERE export_date IS NOT NULL AND view_day IS NOT NULL GROUP BY ALL"""
FILE_INGEST_AUDIT = CLEANING_CTE + """
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE outcome IN ('first_line', 'empty')) AS n_skipped,
       count(*) FILTER (WHERE outcome = 'clean') AS n_clean,
       count(*) FILTER (WHERE outcome IN ('too_few_fields', 'bad_duration')) AS n_rejected,
       CAST(coalesce(sum(duration_minutes) FILTER (WHERE outcome = 'clean'), 0) AS BIGINT) AS n_minutes,
       count(DISTINCT view_date) FILTER (WHERE outcome = 'clean') AS n_dates
FROM classified GROUP BY file_name"""

SHOW_DAY_SUMMARY_NO_TS = CLEANING_CTE + "\n" + f"""
SELECT show_id, view_date, {_METRICS},
       printf('%.2f', sum(duration_minutes) / count(*))::DOUBLE AS avg_duration
FROM clean GROUP BY show_id, view_date"""
DEVICE_SUMMARY = CLEANING_CTE + f"\nSELECT device_type, {_METRICS} FROM clean GROUP BY device_type"
USER_SUMMARY = CLEANING_CTE + f"\nSELECT user_id, {_METRICS} FROM clean GROUP BY user_id"
GENRE_SUMMARY = CLEANING_CTE + f"\nSELECT genre, {_METRICS} FROM clean GROUP BY genre"
DEVICE_DAY_SUMMARY = CLEANING_CTE + f"\nSELECT view_date, device_type, {_METRICS} FROM clean GROUP BY ALL"
SHOW_DEVICE_SUMMARY = CLEANING_CTE + f"\nSELECT show_id, device_type, {_METRICS} FROM clean GROUP BY ALL"
ENGAGEMENT_GROUPING_SETS = CLEANING_CTE + f"""
SELECT 'show_day' AS grouping, show_id, view_date, NULL::VARCHAR AS device_type, NULL::VARCHAR AS user_id,
       NULL::VARCHAR AS genre, {_METRICS} FROM clean GROUP BY show_id, view_date
UNION ALL SELECT 'device', NULL, NULL, device_type, NULL, NULL, {_METRICS} FROM clean GROUP BY device_type
UNION ALL SELECT 'user', NULL, NULL, NULL, user_id, NULL, {_METRICS} FROM clean GROUP BY user_id
UNION ALL SELECT 'genre', NULL, NULL, NULL, NULL, genre, {_METRICS} FROM clean GROUP BY genre"""
DAILY_SHOW_ROLLUP = CLEANING_CTE + f"""
SELECT 'show_day' AS level, view_date, show_id, {_METRICS} FROM clean GROUP BY view_date, show_id
UNION ALL SELECT 'day', view_date, NULL, {_METRICS} FROM clean GROUP BY view_date
UNION ALL SELECT 'all', NULL, NULL, {_METRICS} FROM clean"""
DAILY_ENGAGEMENT_FROM_LOG = CLEANING_CTE + f"""
SELECT view_date, count(*) AS total_views, CAST(sum(duration_minutes) AS BIGINT) AS total_minutes,
       {_HOURS} AS total_hours, count(DISTINCT user_id) AS unique_users
FROM clean GROUP BY view_date ORDER BY view_date DESC"""
SHOW_REACH = CLEANING_CTE + """, per_day AS (
  SELECT show_id, view_date, count(DISTINCT user_id) AS day_users FROM clean GROUP BY ALL
), per_show AS (
  SELECT show_id, count(DISTINCT user_id) AS viewers, count(*) AS total_views,
         CAST(sum(duration_minutes) AS BIGINT) AS total_watch_time FROM clean GROUP BY show_id
)
SELECT s.show_id, s.viewers, CAST(sum(d.day_users) AS BIGINT) AS viewer_days, s.total_views, s.total_watch_time
FROM per_show s JOIN per_day d USING (show_id) GROUP BY ALL"""
TOP_USERS = CLEANING_CTE + """
SELECT user_id, CAST(sum(duration_minutes) AS BIGINT) AS total_watch_time, count(*) AS total_views
FROM clean GROUP BY user_id ORDER BY total_watch_time DESC, user_id LIMIT 10"""
TOP_SHOWS_FROM_LOG = CLEANING_CTE + f"""
SELECT show_id, CAST(sum(duration_minutes) AS BIGINT) AS total_minutes, {_HOURS} AS total_hours,
       count(*) AS total_views, count(DISTINCT user_id) AS unique_users
FROM clean GROUP BY show_id ORDER BY total_minutes DESC, show_id LIMIT 10"""
TOP_SHOWS_PER_DAY = CLEANING_CTE + f""", sd AS (
  SELECT show_id, view_date, {_METRICS} FROM clean GROUP BY show_id, view_date
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY view_date ORDER BY total_watch_time DESC, show_id) AS rank FROM sd
)
SELECT view_date, CAST(rank AS INTEGER) AS rank, show_id, total_watch_time, total_views, unique_users
FROM ranked WHERE rank <= 10"""
CSV_ROUNDTRIP = CLEANING_CTE + "\nSELECT user_id, show_id, duration_minutes, device_type, view_date, genre FROM clean"
SUMMARY_JSON_ROUNDTRIP = CLEANING_CTE + f"""
SELECT show_id, view_date, {_METRICS},
       printf('%.2f', sum(duration_minutes) / count(*))::DOUBLE AS avg_duration,
       '2026-01-01T00:00:00.000000' AS processed_ts
FROM clean GROUP BY show_id, view_date"""
STREAMING_REJECT_COUNTS = CLEANING_CTE + f"""
SELECT {EXPORT_DATE_SQL} AS export_date, reject_reason, count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM rejects GROUP BY ALL"""
MEDALLION_COUNTS = CLEANING_CTE + """
SELECT 'bronze' AS layer, 'bronze_view_lines' AS table_name, (SELECT count(*) FROM view_log) AS n_rows
UNION ALL SELECT 'silver', 'silver_views', (SELECT count(*) FROM clean)
UNION ALL SELECT 'silver', 'silver_rejects', (SELECT count(*) FROM rejects)
UNION ALL SELECT 'gold', 'gold_viewership_summary', (SELECT count(*) FROM (SELECT DISTINCT show_id, view_date FROM clean))
UNION ALL SELECT 'gold', 'gold_device_summary', (SELECT count(DISTINCT device_type) FROM clean)
UNION ALL SELECT 'gold', 'gold_user_summary', (SELECT count(DISTINCT user_id) FROM clean)
UNION ALL SELECT 'gold', 'gold_genre_summary', (SELECT count(DISTINCT genre) FROM clean)"""
OUTPUT_CHECKS = CLEANING_CTE + """, totals AS (
  SELECT count(*) AS v, CAST(sum(duration_minutes) AS BIGINT) AS m FROM clean
), per AS (
  SELECT 'viewership_summary' AS dataset, (SELECT count(*) FROM (SELECT DISTINCT show_id, view_date FROM clean)) AS n_rows
  UNION ALL SELECT 'device_summary', (SELECT count(DISTINCT device_type) FROM clean)
  UNION ALL SELECT 'user_summary', (SELECT count(DISTINCT user_id) FROM clean)
  UNION ALL SELECT 'genre_summary', (SELECT count(DISTINCT genre) FROM clean)
)
SELECT dataset, n_rows, v AS total_views, m AS total_watch_time, n_rows > 0 AS ok FROM per, totals"""
SCHEDULED_TOP_SHOWS = CLEANING_CTE + f""", sd AS (
  SELECT show_id, view_date, {_METRICS} FROM clean GROUP BY show_id, view_date
)
SELECT show_id, CAST(sum(total_watch_time) AS BIGINT) AS total_minutes,
       round(sum(total_watch_time) / 60.0, 2) AS total_hours,
       CAST(sum(total_views) AS BIGINT) AS total_views, CAST(sum(unique_users) AS BIGINT) AS unique_users
FROM sd GROUP BY show_id ORDER BY total_minutes DESC, show_id LIMIT 10"""

# ---------------------------------------------------------------- stored summary shards

SHARD_RECORDS_CTE = f"""
WITH records AS (
  SELECT file_name, line_no, line->>'$.show_id' AS show_id, line->>'$.view_date' AS view_date,
         CAST(line->>'$.total_watch_time' AS BIGINT) AS total_watch_time,
         CAST(line->>'$.total_views' AS BIGINT) AS total_views,
         CAST(line->>'$.unique_users' AS BIGINT) AS unique_users,
         CAST(line->>'$.avg_duration' AS DOUBLE) AS avg_duration,
         line->>'$.processed_ts' AS processed_ts
  FROM summary_shards
  WHERE starts_with(file_name, 'viewership_summary-') AND ends_with(file_name, '.json')
    AND trim(line, {WS_CHARS_SQL}) <> ''
)"""
SUMMARY_SHARD_LOAD = SHARD_RECORDS_CTE + "\nSELECT * FROM records"
SUMMARY_SHARD_AUDIT = f"""
WITH lines AS (
  SELECT file_name, trim(line, {WS_CHARS_SQL}) = '' AS blank,
         CASE WHEN json_valid(line) THEN line->>'$.unique_users' END AS users,
         CASE WHEN json_valid(line) THEN line->>'$.processed_ts' END AS ts
  FROM summary_shards
)
SELECT file_name,
       starts_with(file_name, 'viewership_summary-') AND ends_with(file_name, '.json') AS is_shard,
       count(*) AS n_lines, count(*) FILTER (WHERE blank) AS n_blank, count(*) FILTER (WHERE NOT blank) AS n_records,
       count(*) FILTER (WHERE NOT blank AND users IS NULL) AS n_no_users,
       min(ts) FILTER (WHERE NOT blank) AS min_ts, max(ts) FILTER (WHERE NOT blank) AS max_ts
FROM lines GROUP BY file_name"""
TOP_SHOWS = SHARD_RECORDS_CTE + """
SELECT show_id, CAST(sum(total_watch_time) AS BIGINT) AS total_minutes,
       round(sum(total_watch_time) / 60.0, 2) AS total_hours,
       CAST(sum(total_views) AS BIGINT) AS total_views, CAST(sum(unique_users) AS BIGINT) AS unique_users
FROM records GROUP BY show_id ORDER BY total_minutes DESC, show_id LIMIT 10"""
DAILY_ENGAGEMENT = SHARD_RECORDS_CTE + """
SELECT view_date, CAST(sum(total_views) AS BIGINT) AS total_views, CAST(sum(total_watch_time) AS BIGINT) AS total_minutes,
       round(sum(total_watch_time) / 60.0, 2) AS total_hours
FROM records GROUP BY view_date ORDER BY view_date DESC"""
_TOP_SHOW_DAYS_BODY = """
SELECT show_id, view_date, total_watch_time, total_views, unique_users, avg_duration, processed_ts
FROM records ORDER BY total_watch_time DESC, show_id, view_date, processed_ts LIMIT 10"""
TOP_SHOW_DAYS = SHARD_RECORDS_CTE + _TOP_SHOW_DAYS_BODY
SHOW_LEADERBOARD = SHARD_RECORDS_CTE + f""", top AS ({_TOP_SHOW_DAYS_BODY})
SELECT CAST(row_number() OVER (ORDER BY total_watch_time DESC, show_id, view_date, processed_ts) AS INTEGER) AS position,
       format('{{:<6}} | {{:>8}} hrs | {{:>6}} views | {{:>5}} users | Avg {{:>5}} min', show_id,
              printf('%.1f', total_watch_time / 60), format('{{:,}}', total_views),
              coalesce(format('{{:,}}', unique_users), '-'), coalesce(printf('%.1f', avg_duration), '-')) AS line
FROM top"""
PLATFORM_KPIS = SHARD_RECORDS_CTE + """
SELECT printf('%.1f', sum(total_watch_time) / 60)::DOUBLE AS total_hours, count(DISTINCT show_id) AS active_shows
FROM records"""
_LATEST = """, latest AS (
  SELECT show_id, view_date, total_watch_time, total_views, unique_users, avg_duration, processed_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id, view_date
                                 ORDER BY processed_ts DESC NULLS LAST, file_name DESC, line_no DESC) AS rn
    FROM records) WHERE rn = 1
)"""
SUMMARY_LATEST_RUNS = SHARD_RECORDS_CTE + _LATEST + "\nSELECT * FROM latest"

# ---------------------------------------------------------------- catalogue

CURRENT_SHOW_CATALOG_CTE = """, catalog AS (
  SELECT show_id, title, genre, release_year, episode_count, language, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY updated_at DESC, title DESC NULLS LAST,
           genre DESC NULLS LAST, release_year DESC NULLS LAST, episode_count DESC NULLS LAST,
           language DESC NULLS LAST) AS rn FROM shows) WHERE rn = 1
)"""
CURRENT_SHOW_CATALOG = "WITH x AS (SELECT 1)" + CURRENT_SHOW_CATALOG_CTE + "\nSELECT * FROM catalog"
_GENRED = CURRENT_SHOW_CATALOG_CTE + f""", genred AS (
  SELECT c.user_id, c.duration_minutes, c.view_date,
         coalesce(nullif(trim(k.genre, {WS_CHARS_SQL}), ''), 'Unknown') AS genre
  FROM clean c LEFT JOIN catalog k USING (show_id)
)"""
GENRE_SUMMARY_FROM_CATALOG = CLEANING_CTE + _GENRED + f"\nSELECT genre, {_METRICS} FROM genred GROUP BY genre"
GENRE_DAY_SUMMARY = CLEANING_CTE + _GENRED + f"\nSELECT genre, view_date, {_METRICS} FROM genred GROUP BY ALL"
UNMATCHED_SHOW_IDS = CLEANING_CTE + """
SELECT show_id, count(*) AS n_rows, CAST(sum(duration_minutes) AS BIGINT) AS total_minutes,
       count(DISTINCT file_name) AS n_files, min(view_date) AS first_view_date, max(view_date) AS last_view_date
FROM clean WHERE show_id NOT IN (SELECT show_id FROM shows) GROUP BY show_id"""

# ---------------------------------------------------------------- stored against fresh

_FRESH_AND_STORED = CLEANING_CTE + """, records AS (
  SELECT file_name AS rec_file, line_no AS rec_line, line->>'$.show_id' AS show_id, line->>'$.view_date' AS view_date,
         CAST(line->>'$.total_watch_time' AS BIGINT) AS total_watch_time,
         CAST(line->>'$.total_views' AS BIGINT) AS total_views,
         CAST(line->>'$.unique_users' AS BIGINT) AS unique_users,
         CAST(line->>'$.avg_duration' AS DOUBLE) AS avg_duration, line->>'$.processed_ts' AS processed_ts
  FROM summary_shards
  WHERE starts_with(file_name, 'viewership_summary-') AND ends_with(file_name, '.json')
    AND trim(line, """ + WS_CHARS_SQL + """) <> ''
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY show_id, view_date
                 ORDER BY processed_ts DESC NULLS LAST, rec_file DESC, rec_line DESC) AS rn FROM records) WHERE rn = 1
), fresh AS (
  SELECT show_id, view_date, CAST(sum(duration_minutes) AS BIGINT) AS total_watch_time, count(*) AS total_views
  FROM clean GROUP BY show_id, view_date
)"""
SUMMARY_DRIFT = _FRESH_AND_STORED + """
SELECT coalesce(s.show_id, f.show_id) AS show_id, coalesce(s.view_date, f.view_date) AS view_date,
       CASE WHEN s.show_id IS NOT NULL AND f.show_id IS NOT NULL THEN 'both'
            WHEN s.show_id IS NOT NULL THEN 'stored_only' ELSE 'fresh_only' END AS status,
       s.total_watch_time AS stored_minutes, f.total_watch_time AS fresh_minutes,
       s.total_views AS stored_views, f.total_views AS fresh_views,
       s.show_id IS NULL OR f.show_id IS NULL OR s.total_watch_time IS DISTINCT FROM f.total_watch_time
         OR s.total_views IS DISTINCT FROM f.total_views AS changed
FROM latest s FULL OUTER JOIN fresh f ON s.show_id = f.show_id AND s.view_date = f.view_date"""

VIEWER_RETENTION = CLEANING_CTE + f""", days AS (
  SELECT DISTINCT user_id, {_as_date('view_date')} AS view_day FROM clean WHERE {_valid_date('view_date')}
), nexts AS (
  SELECT view_day, lead(view_day) OVER (PARTITION BY user_id ORDER BY view_day) AS next_day FROM days
)
SELECT view_day AS view_date, count(*) AS viewers,
       count(*) FILTER (WHERE next_day - view_day <= 7) AS returning_viewers,
       round(count(*) FILTER (WHERE next_day - view_day <= 7) / count(*), 4) AS return_rate
FROM nexts GROUP BY view_day HAVING view_day + 7 <= (SELECT max(view_day) FROM days)"""
DEVICE_SWITCHING = CLEANING_CTE + """, per_viewer AS (
  SELECT show_id, user_id, count(DISTINCT nullif(lower(device_type), '')) AS devices, sum(duration_minutes) AS minutes
  FROM clean GROUP BY show_id, user_id
)
SELECT show_id, count(*) AS viewers, count(*) FILTER (WHERE devices > 1) AS multi_device_viewers,
       CAST(coalesce(sum(minutes) FILTER (WHERE devices > 1), 0) AS BIGINT) AS multi_device_minutes
FROM per_viewer GROUP BY show_id"""
SHOW_COMPLETION = CLEANING_CTE + """, medians AS (
  SELECT show_id, quantile_cont(duration_minutes::DOUBLE, 0.5) AS median_minutes FROM clean GROUP BY show_id
)
SELECT show_id, CASE WHEN duration_minutes < median_minutes / 2 THEN 'under_half'
                     WHEN duration_minutes < median_minutes THEN 'below_median'
                     WHEN duration_minutes <= median_minutes * 2 THEN 'up_to_double' ELSE 'over_double' END AS bucket,
       median_minutes, count(*) AS total_views
FROM clean JOIN medians USING (show_id) GROUP BY ALL"""

# The refresh entry points stamp rows with the run's time, so these statements leave processed_ts out
# and are compared on the other columns only.
_SHOW_DAY_VALUES = ("CAST(sum(duration_minutes) AS BIGINT) AS total_watch_time, count(*) AS total_views, "
                    "count(DISTINCT user_id) AS unique_users, "
                    "printf('%.2f', sum(duration_minutes) / count(*))::DOUBLE AS avg_duration")
DAILY_PARTITION_REFRESH_ROWS = CLEANING_CTE + f""", latest AS (
  SELECT max({_as_date('view_date')}) AS d FROM clean
)
SELECT show_id, view_date, {_SHOW_DAY_VALUES}
FROM clean, latest WHERE view_date = strftime(latest.d, '%Y-%m-%d') GROUP BY show_id, view_date"""
LATE_FILE_REFRESH_ROWS = CLEANING_CTE + f""", dated AS (
  SELECT *, {EXPORT_DATE_SQL} AS export_date FROM clean
), latest AS (
  SELECT max(export_date) AS e FROM dated
), touched AS (
  SELECT DISTINCT view_date FROM dated, latest
  WHERE starts_with(file_name, 'view_log_' || strftime(latest.e, '%Y-%m-%d') || '_')
)
SELECT show_id, view_date, {_SHOW_DAY_VALUES}
FROM dated WHERE export_date IS NOT NULL AND view_date IN (SELECT view_date FROM touched)
GROUP BY show_id, view_date"""

SHOW_DAY_MERGE_ROWS = _FRESH_AND_STORED + f""", source AS (
  SELECT show_id, view_date, {_SHOW_DAY_VALUES} FROM clean GROUP BY show_id, view_date
)
SELECT * FROM source
UNION ALL
SELECT r.show_id, r.view_date, r.total_watch_time, r.total_views, r.unique_users, r.avg_duration
FROM records r WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.show_id = r.show_id AND s.view_date = r.view_date)"""

_SIMILAR_CTE = CLEANING_CTE + """, watched AS (SELECT DISTINCT user_id, show_id FROM clean
), viewers AS (SELECT show_id, count(*) AS n FROM watched GROUP BY show_id
), shared AS (
  SELECT a.show_id, b.show_id AS similar_show_id, count(*) AS shared_viewers
  FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.show_id <> b.show_id GROUP BY ALL
), compared AS (
  SELECT s.*, 1000000 * shared_viewers // (v.n + w.n - shared_viewers) AS similarity
  FROM shared s JOIN viewers v USING (show_id) JOIN viewers w ON w.show_id = s.similar_show_id
), similar_shows AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY show_id ORDER BY similarity DESC, similar_show_id) AS INT) AS rank FROM compared QUALIFY rank <= 10
)"""
SIMILAR_SHOWS = _SIMILAR_CTE + """
SELECT show_id, rank, similar_show_id, shared_viewers, similarity FROM similar_shows"""
SHOW_RECOMMENDATIONS = _SIMILAR_CTE + """, scored AS (
  SELECT w.user_id, s.similar_show_id AS show_id, CAST(sum(s.similarity) AS BIGINT) AS score
  FROM watched w JOIN similar_shows s USING (show_id) GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, show_id) AS INT) AS rank, show_id, score
FROM scored ANTI JOIN watched USING (user_id, show_id) QUALIFY rank <= 10"""
WEEKLY_VIEWER_FLOW = CLEANING_CTE + f""", weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', {_as_date('view_date')}) AS DATE) AS week FROM clean WHERE {_valid_date('view_date')}
), firsts_of AS (SELECT user_id, min(week) AS first_week FROM weeks GROUP BY user_id
), states AS (
  SELECT w.week, w.week = f.first_week AS is_new, p.week IS NOT NULL AS is_kept
  FROM weeks w JOIN firsts_of f USING (user_id) LEFT JOIN weeks p ON p.user_id = w.user_id AND p.week = w.week - 7
), lost AS (
  SELECT p.week + 7 AS week, count(*) AS n FROM weeks p
  WHERE NOT EXISTS (SELECT 1 FROM weeks w WHERE w.user_id = p.user_id AND w.week = p.week + 7) GROUP BY ALL
)
SELECT week AS week_start, count(*) AS active_viewers, count(*) FILTER (is_new) AS new_viewers, count(*) FILTER (is_kept) AS kept_viewers,
       count(*) FILTER (NOT is_new AND NOT is_kept) AS regained_viewers, coalesce(any_value(lost.n), 0) AS lost_viewers
FROM states LEFT JOIN lost USING (week) GROUP BY week"""
RESENT_FILES = CLEANING_CTE + """, texts AS (
  SELECT file_name, count(*) AS n_lines, list(line ORDER BY line_no) AS body FROM view_log GROUP BY file_name
), originals AS (SELECT *, min(file_name) OVER (PARTITION BY body) AS original_file FROM texts)
SELECT o.file_name, original_file, n_lines, count(c.file_name) AS extra_views, CAST(coalesce(sum(duration_minutes), 0) AS BIGINT) AS extra_minutes
FROM originals o LEFT JOIN clean c USING (file_name) WHERE o.file_name <> original_file GROUP BY ALL"""

# Query name -> statement.  Streaming results equal their batch counterparts once every file has arrived.
ORACLE_SQL: dict[str, str] = {
    "clean_views": CLEAN_VIEWS,
    "rejected_lines": REJECTED_LINES,
    "reject_summary": REJECT_SUMMARY,
    "deduplicated_views": DEDUPLICATED_VIEWS,
    "raw_logs_table": RAW_LOGS_TABLE,
    "input_manifest": INPUT_MANIFEST,
    "header_audit": HEADER_AUDIT,
    "invalid_view_dates": INVALID_VIEW_DATES,
    "duplicate_line_report": DUPLICATE_LINE_REPORT,
    "late_arrivals": LATE_ARRIVALS,
    "file_ingest_audit": FILE_INGEST_AUDIT,
    "output_checks": OUTPUT_CHECKS,
    "summary_sql_analytics": TOP_SHOWS,
    "summary_report": SHOW_LEADERBOARD,
    "scheduled_refresh": SCHEDULED_TOP_SHOWS,
    "medallion_build": MEDALLION_COUNTS,
    "summary_json_roundtrip": SUMMARY_JSON_ROUNDTRIP,
    "csv_roundtrip": CSV_ROUNDTRIP,
    "summary_shard_load": SUMMARY_SHARD_LOAD,
    "summary_shard_audit": SUMMARY_SHARD_AUDIT,
    "top_shows": TOP_SHOWS,
    "daily_engagement": DAILY_ENGAGEMENT,
    "top_show_days": TOP_SHOW_DAYS,
    "show_leaderboard": SHOW_LEADERBOARD,
    "platform_kpis": PLATFORM_KPIS,
    "summary_latest_runs": SUMMARY_LATEST_RUNS,
    "summary_drift": SUMMARY_DRIFT,
    "current_show_catalog": CURRENT_SHOW_CATALOG,
    "genre_summary_from_catalog": GENRE_SUMMARY_FROM_CATALOG,
    "genre_day_summary": GENRE_DAY_SUMMARY,
    "unmatched_show_ids": UNMATCHED_SHOW_IDS,
    "device_summary": DEVICE_SUMMARY,
    "user_summary": USER_SUMMARY,
    "genre_summary": GENRE_SUMMARY,
    "engagement_grouping_sets": ENGAGEMENT_GROUPING_SETS,
    "device_day_summary": DEVICE_DAY_SUMMARY,
    "show_device_summary": SHOW_DEVICE_SUMMARY,
    "daily_show_rollup": DAILY_SHOW_ROLLUP,
    "daily_engagement_from_log": DAILY_ENGAGEMENT_FROM_LOG,
    "show_reach": SHOW_REACH,
    "top_users": TOP_USERS,
    "top_shows_from_log": TOP_SHOWS_FROM_LOG,
    "top_shows_per_day": TOP_SHOWS_PER_DAY,
    "viewer_retention": VIEWER_RETENTION,
    "device_switching": DEVICE_SWITCHING,
    "show_completion": SHOW_COMPLETION,
    "similar_shows": SIMILAR_SHOWS,
    "show_recommendations": SHOW_RECOMMENDATIONS,
    "weekly_viewer_flow": WEEKLY_VIEWER_FLOW,
    "resent_files": RESENT_FILES,
    "streaming_log_ingest": CLEAN_VIEWS,
    "streaming_viewership_summary": SHOW_DAY_SUMMARY_NO_TS,
    "streaming_daily_engagement": DAILY_ENGAGEMENT_FROM_LOG,
    "streaming_reject_counts": STREAMING_REJECT_COUNTS,
    "streaming_top_shows": TOP_SHOWS_FROM_LOG,
}

# Queries whose rows come in a defined order (compared as lists, not multisets).
ORDERED_QUERIES = frozenset({
    "top_shows", "daily_engagement", "top_show_days", "show_leaderboard", "top_users", "top_shows_from_log",
    "daily_engagement_from_log", "summary_sql_analytics", "summary_report", "scheduled_refresh",
    "streaming_top_shows",
})
