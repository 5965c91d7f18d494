"""DuckDB statements stating what some offense-level and audit jobs return, over views named like the tables.

They share one CTE that repairs shifted crime rows and keeps one row per offense id, with the same parsing
rules as the jobs: times only from ISO text naming a real time, coordinates only from decimal text.
"""

_NUMBER = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"

_SPAN = ["report_datetime", "group_a_b", "crime_against_category", "offense_parent_group", "offense", "offense_code",
         "precinct", "sector", "beat", "mcpp", "_100_block_address", "longitude", "latitude", "offense_end_datetime"]
_ALL = ["report_number", "offense_id", "offense_start_datetime"] + _SPAN


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_ISO}') THEN try_cast(replace({c}, 'T', ' ') AS TIMESTAMP) END"


def _repair_select() -> str:
    cols = ["report_number", "offense_id", "offense_start_datetime"]
    for i, c in enumerate(_SPAN):
        nxt = _SPAN[i + 1] if i + 1 < len(_SPAN) else _SPAN[0]
        cols.append(f"CASE WHEN shifted THEN {nxt} ELSE {c} END AS {c}")
    return ", ".join(cols)


_ORDER = ", ".join(f"{c} NULLS LAST" for c in _ALL if c != "offense_id")

# Repaired landed crime rows (``repaired``) and one typed row per distinct non-NULL offense id (``offenses``).
OFFENSES_CTE = f"""
WITH flagged AS (
  SELECT *, coalesce(offense_end_datetime IS NOT NULL
                     AND regexp_full_match(trim(offense_end_datetime), '{_NUMBER}'), false) AS shifted
  FROM crime_offenses),
repaired AS (SELECT {_repair_select()} FROM flagged),
survivors AS (
  SELECT * FROM repaired WHERE offense_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY offense_id ORDER BY {_ORDER}) = 1),
offenses AS (
  SELECT * REPLACE ({_ts('offense_start_datetime')} AS offense_start_datetime,
                    {_ts('report_datetime')} AS report_datetime,
                    {_ts('offense_end_datetime')} AS offense_end_datetime)
  FROM survivors)
"""

OFFENSE_DURATION_STATS_SQL = OFFENSES_CTE + """
SELECT upper(trim(crime_against_category)) AS crime_against_category,
       count(*) AS offenses,
       count(epoch(offense_end_datetime - offense_start_datetime)) AS with_end,
       1 - count(epoch(offense_end_datetime - offense_start_datetime)) / count(*) AS missing_end_share,
       avg(epoch(offense_end_datetime - offense_start_datetime) / 60.0) AS mean_minutes,
       max(epoch(offense_end_datetime - offense_start_datetime) / 60.0) AS max_minutes
FROM offenses GROUP BY 1
"""

CRIME_CATEGORY_PIVOT_BY_PRECINCT_SQL = OFFENSES_CTE + """
SELECT nullif(upper(trim(precinct)), '') AS precinct,
       count(*) FILTER (WHERE upper(trim(crime_against_category)) = 'PERSON') AS person,
       count(*) FILTER (WHERE upper(trim(crime_against_category)) = 'PROPERTY') AS property,
       count(*) FILTER (WHERE upper(trim(crime_against_category)) = 'SOCIETY') AS society,
       count(*) FILTER (WHERE upper(trim(crime_against_category)) = 'ANY') AS any_target,
       count(*) FILTER (WHERE upper(trim(crime_against_category)) IS NULL
                        OR upper(trim(crime_against_category)) NOT IN ('PERSON', 'PROPERTY', 'SOCIETY', 'ANY')) AS other
FROM offenses GROUP BY 1
"""

TOP_OFFENSES_BY_PRECINCT_SQL = OFFENSES_CTE + """
, counts AS (
  SELECT nullif(upper(trim(precinct)), '') AS precinct, upper(trim(offense)) AS offense, count(*) AS offenses
  FROM offenses WHERE offense IS NOT NULL GROUP BY 1, 2)
SELECT precinct, offense, offenses, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY precinct ORDER BY offenses DESC) AS INTEGER) AS rank FROM counts)
WHERE rank <= 5
"""

REPORT_DELAY_BY_OFFENSE_GROUP_SQL = OFFENSES_CTE + """
, delays AS (
  SELECT upper(trim(offense_parent_group)) AS offense_parent_group,
         epoch(report_datetime - offense_start_datetime) / 3600.0 AS d
  FROM offenses WHERE report_datetime IS NOT NULL AND offense_start_datetime IS NOT NULL)
SELECT offense_parent_group, count(*) AS offenses, avg(d) AS mean_hours,
       quantile_cont(d, 0.5) AS p50_hours, quantile_cont(d, 0.9) AS p90_hours
FROM delays GROUP BY 1
"""

LATE_REPORTED_OFFENSES_SQL = OFFENSES_CTE + """
SELECT offense_id, report_number, offense_start_datetime, report_datetime,
       epoch(report_datetime - offense_start_datetime) / 86400.0 AS delay_days, offense_parent_group
FROM offenses WHERE epoch(report_datetime - offense_start_datetime) > 2592000
"""

REDACTED_LOCATION_SHARE_SQL = OFFENSES_CTE + """
SELECT upper(trim(crime_against_category)) AS crime_against_category,
       CAST(year(offense_start_datetime) AS INTEGER) AS year, count(*) AS offenses,
       count(*) FILTER (WHERE upper(trim(_100_block_address)) = 'REDACTED') AS redacted,
       count(*) FILTER (WHERE upper(trim(_100_block_address)) = 'REDACTED') / count(*) AS share
FROM offenses GROUP BY 1, 2
"""

SHIFTED_ROW_AUDIT_SQL = f"""
WITH shifted AS (
  SELECT * FROM crime_offenses
  WHERE coalesce(offense_end_datetime IS NOT NULL AND regexp_full_match(trim(offense_end_datetime), '{_NUMBER}'), false))
SELECT offense_id, report_number, report_datetime AS moved_end_time, offense_end_datetime AS moved_latitude, copies
FROM (SELECT *, count(*) OVER (PARTITION BY offense_id) AS copies,
             row_number() OVER (PARTITION BY offense_id ORDER BY report_number NULLS FIRST,
                                report_datetime NULLS FIRST, offense_end_datetime NULLS FIRST) AS k FROM shifted)
WHERE k = 1
"""

DUPLICATE_KEY_AUDIT_SQL = """
SELECT 'fire' AS feed, record_key, sum(n) AS copies, count(*) AS versions FROM (
  SELECT incident_number AS record_key, count(*) AS n FROM fire_calls
  GROUP BY address, type, datetime, latitude, longitude, report_location, incident_number)
GROUP BY record_key HAVING sum(n) >= 2
UNION ALL
SELECT 'crime' AS feed, record_key, sum(n) AS copies, count(*) AS versions FROM (
  SELECT offense_id AS record_key, count(*) AS n FROM crime_offenses
  GROUP BY report_number, offense_id, offense_start_datetime, report_datetime, group_a_b, crime_against_category,
           offense_parent_group, offense, offense_code, precinct, sector, beat, mcpp, _100_block_address, longitude,
           latitude, offense_end_datetime)
GROUP BY record_key HAVING sum(n) >= 2
"""

REFERENCE_SQL = {
}
