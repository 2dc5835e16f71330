"""Shared building blocks of the DuckDB statements that state what reports return.

Each report module keeps its own statement (``*_SQL``) next to its code; the
statements start from these common table expressions over the raw line
tables (``hit_log``, ``visitor_lines``, ``catalog_lines``, ``hit_messages``)
and are used by the tests to check the Spark jobs on the same inputs.
``AS_OF_SQL`` stands for the run date in UTC.
"""

from __future__ import annotations

from clickwell.functions.dates import MONTHS
from clickwell.schema import NAMED_CLICK_FIELDS

AS_OF_SQL = "CAST(timezone('UTC', now()) AS DATE)"

_NAMED = ", ".join(f"f[{i + 1}] AS {name}" for i, name in sorted(NAMED_CLICK_FIELDS.items()))

CLICKS_CTE = f"""
click_split AS (
  SELECT line_id, file_name, line_no,
         string_split(CASE WHEN value LIKE '%' || chr(13) THEN left(value, length(value) - 1)
                           ELSE value END, chr(9)) AS f
  FROM hit_log),
clicks AS (
  SELECT line_id, file_name, line_no, {_NAMED}
  FROM click_split WHERE len(f) >= 178),
click_facts AS (
  SELECT *, CAST(t AS DATE) AS day, date_trunc('hour', t) AS hour,
         CASE WHEN vkey IN ('', 'NULL') THEN NULL ELSE vkey END AS visitor
  FROM (SELECT *, try_strptime(clickTime, '%Y-%m-%d %H:%M:%S') AS t,
               upper(trim(replace(replace(swId, '{{', ''), '}}', ''))) AS vkey
        FROM clicks)
  WHERE t IS NOT NULL)"""

_MONTH_CASE = "CASE " + " ".join(
    f"WHEN lower(bm) IN ('{m}', '{m[:3]}') THEN {n}" for n, m in enumerate(MONTHS, start=1)
) + " END"

VISITORS_CTE = f"""
visitor_head AS (SELECT value FROM visitor_lines ORDER BY file_name, line_no LIMIT 1),
visitor_body AS (
  SELECT file_name, line_no, value, string_split(value, chr(9)) AS f
  FROM visitor_lines WHERE value <> (SELECT value FROM visitor_head)),
visitor_parts AS (
  SELECT f[1] AS uId, f[2] AS birth_dt, f[3] AS gender_cd, file_name, line_no,
         regexp_extract(f[2], '^(\\d{{1,2}})-([A-Za-z]+)-(\\d{{4}}|\\d{{2}})$', 1) AS bd,
         regexp_extract(f[2], '^(\\d{{1,2}})-([A-Za-z]+)-(\\d{{4}}|\\d{{2}})$', 2) AS bm,
         regexp_extract(f[2], '^(\\d{{1,2}})-([A-Za-z]+)-(\\d{{4}}|\\d{{2}})$', 3) AS byr
  FROM visitor_body WHERE len(f) >= 3 AND f[1] NOT IN ('null', 'NULL')),
visitor_dates AS (
  SELECT *, CASE WHEN bd = '' OR ({_MONTH_CASE}) IS NULL THEN NULL
                 ELSE TRY_CAST(printf('%04d-%02d-%02d',
                        CAST(CASE WHEN length(byr) = 2 THEN '20' || byr ELSE byr END AS INTEGER),
                        {_MONTH_CASE}, CAST(bd AS INTEGER)) AS DATE) END AS born0
  FROM visitor_parts),
visitors AS (
  SELECT uId, birth_dt, gender_cd,
         CAST(trunc((date_diff('day', born, {AS_OF_SQL})) / 365.0) AS INTEGER) AS age,
         file_name, line_no
  FROM (SELECT *, CASE WHEN length(byr) = 2 AND born0 > {AS_OF_SQL} + INTERVAL 240 MONTH
                       THEN CAST(born0 - INTERVAL 100 YEAR AS DATE) ELSE born0 END AS born
        FROM visitor_dates))"""

CATALOG_CTE = """
catalog_head AS (SELECT value FROM catalog_lines ORDER BY file_name, line_no LIMIT 1),
catalog_body AS (
  SELECT file_name, line_no, value,
         string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f
  FROM catalog_lines WHERE value <> (SELECT value FROM catalog_head)),
catalog AS (
  SELECT f[1] AS url, f[2] AS category FROM catalog_body WHERE len(f) >= 2)"""

ENRICHED_CTE = """
enriched AS (
  SELECT c.*, p.url, p.category, u.uId, u.birth_dt, u.gender_cd, u.age
  FROM clicks c
  JOIN catalog p ON c.productUrl = p.url
  JOIN visitors u ON replace(replace(c.swId, '{', ''), '}', '') = u.uId),
enriched_facts AS (
  SELECT *, CAST(t AS DATE) AS day, date_trunc('hour', t) AS hour
  FROM (SELECT *, try_strptime(clickTime, '%Y-%m-%d %H:%M:%S') AS t FROM enriched)
  WHERE t IS NOT NULL)"""

GENDER_SQL = "CASE WHEN upper(trim(gender_cd)) IN ('F', 'M') THEN upper(trim(gender_cd)) ELSE 'U' END"

AGE_BAND_SQL = """CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '<18'
  WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
  WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54'
  WHEN age BETWEEN 55 AND 64 THEN '55-64' ELSE '65+' END"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause joining the given common table expressions."""
    return "WITH " + ",".join(ctes) + "\n"
