"""SQL building blocks (DuckDB dialect) shared by the checks of the jobs.

The tables are views named as the Parquet files: ``user_info_log``,
``user_location_log`` and so on.
"""

# Both logs with copies removed, unusable records dropped and eff_ts added.
LOG_CTES = """
info AS (
  SELECT DISTINCT key, value, ts, part_id, seq FROM user_info_log WHERE key IS NOT NULL
), loc_all AS (
  SELECT DISTINCT key, value, ts, part_id, seq FROM user_location_log
), loc AS (
  SELECT * FROM loc_all WHERE key IS NOT NULL AND value IS NOT NULL
), info_e AS (
  SELECT *, max(ts) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff_ts
  FROM info
), loc_e AS (
  SELECT *, max(ts) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff_ts
  FROM loc
), info_v AS (
  SELECT key, eff_ts, value, seq FROM info_e
  QUALIFY row_number() OVER (PARTITION BY key, eff_ts ORDER BY seq DESC) = 1
), joined AS (
  SELECT l.part_id, l.seq, l.key, l.value AS location, v.value AS name, v.seq AS name_seq, l.eff_ts
  FROM loc_e l ASOF LEFT JOIN info_v v ON l.key = v.key AND l.eff_ts >= v.eff_ts
), latest AS (
  SELECT key, value FROM info
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
)
"""


def with_logs(select: str) -> str:
    """A full query: the shared CTEs, then ``select``."""
    return "WITH " + LOG_CTES.strip() + "\n" + select.strip()
