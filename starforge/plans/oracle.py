"""Reference SQL, in DuckDB's dialect, stating what several queries return.

Each ``sql/<query>.sql`` file computes a query's expected rows from the raw
tables registered as views under their own names.  The tests compare the
Spark result with DuckDB's answer.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL text, for every bundled file."""
    folder = resources.files("starforge.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}


_UID = "CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END"

#: DuckDB SQL for the fact queries whose ids are only required to be unique: every column but
#: ``songplay_id``, one row per matched pair.
FACT_ROWS_WITHOUT_IDS = {
    "fact_songplays_warehouse": f"""
SELECT make_timestamp(trunc(e.ts / 1000)::BIGINT * 1000000) AS start_time, {_UID} AS user_id, e.level,
       s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM listen_log e JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
""",
    "fact_songplays_lake": f"""
SELECT epoch_ms(e.ts) AS start_time, {_UID} AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent,
       CAST(year(epoch_ms(e.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(e.ts)) AS INTEGER) AS month
FROM listen_log e JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
WHERE e.page = 'NextSong'
""",
}
