"""Plan checks: queries stay JVM-side and scans read only what they need."""

from __future__ import annotations

import pytest

from starforge.plans import arrivals_jobs, music_queries

LAZY_QUERIES = [
    (music_queries, "dim_songs"), (music_queries, "dim_artists"), (music_queries, "dim_users"),
    (music_queries, "dim_users_any"), (music_queries, "dim_time"), (music_queries, "dim_time_seconds"),
    (music_queries, "fact_songplays_reload"), (music_queries, "fact_songplays_warehouse"),
    (music_queries, "session_summary"), (music_queries, "user_level_history"),
    (music_queries, "unmatched_play_report"), (music_queries, "top_songs_by_day"),
    (music_queries, "artist_listeners"), (music_queries, "plays_by_hour_level"),
    (music_queries, "approx_daily_listeners"), (music_queries, "approx_play_length_quantiles"),
    (music_queries, "song_field_profile"), (music_queries, "log_field_profile"),
    (arrivals_jobs, "clean_arrivals"), (arrivals_jobs, "fact_arrivals"), (arrivals_jobs, "fact_arrivals_airlines"),
    (arrivals_jobs, "dim_demographics"), (arrivals_jobs, "dim_countries"), (arrivals_jobs, "country_display_names"),
    (arrivals_jobs, "decode_arrival_labels"), (arrivals_jobs, "visitors_correlation"),
    (arrivals_jobs, "arrivals_by_day_port"), (arrivals_jobs, "approx_stay_quantiles"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", LAZY_QUERIES, ids=[n for _, n in LAZY_QUERIES])
def test_no_python_evaluation(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_scans_are_pruned_and_filtered(spark, sf0001):
    plan = _plan(music_queries.dim_time(spark, sf0001))
    assert "ReadSchema: struct<page:string,ts:bigint>" in plan
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan
    plan = _plan(arrivals_jobs.dim_airports(spark, sf0001))
    assert "EqualTo(iso_country,US)" in plan


def test_artists_are_paired_by_number(spark, sf0001):
    # Names are looked up for the best partners only, so the ranking has none to shuffle.
    plan = music_queries.artists_heard_together(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    ranking = next(line for line in plan.splitlines() if "row_number()" in line)
    assert "[id#" in ranking and "artist#" not in ranking


def test_only_fact_columns_are_numbered(spark, sf0001):
    plan = music_queries.fact_songplays(spark, sf0001)._jdf.queryExecution().analyzed().toString()
    stored = next(line for line in plan.splitlines() if "LogicalRDD" in line)
    assert "location#" in stored and not any(f"{c}#" in stored for c in ("song", "artist", "firstName", "auth"))
