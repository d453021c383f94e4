"""Each job with DuckDB SQL beside it agrees with DuckDB over the same tables (sf0.01 and the odd tables)."""

from __future__ import annotations

import importlib

import pytest

from oracle import assert_same, duck

MODULES = ["traffic", "feeds", "market", "web_analytics", "energy", "records", "social"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"eddy.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                yield m, name[:-4].lower()


@pytest.mark.parametrize("module,name", list(_cases()))
def test_job_matches_sql(spark, mid_dir, module, name):
    mod = importlib.import_module(f"eddy.plans.{module}")
    assert_same(getattr(mod, name)(spark, mid_dir), duck(mid_dir), getattr(mod, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name", [c for c in _cases() if c[1] in {
    "speed_alerts_reset", "over_brand_limit", "brand_session_counts", "game_score_running_totals", "student_total_scores",
    "running_word_count", "numeric_lines", "product_revenue", "session_features", "census_table_upsert",
    "meter_daily_windows", "merged_tweet_topics", "card_values"}])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, module, name):
    """Nulls, repeated rows and repeated keys."""
    mod = importlib.import_module(f"eddy.plans.{module}")
    assert_same(getattr(mod, name)(spark, odd_dir), duck(odd_dir), getattr(mod, name.upper() + "_SQL"))
