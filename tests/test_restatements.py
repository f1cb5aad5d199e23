"""How the restatement report deals out its work."""

from __future__ import annotations

import datetime as dt

from tidemark.operators import restatements


def test_more_quotes_are_dealt_to_more_tasks_before_any_sort(spark, monkeypatch):
    monkeypatch.setattr(restatements, "TASK_ROWS", 10, raising=False)
    at = dt.datetime(2024, 1, 5)
    rows = [(i, "north", "2024-01-05", str(i % 7), 1, at) for i in range(970)]
    quotes = spark.createDataFrame(
        rows, "quote_id long, hub string, Date string, Price string, fetch_id long, ingested_at timestamp"
    )
    report = restatements.monthly_restatements(quotes)
    plan = report._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.rindex("hashpartitioning(quote_id") :]
    assert ", 97)" in before_shuffle.splitlines()[0]
    assert "Sort" not in before_shuffle
    found = report.first()
    assert (found["n_published"], found["n_current"], found["restated"]) == (970, 970, False)
