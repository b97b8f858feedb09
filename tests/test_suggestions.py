"""Suggested features: what may be suggested, what must not matter, and accuracy on later first uses."""

import datetime as dt
import os

from tests.builders import events
from uptake.plans import models
from uptake.sources import schemas


def catalog(spark, launches):
    return spark.createDataFrame([(f, "", dt.date.fromisoformat(d) if d else None) for f, d in launches], schemas.FEATURE_CATALOG)


def history():
    """Made-up uses: every third user goes from search to export after a month, the others from search to board."""
    rows = []
    for n in range(90):
        start = dt.date(2025, 1, 1) + dt.timedelta(days=n)
        following = "export" if n % 3 == 0 else "board"
        rows += [(f"u{n:02}", "search", f"{start} 09:00:00"), (f"u{n:02}", "serach", f"{start} 09:01:00"),
                 (f"u{n:02}", following, f"{start + dt.timedelta(days=30)} 09:00:00")]
    return rows


LAUNCHES = [("search", "2024-01-01"), ("export", "2024-02-01"), ("board", "2024-03-01"), ("late", "2025-04-02"), ("planned", None)]


def test_only_unused_launched_features_and_nothing_from_later_events(spark, scratch):
    as_of = dt.date(2025, 4, 1)
    rows = history()
    found = models.suggest_features(events(spark, rows), catalog(spark, LAUNCHES), f"{scratch}/all", as_of).collect()
    known = [r for r in rows if r[2] < "2025-04-02"]
    used = {(u, f) for u, f, _ in known}
    assert {(r.user_id, r.feature) for r in found} == {
        (u, f) for u, _, _ in known for f in ("search", "export", "board") if (u, f) not in used}
    for user in {r.user_id for r in found}:
        ranks = sorted(r["rank"] for r in found if r.user_id == user)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 3
    earlier = models.suggest_features(events(spark, known), catalog(spark, LAUNCHES), f"{scratch}/known", as_of).collect()
    assert sorted(earlier) == sorted(found)


def test_without_take_ups_the_most_used_features_are_suggested(spark, scratch):
    rows = [("a", "search", "2025-01-01 08:00:00"), ("b", "search", "2025-01-01 08:00:00"), ("b", "board", "2025-01-01 08:00:00"),
            ("c", "other", "2025-01-01 08:00:00"), ("d", "search", "2025-01-20 08:00:00")]
    found = models.suggest_features(events(spark, rows), catalog(spark, LAUNCHES), scratch, dt.date(2025, 1, 2))
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1, "board"), ("a", 2, "export"), ("b", 1, "export"), ("c", 1, "search"), ("c", 2, "board"), ("c", 3, "export")]
    assert models.suggest_features(events(spark, []), catalog(spark, LAUNCHES), scratch).count() == 0


def test_suggestions_name_more_later_first_uses_than_the_most_used_features(spark, scratch):
    models.feature_suggestions(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), output_dir=scratch)
    counts = {r.metric: r.value for r in spark.read.parquet(f"{scratch}/metrics").collect()}
    assert counts["first_uses"] >= 500 and counts["suggested"] > counts["most_used"], counts
    assert len(models.load_model(scratch).stages) == 3
