"""How feature tables are sorted and counted, so that large logs fit in memory."""

import re

from tollsight.operators import features, summaries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_candidates_are_counted_without_a_table_of_them(golden):
    # A repeated distance gives each of its candidates one more row.
    distances = golden["distances"].unionByName(golden["distances"])
    rows = features.build_features(golden["txns"], golden["feature_requests"], distances, mark_first=True)
    profile = summaries.feature_profile(rows)
    assert not re.search(r"Aggregate\(keys=\[[^\]]*perf_date#\d+, tag#", _plan(profile))
    found = profile.first()
    assert found["candidates"] == rows.select("tag").distinct().count() < found["rows"]


def test_rows_with_a_past_are_not_sorted_again(golden):
    rows = features.build_features(golden["txns"], golden["feature_requests"], golden["distances"])
    sorts = [s for s in re.findall(r"Sort \[([^\]]*)\]", _plan(rows)) if s.startswith("tag#")]
    assert len(sorts) == 2 and "due#" not in sorts[0]
