"""Per-candidate features of each request, and their assembly into the model table.

Everything starts from the *daily summary*: the log reduced to one row per
(tag, plaza, calendar day), aggregated map-side before its shuffle so a hot
tag, plaza or day is combined early. The summary is then hash-partitioned by
tag. A tag's daily rows are bounded by days x plazas however many raw rows it
has, and every later window is over a key that contains the tag, so all of them
reuse that one partitioning.

What a candidate's past looks like only changes on the days it visits. So each
daily row carries the past up to its day, and gives the candidate rows of the
requested dates that follow it, up to the candidate's next visit. Requests are
only joined then, broadcast after a size check: what is shuffled and sorted grows
with the log, not with the number of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollsight.functions import as_number, calendar_day, flag, latest
from tollsight.operators.visits import request_keys, scan_bounds
from tollsight.runtime import SHORT_ROWS, join_small, sized_broadcast
from tollsight.schemas import FEATURE_COLUMNS, FEATURE_KEY, LAST_SEEN_COLUMNS

DENSITY_LOOKBACK_DAYS = 90
RECENT_DAYS = 7
NEAR_LIMIT = 500.0
FAR_LIMIT = 1000.0

# Pass codes of the discount column and the flag each one sets.
PASS_CODES = {"1": "daily_pass", "2": "monthly_pass", "3": "local"}
NO_DISCOUNT = "0"


# ---------------------------------------------------------------- daily summary


def daily_summary(txns: DataFrame) -> DataFrame:
    """One row per (tag, plaza, day), hash-partitioned by tag.

    trips: rows that day; last_ts: latest time; pass_txn: the latest row
    (by ts, then discount text) whose discount is not '0'; states: the distinct
    same_state values as one-field structs, so a null value is kept as a value.
    """
    return (
        txns.groupBy("tag", "plaza", calendar_day("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.max("ts").alias("last_ts"),
            F.max(F.when(F.col("discount") != NO_DISCOUNT, latest("ts", "discount"))).alias(
                "pass_txn"
            ),
            F.collect_set(F.struct("same_state")).alias("states"),
        )
        .repartition("tag")
    )


def tag_day_latest(daily: DataFrame) -> DataFrame:
    """A tag's latest passage of each day at any plaza: struct(last_ts, plaza).

    Ties on time go to the greater plaza text.
    """
    return daily.groupBy("tag", "day").agg(F.max(latest("last_ts", "plaza")).alias("seen"))


# ---------------------------------------------------------------- candidates


def _requests_at(daily: DataFrame, keys: DataFrame) -> DataFrame:
    """Daily rows at each request's plaza dated on or before its date, with age."""
    rq = keys.select(F.col("plaza").alias("_rq_plaza"), "perf_date")
    j = join_small(daily, rq, {"plaza": "_rq_plaza"}, "tag").where(F.col("day") <= F.col("perf_date"))
    return j.withColumn("age", F.datediff("perf_date", "day"))


def _with_past(daily: DataFrame, days: int, *kept: str) -> DataFrame:
    """Daily rows with the candidate's visits at the plaza up to their day.

    trips, passes and states cover all visits so far and ``lately`` lists the visited
    days of the last ``days`` ones; ``next_day`` is the next visit, and ``is_first``
    marks the first. Columns ``kept`` are passed on.
    """
    visits = Window.partitionBy("tag", "plaza").orderBy("day_number")
    so_far = visits.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.where("day is not null").withColumn("day_number", F.unix_date("day")).select(
        "tag",
        "plaza",
        "day",
        "day_number",
        "last_ts",
        F.sum("trips").over(so_far).alias("trips"),
        F.max("pass_txn").over(so_far).alias("passes"),
        F.collect_set("states").over(so_far).alias("states"),
        F.collect_list("day").over(visits.rangeBetween(1 - days, 0)).alias("lately"),
        F.lead("day").over(visits).alias("next_day"),
        F.lag("day").over(visits).isNull().alias("is_first"),
        *kept,
    )


def _for_requests(past: DataFrame, keys: DataFrame, lookback_days: int, recent_days: int) -> DataFrame:
    """One row per request and candidate from rows of ``_with_past``.

    A request's row comes from the candidate's last visit before its date or, without
    any, from the visit on that date. Other columns of ``past`` are kept.
    """
    by_plaza = keys.groupBy(F.col("plaza").alias("_rq_plaza")).agg(F.collect_set("perf_date").alias("_dates"))
    day, next_day, date = F.col("day"), F.col("next_day"), F.col("perf_date")
    answered = F.filter(
        "_dates", lambda d: ((d > day) & (next_day.isNull() | (d <= next_day))) | (F.col("is_first") & (d == day))
    )
    x = join_small(past, by_plaza, {"plaza": "_rq_plaza"}, "tag", size_of=keys)
    x = x.select(*past.columns, F.explode(answered).alias("perf_date"))
    window = F.filter("lately", lambda d: (d >= F.date_sub(date, lookback_days)) & (d < date))
    hist = day < date
    taken = {"day", "day_number", "last_ts", "trips", "passes", "states", "lately", "next_day", "is_first", "tag", "plaza"}
    return x.withColumn("_window", window).select(
        *FEATURE_KEY,
        flag((day == date) | (next_day == date)).alias("txn_on_input_date"),
        F.size("_window").cast("long").alias("window_days"),
        F.datediff(date, F.get("_window", F.lit(0))).alias("oldest_window_age"),
        *[flag(F.array_contains("lately", F.date_sub(date, n))).alias(f"prev{n}") for n in range(1, recent_days + 1)],
        F.when(hist, F.col("trips")).otherwise(F.lit(0)).alias("history_trips"),
        F.when(hist, F.col("passes")).alias("last_pass"),
        F.when(hist, F.array_distinct(F.flatten("states"))).alias("history_states"),
        *[c for c in past.columns if c not in taken],
    )


def candidate_profile(
    daily: DataFrame,
    keys: DataFrame,
    lookback_days: int = DENSITY_LOOKBACK_DAYS,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """One row per request and candidate tag with every plaza-local aggregate.

    Candidates are all tags seen at the plaza on or before the date, however
    long ago. No shuffle is needed after the daily summary.
    """
    return _for_requests(_with_past(daily, max(lookback_days, recent_days)), keys, lookback_days, recent_days)


def density_columns() -> list:
    """dp = distinct window days / oldest window age, rounded half-even to 7
    places; dplog = log10 of the rounded dp, rounded the same way. No visit in
    the window gives 0.0 for both."""
    n = F.col("window_days")
    dp = F.bround(n / F.col("oldest_window_age"), 7)
    return [
        F.when(n > 0, dp).otherwise(F.lit(0.0)).alias("dp"),
        F.when(n > 0, F.bround(F.log10(dp), 7)).otherwise(F.lit(0.0)).alias("dplog"),
    ]


def repeat_trip_column(compat: bool = False):
    """1 for more than one history row. ``compat`` reproduces the original rule,
    which sums the tag read as a number over the history rows and tests > 1."""
    n = F.col("history_trips")
    if not compat:
        return flag(n > 1).alias("repeat_trip")
    total = n.cast("double") * as_number("tag")
    return flag((n > 0) & total.isNotNull() & (total > 1)).alias("repeat_trip")


def pass_columns() -> list:
    """One-hot flags of the latest non-'0' discount in history; other codes set none."""
    code = F.col("last_pass.discount")
    return [flag(code == k).alias(name) for k, name in PASS_CODES.items()]


def _profile(txns: DataFrame, requests: DataFrame, **kw) -> DataFrame:
    keys = request_keys(requests)
    daily = daily_summary(scan_bounds(txns, keys))
    return candidate_profile(daily, keys, **kw)


def candidate_tags(txns: DataFrame, requests: DataFrame) -> DataFrame:
    """Every tag seen at the requested plaza on or before the requested date."""
    return _profile(txns, requests).select(*FEATURE_KEY)


def visit_days(txns: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request, tag and calendar day among its visits."""
    keys = request_keys(requests)
    daily = daily_summary(scan_bounds(txns, keys))
    return _requests_at(daily, keys).select(*FEATURE_KEY, "day", "age")


def visit_label(txns: DataFrame, requests: DataFrame) -> DataFrame:
    """txn_on_input_date = 1 when the candidate passed the plaza on the date."""
    return _profile(txns, requests).select(*FEATURE_KEY, "txn_on_input_date")


def visit_density(
    txns: DataFrame, requests: DataFrame, lookback_days: int = DENSITY_LOOKBACK_DAYS
) -> DataFrame:
    """How regularly each candidate visited over the lookback window."""
    p = _profile(txns, requests, lookback_days=lookback_days)
    return p.select(*FEATURE_KEY, *density_columns())


def recent_visit_flags(txns: DataFrame, requests: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """prevN = 1 when the candidate passed the plaza exactly N days before."""
    p = _profile(txns, requests, recent_days=days)
    return p.select(*FEATURE_KEY, *[f"prev{n}" for n in range(1, days + 1)])


def same_state_values(txns: DataFrame, requests: DataFrame) -> DataFrame:
    """Each distinct same_state value in the candidate's history; null is a value.

    A candidate without history gets one row with null.
    """
    p = _profile(txns, requests)
    return p.select(*FEATURE_KEY, F.explode_outer("history_states").alias("s")).select(
        *FEATURE_KEY, F.col("s.same_state").alias("same_state")
    )


def repeat_trip_flag(txns: DataFrame, requests: DataFrame, compat: bool = False) -> DataFrame:
    """1 when the candidate has more than one history row (see ``repeat_trip_column``)."""
    return _profile(txns, requests).select(*FEATURE_KEY, repeat_trip_column(compat))


def pass_flags(txns: DataFrame, requests: DataFrame) -> DataFrame:
    """One-hot encoding of the latest pass used at the plaza before the date."""
    return _profile(txns, requests).select(*FEATURE_KEY, *pass_columns())


# ---------------------------------------------------------------- latest rows


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str], values: list[str]) -> DataFrame:
    """The most recent row per key: greatest ``order_by`` then greatest ``values``.

    Planned as a partial + final aggregation, so a hot key is combined on the
    map side and never gathered into one task.
    """
    fields = list(dict.fromkeys(order_by + values))
    m = df.groupBy(*keys).agg(F.max(latest(*fields)).alias("_m"))
    return m.select(*keys, *[F.col(f"_m.{f}").alias(f) for f in fields])


def latest_txn_per_tag(txns: DataFrame) -> DataFrame:
    """Every tag's most recent transaction across the whole log.

    Ties on ts go to the greatest plaza, then discount, vehicle_class, txn and
    same_state (null lowest).
    """
    out = latest_per_key(
        txns, ["tag"], ["ts", "plaza", "discount", "vehicle_class", "txn", "same_state"], []
    )
    return out.select("tag", "plaza", "ts", "same_state", "discount", "vehicle_class", "txn")


def previous_day_plaza(txns: DataFrame, requests: DataFrame) -> DataFrame:
    """The plaza of each candidate's latest passage anywhere on the day before.

    Earlier days are never used; null when it did not travel that day.
    """
    keys = request_keys(requests)
    daily = daily_summary(scan_bounds(txns, keys, "day before"))
    return profile_with_timeline(daily, keys).select(*FEATURE_KEY, "prev_plaza")


def _distance_rows(with_prev: DataFrame, distances: DataFrame, keys: DataFrame) -> DataFrame:
    """Attach the directed distance request plaza -> previous plaza and its bands.

    Every matching distance row gives a row (repeats multiply); no match gives
    one row with null distance. Distances from requested plazas only are
    broadcast after a size check. ``_nth`` numbers the distance rows of a pair.
    """
    plazas = keys.select(F.col("plaza").alias("from_plaza")).distinct()
    d = distances.join(sized_broadcast(plazas), "from_plaza", "left_semi")
    d = d.select(F.col("from_plaza").alias("_from"), F.col("to_plaza").alias("_to"), "distance")
    d = d.withColumn("_nth", F.row_number().over(Window.partitionBy("_from", "_to").orderBy("distance")))
    j = join_small(with_prev, d, {"plaza": "_from", "prev_plaza": "_to"}, "tag", "left", times=SHORT_ROWS)
    dist = F.col("distance")
    return j.withColumns(
        {"nearer": flag(dist < NEAR_LIMIT), "distant": flag(dist > FAR_LIMIT)}
    )


def distance_bands(txns: DataFrame, requests: DataFrame, distances: DataFrame) -> DataFrame:
    """nearer = distance < 500, distant = distance > 1000 from the previous day's
    last plaza to the requested plaza; 500 and 1000 set neither."""
    keys = request_keys(requests)
    daily = daily_summary(scan_bounds(txns, keys, "day before"))
    rows = _distance_rows(profile_with_timeline(daily, keys), distances, keys)
    return rows.select(*FEATURE_KEY, "distance", "nearer", "distant")


# ---------------------------------------------------------------- tag timeline


def _next_requested(keys: DataFrame, every_day: bool) -> DataFrame:
    """(_day, due): the first requested date after a day, from the day before the first one on.

    Without ``every_day``, only for the days just before a requested date.
    """
    dates = keys.agg(F.array_sort(F.collect_set("perf_date")).alias("dates"))
    due = dates.select("dates", F.posexplode("dates").alias("at", "due"))
    before = F.date_sub("due", 1)
    start = F.coalesce(F.get("dates", F.col("at") - 1), before) if every_day else before
    return due.select(F.explode(F.sequence(start, before)).alias("_day"), "due")


def _with_due(daily: DataFrame, keys: DataFrame, last_seen: bool) -> DataFrame:
    """Adds ``due`` to the tag's latest passage, at any plaza, since the requested date before it.

    So a tag has at most one such row per requested date; it is null in all others.
    Without ``last_seen`` only passages of the day before a requested date have it.
    """
    day = F.col("day")
    if last_seen:
        first = keys.agg(F.date_sub(F.min("perf_date"), 1)).first()[0]
        day = F.greatest(day, F.lit(first).cast("date"))
    following = sized_broadcast(_next_requested(keys, last_seen))
    x = daily.join(following, day == following["_day"], "left").drop("_day")
    latest_first = Window.partitionBy("tag", "due").orderBy(F.desc("last_ts"), F.desc("plaza"))
    return x.withColumn("_place", F.row_number().over(latest_first)).select(
        *daily.columns, F.when(F.col("_place") == 1, F.col("due")).alias("due")
    )


def _with_marks(past: DataFrame, compat: bool) -> DataFrame:
    """Adds ``marks``: where the row's tag was last before each requested date, as struct(last_ts, plaza, due).

    ``compat`` adds ``ever``, the tag's latest passage of all. The window has the order
    of ``_with_past``, so that its rows, which are long, aren't sorted again.
    """
    whole = Window.partitionBy("tag").orderBy("plaza", "day_number")
    whole = whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = {"marks": F.collect_list(F.when(F.col("due").isNotNull(), F.struct("last_ts", "plaza", "due"))).over(whole)}
    if compat:
        found["ever"] = F.max(latest("last_ts", "plaza")).over(whole)
    return past.withColumns(found).withColumn("dues", F.transform("marks", lambda m: m["due"])).drop("due")


def profile_with_timeline(
    daily: DataFrame,
    keys: DataFrame,
    previous_day: bool = True,
    last_seen: bool = False,
    compat: bool = False,
    lookback_days: int = DENSITY_LOOKBACK_DAYS,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """``candidate_profile`` plus what the tag did elsewhere: ``prev_plaza`` (its
    last plaza on the day before) and/or ``last_plaza`` / ``last_ts`` (its latest
    passage before the date; with ``compat``, on any other day), as one chain
    over a single read of the daily summary.

    The windows that find them run over the daily rows, before these are turned into
    candidate rows, and keep the partitioning by tag. So the log is scanned once, and
    candidate rows are neither shuffled nor sorted.
    """
    daily = _with_due(daily.where("day is not null"), keys, last_seen)
    past = _with_marks(_with_past(daily, max(lookback_days, recent_days), "due"), compat)
    rows = _for_requests(past, keys, lookback_days, recent_days)
    date = F.col("perf_date")
    due = F.get("marks", F.array_position("dues", date).cast("int") - 1)
    extra = []
    if previous_day:
        day_before = calendar_day(due["last_ts"]) == F.date_sub(date, 1)
        extra.append(F.when(day_before, due["plaza"]).alias("prev_plaza"))
    if last_seen:
        pick = F.coalesce(due, F.array_max(F.filter("marks", lambda m: m["due"] <= date)))
        pick = F.struct(pick["last_ts"].alias("last_ts"), pick["plaza"].alias("plaza"))
        if compat:
            pick = F.when(calendar_day(F.col("ever.last_ts")) != date, F.col("ever")).otherwise(pick)
        rows = rows.withColumn("_seen", pick)
        extra += [F.col("_seen.plaza").alias("last_plaza"), F.col("_seen.last_ts").alias("last_ts")]
    return rows.select(*[c for c in rows.columns if c not in ("marks", "dues", "ever", "_seen")], *extra)


# ---------------------------------------------------------------- last seen


def last_seen(txns: DataFrame, requests: DataFrame, compat: bool = False) -> DataFrame:
    """Each candidate's last plaza and time anywhere before the requested date.

    ``compat`` reproduces the original lookup, which excludes only the
    requested date itself and so can return a later passage.
    """
    keys = request_keys(requests)
    scoped = txns if compat else scan_bounds(txns, keys, "ever")
    daily = daily_summary(scoped)
    out = profile_with_timeline(daily, keys, previous_day=False, last_seen=True, compat=compat)
    return out.select(*FEATURE_KEY, *LAST_SEEN_COLUMNS)


# ---------------------------------------------------------------- assembly


def assemble(
    daily: DataFrame,
    keys: DataFrame,
    distances: DataFrame,
    with_last_seen: bool = False,
    mark_first: bool = False,
) -> DataFrame:
    """The labelled model table from a daily summary and request keys.

    A candidate's rows are every combination of its distance rows and its
    history same_state values, so (plaza, perf_date, tag) is not unique.
    With ``with_last_seen`` the last plaza and time before the date are added
    in the same per-tag window that finds the previous day's plaza. With
    ``mark_first``, ``is_first`` is true for one row of each candidate, so that
    candidates can be counted without keeping their tags.
    """
    prof = profile_with_timeline(daily, keys, previous_day=True, last_seen=with_last_seen)
    timeline = prof.select(
        *FEATURE_KEY,
        "txn_on_input_date",
        *density_columns(),
        *[f"prev{n}" for n in range(1, RECENT_DAYS + 1)],
        repeat_trip_column(),
        *pass_columns(),
        "history_states",
        "prev_plaza",
        *(LAST_SEEN_COLUMNS if with_last_seen else []),
    )
    rows = _distance_rows(timeline, distances, keys)
    rows = rows.select("*", F.posexplode_outer("history_states").alias("_state_at", "_s"))
    rows = rows.withColumn("same_state", F.col("_s.same_state"))
    extra = LAST_SEEN_COLUMNS if with_last_seen else []
    if mark_first:
        is_first = (F.coalesce("_nth", F.lit(1)) == 1) & (F.coalesce("_state_at", F.lit(0)) == 0)
        extra = [*extra, is_first.alias("is_first")]
    return rows.select(*FEATURE_COLUMNS, *extra)


def with_last_seen(features: DataFrame, seen: DataFrame) -> DataFrame:
    """Append ``last_plaza`` and ``last_ts`` from a last-seen table keyed by
    (perf_date, tag); they stay null without a match.

    ``features_with_last_seen`` computes the same columns without this join,
    inside the per-tag window that finds the previous day's plaza.
    """
    s = seen.select("perf_date", "tag", *LAST_SEEN_COLUMNS).dropDuplicates(["perf_date", "tag"])
    return features.join(s, ["perf_date", "tag"], "left").select(*features.columns, *LAST_SEEN_COLUMNS)


def build_features(
    txns: DataFrame, requests: DataFrame, distances: DataFrame, mark_first: bool = False
) -> DataFrame:
    """One row per candidate of each request (times distance and state rows),
    with the label and all fifteen model inputs; for ``mark_first`` see ``assemble``."""
    keys = request_keys(requests)
    daily = daily_summary(scan_bounds(txns, keys, "day before"))
    return assemble(daily, keys, distances, mark_first=mark_first)


def features_with_last_seen(txns: DataFrame, requests: DataFrame, distances: DataFrame) -> DataFrame:
    """The feature table plus each candidate's last plaza and time before the date."""
    keys = request_keys(requests)
    daily = daily_summary(scan_bounds(txns, keys, "ever"))
    return assemble(daily, keys, distances, with_last_seen=True)
