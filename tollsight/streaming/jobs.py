"""Continuous versions of the log jobs, as Structured Streaming queries.

Every job reads a stream, keeps what it must remember in Spark's checkpointed
state (deduplication keys, running aggregates) and writes results through
``foreachBatch`` into an epoch-versioned table (see ``upsert``). Nothing is
dropped for lateness: no watermark bounds the state, because a late row must
still count. A stopped job restarts from its checkpoint without losing or
repeating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollsight.functions import calendar_day, latest
from tollsight.operators.features import NO_DISCOUNT, visit_label
from tollsight.operators.requests import valid_requests
from tollsight.operators.scoring import score
from tollsight.operators.visits import request_keys
from tollsight.plans.feed import changed_requests
from tollsight.plans.jobs import features_for
from tollsight.schemas import FEATURE_KEY, REQUEST_KEY, TXN_COLUMNS
from tollsight.sources.files import write_by_request
from tollsight.sources.lines import parse_lines
from tollsight.streaming.upsert import AppendTable, UpsertTable

# Pass names of the discount codes; any other code is 'none'.
PASS_NAMES = {"1": "daily", "2": "monthly", "3": "local"}


def _start(df: DataFrame, handler, checkpoint: str, output_mode: str = "update", available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ---------------------------------------------------------------- ingest


def ingest_lines_stream(lines: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Parse raw lines as they arrive: rows to ``rows``, malformed lines to
    ``quarantine``, both appended per micro-batch."""
    rows, bad = AppendTable(f"{out_dir}/rows"), AppendTable(f"{out_dir}/quarantine")
    parsed = parse_lines(lines)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        rows.write(batch.where(~F.col("malformed")).select(*TXN_COLUMNS, "received_at"), epoch)
        bad.write(batch.where(F.col("malformed")).select("received_at", "line"), epoch)
        batch.unpersist()

    return _start(parsed, handle, checkpoint, output_mode="append", **kw)


# ---------------------------------------------------------------- distinct counts


def distinct_count_stream(
    events: DataFrame, group: list[str], item: str, out_col: str, table: UpsertTable, checkpoint: str, **kw
) -> StreamingQuery:
    """Exact distinct ``item`` count per ``group`` (null counts as one value).

    Streaming deduplication keeps every (group, item) key in state and emits
    only first occurrences; each batch adds its new items to the stored counts
    as of the previous epoch, so a replayed batch gives the same result.
    """
    firsts = events.select(*group, item).dropDuplicates([*group, item])

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = batch.groupBy(*group).agg(F.count(F.lit(1)).alias("_new"))
        old = table.current(spark, before_epoch=epoch)
        if old is None:
            upd = new.select(*group, F.col("_new").cast("long").alias(out_col))
        else:
            j = new.join(old, group, "left")
            upd = j.select(*group, (F.coalesce(F.col(out_col), F.lit(0)) + F.col("_new")).cast("long").alias(out_col))
        table.write(upd, epoch)

    return _start(firsts, handle, checkpoint, output_mode="append", **kw)


def daily_plaza_visitors_stream(txns: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Live distinct tags per plaza and calendar day, late rows included."""
    ev = txns.select("plaza", calendar_day("ts").alias("day"), "tag")
    return distinct_count_stream(ev, ["plaza", "day"], "tag", "tags", UpsertTable(out_dir, ["plaza", "day"]), checkpoint, **kw)


def actual_visitors_stream(exits: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Live distinct tags seen by the exit system per plaza and day."""
    ev = exits.select("plaza", calendar_day("ts").alias("day"), "tag")
    return distinct_count_stream(
        ev, ["plaza", "day"], "tag", "actual_visitors", UpsertTable(out_dir, ["plaza", "day"]), checkpoint, **kw
    )


# ---------------------------------------------------------------- running aggregates


def _upsert_aggregate(agg: DataFrame, table: UpsertTable, checkpoint: str, **kw) -> StreamingQuery:
    """Write each batch's updated aggregate rows as the keys' new values."""

    def handle(batch: DataFrame, epoch: int) -> None:
        table.write(batch, epoch)

    return _start(agg, handle, checkpoint, output_mode="update", **kw)


def last_seen_stream(txns: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Every tag's latest plaza and time and its row count, kept current."""
    agg = txns.groupBy("tag").agg(F.max(latest("ts", "plaza")).alias("_m"), F.count(F.lit(1)).alias("rows"))
    out = agg.select("tag", F.col("_m.plaza").alias("last_plaza"), F.col("_m.ts").alias("last_ts"), "rows")
    return _upsert_aggregate(out, UpsertTable(out_dir, ["tag"]), checkpoint, **kw)


def pass_state_stream(txns: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """The pass each tag last used at each plaza; '0' rows change nothing."""
    used = txns.where(F.col("discount") != NO_DISCOUNT)
    agg = used.groupBy("plaza", "tag").agg(F.max(latest("ts", "discount")).alias("_m"))
    code = F.col("_m.discount")
    name = F.lit("none")
    for k, v in PASS_NAMES.items():
        name = F.when(code == k, F.lit(v)).otherwise(name)
    out = agg.select("plaza", "tag", F.col("_m.ts").alias("pass_ts"), code.alias("discount"), name.alias("pass"))
    return _upsert_aggregate(out, UpsertTable(out_dir, ["plaza", "tag"]), checkpoint, **kw)


def request_labels_stream(txns: DataFrame, requests: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Request labels filled in as the requested days' rows arrive.

    Each batch gives the labels of its own rows; those that are new, or were 0 and
    are now 1, are added to the table. So no row per request and tag is kept in the
    stream's state. Rows dated after a request's date never change it.
    """
    table, label = UpsertTable(out_dir, FEATURE_KEY), "txn_on_input_date"

    def handle(batch: DataFrame, epoch: int) -> None:
        found = visit_label(batch, requests)
        old = table.current(batch.sparkSession, before_epoch=epoch)
        if old is not None:
            known = old.select(*(F.col(c).alias(f"_{c}") for c in [*FEATURE_KEY, label]))
            same = [found[c].eqNullSafe(known[f"_{c}"]) for c in FEATURE_KEY]
            found = found.join(known, same, "left").where(F.col(f"_{label}").isNull() | (F.col(f"_{label}") < F.col(label)))
        table.write(found.select(*FEATURE_KEY, label), epoch)

    return _start(txns.select(*TXN_COLUMNS), handle, checkpoint, output_mode="append", **kw)


# ---------------------------------------------------------------- scores


def feature_refresh_stream(
    txns: DataFrame,
    distances: DataFrame,
    score_requests: DataFrame,
    out_dir: str,
    checkpoint: str,
    **kw,
) -> StreamingQuery:
    """Keep the saved scores of all valid requests current.

    Each batch is appended to the accumulated log. The requests whose score
    rows change are found on the log restricted to the batch's tags (see
    ``changed_requests``); only those are rebuilt from the accumulated log
    and their folders rewritten.
    """
    log = AppendTable(f"{out_dir}/log")
    models = valid_requests(score_requests)

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        added = batch.select(*TXN_COLUMNS)
        before = log.read(spark, before_epoch=epoch)
        log.write(added, epoch)
        # Read the batch back from its folder so later steps do not recompute it.
        added = log.read_epoch(spark, epoch)
        if before is None:
            before = added.limit(0)
        changed = changed_requests(before, added, distances, score_requests, None)
        keys = changed.select(*REQUEST_KEY)
        if keys.isEmpty():
            return
        full = log.read(spark)
        scored = score(
            features_for(full, keys, distances, with_last_seen=False),
            models.join(keys, REQUEST_KEY, "left_semi"),
        )
        write_by_request(scored, f"{out_dir}/scores")

    return _start(txns.select(*TXN_COLUMNS), handle, checkpoint, output_mode="append", **kw)
