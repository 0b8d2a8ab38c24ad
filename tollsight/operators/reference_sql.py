"""Independent reference SQL (DuckDB dialect) for queries with a stated result.

Each query is written the slow, obvious way over the raw tables registered as
views under their own names, feature by feature and joined at the end, so it
checks the fused Spark plans rather than repeating them. Tests compare every
Spark query with its SQL on small tables.
"""

from __future__ import annotations

from tollsight.schemas import MODEL_INPUTS

# Pattern of a tag that reads as a plain decimal number.
NUMBER_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

FEATURE_REQUESTS_CTE = """
req AS (SELECT DISTINCT plaza, perf_date FROM feature_requests
        WHERE plaza IS NOT NULL AND perf_date IS NOT NULL)"""

VALID_REQUESTS_CTE = """
sr AS (SELECT DISTINCT plaza, perf_date, betas, cutoff FROM score_requests),
sr_n AS (SELECT plaza, perf_date, count(*) AS k FROM sr GROUP BY plaza, perf_date),
validated AS (
  SELECT s.plaza, s.perf_date,
    CASE WHEN n.k > 1 THEN 'conflict'
         WHEN s.betas IS NULL OR len(s.betas) < 16
              OR len(list_filter(s.betas[1:16], lambda x: x IS NULL)) > 0 THEN 'short_model'
         WHEN s.cutoff IS NULL THEN 'no_cutoff'
         ELSE 'ok' END AS status,
    s.betas, s.cutoff
  FROM sr s JOIN sr_n n ON s.plaza = n.plaza AND s.perf_date = n.perf_date),
val AS (
  SELECT plaza, perf_date, min(status) AS status,
         CASE WHEN min(status) = 'ok' THEN any_value(betas)[1:16] END AS betas,
         CASE WHEN min(status) = 'ok' THEN any_value(cutoff) END AS cutoff
  FROM validated GROUP BY plaza, perf_date),
req AS (SELECT plaza, perf_date FROM val WHERE status = 'ok')"""

# Visits, candidates and every feature, each as its own CTE over ``req``.
FEATURE_CTES = f"""
vis AS (
  SELECT r.plaza, r.perf_date, t.tag, t.ts, t.same_state, t.discount, t.vehicle_class, t.txn,
         CAST(date_diff('day', CAST(t.ts AS DATE), r.perf_date) AS INTEGER) AS age
  FROM toll_txns t JOIN req r ON t.plaza = r.plaza AND CAST(t.ts AS DATE) <= r.perf_date),
cand AS (SELECT DISTINCT plaza, perf_date, tag FROM vis),
lab AS (SELECT plaza, perf_date, tag, max(CASE WHEN age = 0 THEN 1 ELSE 0 END) AS txn_on_input_date
        FROM vis GROUP BY plaza, perf_date, tag),
dens0 AS (SELECT plaza, perf_date, tag,
                 count(DISTINCT age) FILTER (WHERE age BETWEEN 1 AND 90) AS n,
                 max(age) FILTER (WHERE age BETWEEN 1 AND 90) AS m
          FROM vis GROUP BY plaza, perf_date, tag),
dens AS (SELECT plaza, perf_date, tag,
                CASE WHEN n > 0 THEN round_even(n / m, 7) ELSE 0.0 END AS dp,
                CASE WHEN n > 0 THEN round_even(log10(round_even(n / m, 7)), 7) ELSE 0.0 END AS dplog
         FROM dens0),
prevs AS (SELECT plaza, perf_date, tag,
          max(CASE WHEN age = 1 THEN 1 ELSE 0 END) AS prev1, max(CASE WHEN age = 2 THEN 1 ELSE 0 END) AS prev2,
          max(CASE WHEN age = 3 THEN 1 ELSE 0 END) AS prev3, max(CASE WHEN age = 4 THEN 1 ELSE 0 END) AS prev4,
          max(CASE WHEN age = 5 THEN 1 ELSE 0 END) AS prev5, max(CASE WHEN age = 6 THEN 1 ELSE 0 END) AS prev6,
          max(CASE WHEN age = 7 THEN 1 ELSE 0 END) AS prev7
          FROM vis GROUP BY plaza, perf_date, tag),
dates AS (SELECT DISTINCT perf_date FROM req),
pd0 AS (SELECT d.perf_date, t.tag, t.plaza,
               row_number() OVER (PARTITION BY d.perf_date, t.tag ORDER BY t.ts DESC, t.plaza DESC) AS rn
        FROM toll_txns t JOIN dates d ON CAST(t.ts AS DATE) = d.perf_date - 1),
pd AS (SELECT perf_date, tag, plaza AS prev_plaza FROM pd0 WHERE rn = 1),
prevplaza AS (SELECT c.plaza, c.perf_date, c.tag, p.prev_plaza FROM cand c
              LEFT JOIN pd p ON p.perf_date = c.perf_date AND p.tag = c.tag),
bands AS (SELECT c.plaza, c.perf_date, c.tag, d.distance,
                 CASE WHEN d.distance < 500 THEN 1 ELSE 0 END AS nearer,
                 CASE WHEN d.distance > 1000 THEN 1 ELSE 0 END AS distant
          FROM prevplaza c LEFT JOIN plaza_distances d
            ON d.from_plaza = c.plaza AND d.to_plaza = c.prev_plaza),
states AS (SELECT c.plaza, c.perf_date, c.tag, s.same_state FROM cand c
           LEFT JOIN (SELECT DISTINCT plaza, perf_date, tag, same_state FROM vis WHERE age >= 1) s
             ON s.plaza = c.plaza AND s.perf_date = c.perf_date AND s.tag = c.tag),
rep AS (SELECT plaza, perf_date, tag,
               CASE WHEN count(*) FILTER (WHERE age >= 1) > 1 THEN 1 ELSE 0 END AS repeat_trip,
               CASE WHEN coalesce(sum(CASE WHEN regexp_matches(tag, '{NUMBER_RE}')
                                           THEN coalesce(TRY_CAST(tag AS DOUBLE), 'inf'::DOUBLE) END)
                                  FILTER (WHERE age >= 1), 0) > 1 THEN 1 ELSE 0 END AS repeat_trip_compat
        FROM vis GROUP BY plaza, perf_date, tag),
lp0 AS (SELECT plaza, perf_date, tag, discount,
               row_number() OVER (PARTITION BY plaza, perf_date, tag ORDER BY ts DESC, discount DESC) AS rn
        FROM vis WHERE age >= 1 AND discount <> '0'),
passes AS (SELECT c.plaza, c.perf_date, c.tag,
                  CASE WHEN l.discount = '1' THEN 1 ELSE 0 END AS daily_pass,
                  CASE WHEN l.discount = '2' THEN 1 ELSE 0 END AS monthly_pass,
                  CASE WHEN l.discount = '3' THEN 1 ELSE 0 END AS local
           FROM cand c LEFT JOIN (SELECT * FROM lp0 WHERE rn = 1) l
             ON l.plaza = c.plaza AND l.perf_date = c.perf_date AND l.tag = c.tag),
feat AS (
  SELECT c.plaza, c.perf_date, c.tag, l.txn_on_input_date, b.nearer, b.distant, d.dp, d.dplog,
         p.prev1, p.prev2, p.prev3, p.prev4, p.prev5, p.prev6, p.prev7, s.same_state, r.repeat_trip,
         x.daily_pass, x.monthly_pass, x.local
  FROM cand c
  JOIN lab l ON l.plaza = c.plaza AND l.perf_date = c.perf_date AND l.tag = c.tag
  JOIN dens d ON d.plaza = c.plaza AND d.perf_date = c.perf_date AND d.tag = c.tag
  JOIN prevs p ON p.plaza = c.plaza AND p.perf_date = c.perf_date AND p.tag = c.tag
  JOIN rep r ON r.plaza = c.plaza AND r.perf_date = c.perf_date AND r.tag = c.tag
  JOIN passes x ON x.plaza = c.plaza AND x.perf_date = c.perf_date AND x.tag = c.tag
  JOIN bands b ON b.plaza = c.plaza AND b.perf_date = c.perf_date AND b.tag = c.tag
  JOIN states s ON s.plaza = c.plaza AND s.perf_date = c.perf_date AND s.tag = c.tag)"""


def _last_seen_cte(compat: bool) -> str:
    cond = "CAST(t.ts AS DATE) <> c.perf_date" if compat else "CAST(t.ts AS DATE) < c.perf_date"
    return f"""
ls0 AS (SELECT c.perf_date, c.tag, t.plaza, t.ts,
               row_number() OVER (PARTITION BY c.perf_date, c.tag ORDER BY t.ts DESC, t.plaza DESC) AS rn
        FROM (SELECT DISTINCT perf_date, tag FROM cand) c JOIN toll_txns t ON t.tag = c.tag AND {cond}),
ls AS (SELECT perf_date, tag, plaza AS last_plaza, ts AS last_ts FROM ls0 WHERE rn = 1)"""


FEATURE_SELECT = """plaza, perf_date, tag, txn_on_input_date, nearer, distant, dp, dplog,
  prev1, prev2, prev3, prev4, prev5, prev6, prev7, same_state, repeat_trip, daily_pass, monthly_pass, local"""

SCORE_CTE = """
scored AS (
  SELECT f.*,
    v.betas[1] + v.betas[2] * f.nearer + v.betas[3] * f.distant + v.betas[4] * f.dp + v.betas[5] * f.dplog
      + v.betas[6] * f.prev1 + v.betas[7] * f.prev2 + v.betas[8] * f.prev3 + v.betas[9] * f.prev4
      + v.betas[10] * f.prev5 + v.betas[11] * f.prev6 + v.betas[12] * f.prev7 + v.betas[13] * f.same_state
      + v.betas[14] * f.daily_pass + v.betas[15] * f.monthly_pass + v.betas[16] * f.local AS z,
    v.cutoff
  FROM feat f JOIN val v ON v.plaza = f.plaza AND v.perf_date = f.perf_date),
prob AS (SELECT *, round_even(1.0 / (1.0 + exp(-z)), 4) AS prob FROM scored),
cls AS (SELECT *, CASE WHEN prob > cutoff THEN 1 ELSE 0 END AS event FROM prob)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


def _trunc(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) <> 0 THEN CAST((({num}) * 100000) // ({den}) AS DOUBLE) / 100000.0 END"


RATIOS_SELECT = ", ".join(
    [
        _trunc("tn + tp", "tn + tp + fp + fn") + " AS accuracy",
        _trunc("tn + tp", "2 * tp + fp + fn") + " AS accuracy_compat",
        _trunc("tp", "tp + fn") + " AS sensitivity",
        _trunc("fp", "fp + tn") + " AS fpr",
        _trunc("tp", "tp + fp") + " AS precision",
        _trunc("2 * tp", "2 * tp + fp + fn") + " AS f1",
    ]
)

COUNTS_CTE = """
counts AS (
  SELECT r.plaza, r.perf_date,
    CAST(count(c.tag) FILTER (WHERE c.event = 1) AS BIGINT) AS predicted_visitors,
    CAST(count(c.tag) FILTER (WHERE c.txn_on_input_date = 0 AND c.event = 0) AS BIGINT) AS tn,
    CAST(count(c.tag) FILTER (WHERE c.txn_on_input_date = 1 AND c.event = 1) AS BIGINT) AS tp,
    CAST(count(c.tag) FILTER (WHERE c.txn_on_input_date = 0 AND c.event = 1) AS BIGINT) AS fp,
    CAST(count(c.tag) FILTER (WHERE c.txn_on_input_date = 1 AND c.event = 0) AS BIGINT) AS fn
  FROM req r LEFT JOIN cls c ON c.plaza = r.plaza AND c.perf_date = r.perf_date
  GROUP BY r.plaza, r.perf_date)"""

ACTUAL_CTE = """
ex AS (SELECT r.plaza, r.perf_date, e.tag FROM plaza_exits e
       JOIN req r ON e.plaza = r.plaza AND CAST(e.ts AS DATE) = r.perf_date),
actual AS (SELECT r.plaza, r.perf_date,
                  CAST(coalesce((SELECT count(DISTINCT x.tag) + max(CASE WHEN x.tag IS NULL THEN 1 ELSE 0 END)
                                 FROM ex x WHERE x.plaza = r.plaza AND x.perf_date = r.perf_date), 0) AS BIGINT)
                    AS actual_visitors
           FROM req r)"""

FEATURE_BASE = _with(FEATURE_REQUESTS_CTE, FEATURE_CTES)
SCORE_BASE = _with(VALID_REQUESTS_CTE, FEATURE_CTES, SCORE_CTE)

VISITS_AS_OF_SQL = FEATURE_BASE + "SELECT * FROM vis"
VISIT_HISTORY_SQL = FEATURE_BASE + "SELECT * FROM vis WHERE age >= 1"
VISIT_DAYS_SQL = FEATURE_BASE + (
    "SELECT DISTINCT plaza, perf_date, tag, CAST(ts AS DATE) AS day, age FROM vis"
)
CANDIDATE_TAGS_SQL = FEATURE_BASE + "SELECT * FROM cand"
VISIT_LABEL_SQL = FEATURE_BASE + "SELECT * FROM lab"
VISIT_DENSITY_SQL = FEATURE_BASE + "SELECT * FROM dens"
RECENT_VISIT_FLAGS_SQL = FEATURE_BASE + "SELECT * FROM prevs"
PREVIOUS_DAY_PLAZA_SQL = FEATURE_BASE + "SELECT * FROM prevplaza"
DISTANCE_BANDS_SQL = FEATURE_BASE + "SELECT * FROM bands"
SAME_STATE_VALUES_SQL = FEATURE_BASE + "SELECT * FROM states"
REPEAT_TRIP_FLAG_SQL = FEATURE_BASE + "SELECT plaza, perf_date, tag, repeat_trip FROM rep"
REPEAT_TRIP_FLAG_COMPAT_SQL = FEATURE_BASE + (
    "SELECT plaza, perf_date, tag, repeat_trip_compat AS repeat_trip FROM rep"
)
PASS_FLAGS_SQL = FEATURE_BASE + "SELECT * FROM passes"
LAST_SEEN_SQL = _with(FEATURE_REQUESTS_CTE, FEATURE_CTES, _last_seen_cte(False)) + (
    "SELECT c.plaza, c.perf_date, c.tag, l.last_plaza, l.last_ts FROM cand c "
    "LEFT JOIN ls l ON l.perf_date = c.perf_date AND l.tag = c.tag"
)
LAST_SEEN_COMPAT_SQL = _with(FEATURE_REQUESTS_CTE, FEATURE_CTES, _last_seen_cte(True)) + (
    "SELECT c.plaza, c.perf_date, c.tag, l.last_plaza, l.last_ts FROM cand c "
    "LEFT JOIN ls l ON l.perf_date = c.perf_date AND l.tag = c.tag"
)
BUILD_FEATURES_SQL = FEATURE_BASE + f"SELECT {FEATURE_SELECT} FROM feat"
FEATURES_WITH_LAST_SEEN_SQL = _with(FEATURE_REQUESTS_CTE, FEATURE_CTES, _last_seen_cte(False)) + (
    f"SELECT f.*, l.last_plaza, l.last_ts FROM (SELECT {FEATURE_SELECT} FROM feat) f "
    "LEFT JOIN ls l ON l.perf_date = f.perf_date AND l.tag = f.tag"
)

LATEST_TXN_PER_TAG_SQL = """
SELECT tag, plaza, ts, same_state, discount, vehicle_class, txn FROM (
  SELECT *, row_number() OVER (PARTITION BY tag ORDER BY ts DESC, plaza DESC NULLS LAST,
    discount DESC NULLS LAST, vehicle_class DESC NULLS LAST, txn DESC NULLS LAST,
    same_state DESC NULLS LAST) AS rn
  FROM toll_txns) WHERE rn = 1"""

VALIDATE_SCORE_REQUESTS_SQL = _with(VALID_REQUESTS_CTE) + "SELECT plaza, perf_date, status, betas, cutoff FROM val"
LINEAR_SCORE_SQL = SCORE_BASE + f"SELECT {FEATURE_SELECT}, z FROM cls"
VISIT_PROBABILITY_SQL = SCORE_BASE + f"SELECT {FEATURE_SELECT}, z, prob FROM cls"
CLASSIFY_VISITS_SQL = SCORE_BASE + f"SELECT {FEATURE_SELECT}, z, prob, event FROM cls"

_EVAL_BASE = _with(VALID_REQUESTS_CTE, FEATURE_CTES, SCORE_CTE, COUNTS_CTE, ACTUAL_CTE)
PREDICTED_VISITORS_SQL = _EVAL_BASE + "SELECT plaza, perf_date, predicted_visitors FROM counts"
CONFUSION_MATRIX_SQL = _EVAL_BASE + "SELECT plaza, perf_date, tn, tp, fp, fn FROM counts"
CLASSIFICATION_METRICS_SQL = _EVAL_BASE + f"SELECT plaza, perf_date, {RATIOS_SELECT} FROM counts"
ACTUAL_VISITORS_SQL = _with(VALID_REQUESTS_CTE, ACTUAL_CTE) + "SELECT * FROM actual"
ACTUALS_FOR_REQUESTS_SQL = _with(VALID_REQUESTS_CTE) + (
    "SELECT e.tag, e.plaza, e.ts, r.perf_date FROM plaza_exits e "
    "JOIN req r ON e.plaza = r.plaza AND CAST(e.ts AS DATE) = r.perf_date"
)
PERFORMANCE_REPORT_SQL = _EVAL_BASE + (
    "SELECT c.plaza, c.perf_date, a.actual_visitors, c.predicted_visitors, c.tn, c.tp, c.fp, c.fn, "
    + RATIOS_SELECT
    + " FROM counts c JOIN actual a ON a.plaza = c.plaza AND a.perf_date = c.perf_date"
)

CUTOFF_SWEEP_SQL = _with(VALID_REQUESTS_CTE, FEATURE_CTES, SCORE_CTE) + """,
grid AS (SELECT CAST(k AS DOUBLE) * 5 / 100 AS cutoff FROM range(1, 20) t(k)),
sw AS (
  SELECT r.plaza, r.perf_date, g.cutoff,
    CAST(count(c.tag) FILTER (WHERE c.prob > g.cutoff) AS BIGINT) AS predicted_visitors,
    CAST(count(c.tag) FILTER (WHERE c.txn_on_input_date = 0 AND NOT coalesce(c.prob > g.cutoff, false)) AS BIGINT) AS tn,
    CAST(count(c.tag) FILTER (WHERE c.txn_on_input_date = 1 AND c.prob > g.cutoff) AS BIGINT) AS tp,
    CAST(count(c.tag) FILTER (WHERE c.txn_on_input_date = 0 AND c.prob > g.cutoff) AS BIGINT) AS fp,
    CAST(count(c.tag) FILTER (WHERE c.txn_on_input_date = 1 AND NOT coalesce(c.prob > g.cutoff, false)) AS BIGINT) AS fn
  FROM req r CROSS JOIN grid g LEFT JOIN cls c ON c.plaza = r.plaza AND c.perf_date = r.perf_date
  GROUP BY r.plaza, r.perf_date, g.cutoff)
""" + f"SELECT plaza, perf_date, cutoff, predicted_visitors, tn, tp, fp, fn, {RATIOS_SELECT} FROM sw"

BEST_F1_CUTOFF_SQL = _with(VALID_REQUESTS_CTE, FEATURE_CTES, SCORE_CTE) + """,
cands AS (SELECT DISTINCT plaza, perf_date, prob AS c FROM cls WHERE prob IS NOT NULL
          UNION SELECT DISTINCT plaza, perf_date, 0.0 FROM cls),
ev AS (
  SELECT k.plaza, k.perf_date, k.c,
    count(*) FILTER (WHERE x.txn_on_input_date = 1 AND x.prob > k.c) AS tp,
    count(*) FILTER (WHERE x.txn_on_input_date = 0 AND x.prob > k.c) AS fp,
    count(*) FILTER (WHERE x.txn_on_input_date = 1 AND NOT coalesce(x.prob > k.c, false)) AS fn,
    count(*) FILTER (WHERE x.txn_on_input_date = 1) AS p
  FROM cands k JOIN cls x ON x.plaza = k.plaza AND x.perf_date = k.perf_date
  GROUP BY k.plaza, k.perf_date, k.c),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY plaza, perf_date ORDER BY
    CASE WHEN p > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE CASE WHEN c = 0.0 THEN 1.0 END END DESC NULLS LAST,
    c ASC) AS rn
  FROM ev)
""" + (
    "SELECT plaza, perf_date, CASE WHEN p > 0 THEN c END AS cutoff, "
    "CASE WHEN p > 0 THEN " + _trunc("2 * tp", "2 * tp + fp + fn") + " END AS f1, "
    "CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn FROM ranked WHERE rn = 1"
)

ROC_AUC_PER_REQUEST_SQL = _with(VALID_REQUESTS_CTE, FEATURE_CTES, SCORE_CTE) + """,
pn AS (SELECT plaza, perf_date,
              count(*) FILTER (WHERE txn_on_input_date = 1) AS positives,
              count(*) FILTER (WHERE txn_on_input_date = 0) AS negatives
       FROM cls GROUP BY plaza, perf_date),
pairs AS (
  SELECT a.plaza, a.perf_date,
    sum(CASE WHEN coalesce(a.prob, -1.0) > coalesce(b.prob, -1.0) THEN 1.0
             WHEN coalesce(a.prob, -1.0) = coalesce(b.prob, -1.0) THEN 0.5 ELSE 0.0 END) AS wins
  FROM cls a JOIN cls b ON a.plaza = b.plaza AND a.perf_date = b.perf_date
  WHERE a.txn_on_input_date = 1 AND b.txn_on_input_date = 0
  GROUP BY a.plaza, a.perf_date)
""" + (
    "SELECT n.plaza, n.perf_date, CAST(n.positives AS BIGINT) AS positives, "
    "CAST(n.negatives AS BIGINT) AS negatives, "
    "CASE WHEN n.positives > 0 AND n.negatives > 0 THEN p.wins / (n.positives * n.negatives) END AS auc "
    "FROM pn n LEFT JOIN pairs p ON p.plaza = n.plaza AND p.perf_date = n.perf_date"
)

TOP_LIKELY_VISITORS_SQL = SCORE_BASE + """,
t AS (SELECT plaza, perf_date, tag, max(prob) AS prob, max(txn_on_input_date) AS txn_on_input_date
      FROM cls WHERE prob IS NOT NULL GROUP BY plaza, perf_date, tag),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY plaza, perf_date ORDER BY prob DESC, tag ASC) AS INTEGER) AS rank FROM t)
""" + "SELECT plaza, perf_date, rank, tag, prob, txn_on_input_date FROM r WHERE rank <= 100"

CALIBRATION_BY_BAND_SQL = SCORE_BASE + (
    "SELECT plaza, perf_date, CAST(least(floor(prob * 10), 9) AS INTEGER) AS band, "
    "CAST(count(*) AS BIGINT) AS rows, avg(prob) AS mean_prob, avg(txn_on_input_date) AS visit_rate "
    "FROM cls WHERE prob IS NOT NULL GROUP BY ALL"
)

INGEST_TRANSACTION_LINES_SQL = """
WITH p AS (SELECT received_at, line, string_split(line, ',') AS f FROM txn_lines),
q AS (SELECT *, CASE WHEN regexp_matches(f[3], '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?$')
                     THEN TRY_CAST(f[3] AS TIMESTAMP) END AS ts FROM p)
SELECT f[1] AS tag, f[2] AS plaza, ts, TRY_CAST(f[4] AS INTEGER) AS same_state, f[5] AS discount,
       f[6] AS vehicle_class, f[7] AS txn, received_at
FROM q WHERE len(f) >= 7 AND ts IS NOT NULL"""

DAILY_PLAZA_TRAFFIC_SQL = """
WITH first AS (SELECT tag, min(CAST(ts AS DATE)) AS first_day FROM toll_txns GROUP BY tag)
SELECT t.plaza, CAST(t.ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT t.tag) AS BIGINT) AS tags,
       CAST(count(*) FILTER (WHERE t.discount IN ('1', '2', '3')) AS BIGINT) AS pass_rows,
       CAST(count(DISTINCT t.tag) FILTER (WHERE f.first_day = CAST(t.ts AS DATE)) AS BIGINT) AS new_tags
FROM toll_txns t JOIN first f ON f.tag = t.tag GROUP BY ALL"""

HOURLY_PLAZA_LOAD_SQL = """
WITH per AS (SELECT plaza, CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n
             FROM toll_txns GROUP BY ALL)
SELECT plaza, hour, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS days,
       CAST(max(n) AS BIGINT) AS peak_rows, sum(n) / count(*) AS mean_rows
FROM per GROUP BY plaza, hour"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT tag, plaza, ts, same_state, discount, vehicle_class, txn, CAST(count(*) AS BIGINT) AS copies
FROM toll_txns GROUP BY ALL HAVING count(*) >= 2"""

LOG_QUALITY_REPORT_SQL = """
WITH dd AS (SELECT CAST(ts AS DATE) AS day, count(*) AS distinct_rows
            FROM (SELECT DISTINCT * FROM toll_txns) GROUP BY ALL),
agg AS (
  SELECT CAST(ts AS DATE) AS day, count(*) AS rows,
    count(*) FILTER (WHERE same_state IS NULL) AS null_same_state,
    count(*) FILTER (WHERE discount = '') AS blank_discount,
    count(*) FILTER (WHERE discount NOT IN ('0', '1', '2', '3', '')) AS unknown_discount,
    count(*) FILTER (WHERE txn = '') AS blank_txn,
    count(DISTINCT tag) AS distinct_tags, count(DISTINCT plaza) AS distinct_plazas
  FROM toll_txns GROUP BY ALL)
SELECT a.day, CAST(a.rows AS BIGINT) AS rows, CAST(a.rows - d.distinct_rows AS BIGINT) AS repeated_rows,
  CAST(a.null_same_state AS BIGINT) AS null_same_state, CAST(a.blank_discount AS BIGINT) AS blank_discount,
  CAST(a.unknown_discount AS BIGINT) AS unknown_discount, CAST(a.blank_txn AS BIGINT) AS blank_txn,
  CAST(a.distinct_tags AS BIGINT) AS distinct_tags, CAST(a.distinct_plazas AS BIGINT) AS distinct_plazas
FROM agg a JOIN dd d USING (day)"""

TAG_ACTIVITY_SUMMARY_SQL = """
WITH pp AS (SELECT tag, plaza, count(*) AS n FROM toll_txns GROUP BY ALL),
home AS (SELECT tag, plaza AS home_plaza FROM (
  SELECT *, row_number() OVER (PARTITION BY tag ORDER BY n DESC, plaza DESC) AS rn FROM pp) WHERE rn = 1)
SELECT t.tag, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT CAST(t.ts AS DATE)) AS BIGINT) AS days,
       CAST(count(DISTINCT t.plaza) AS BIGINT) AS plazas, min(t.ts) AS first_ts, max(t.ts) AS last_ts,
       any_value(h.home_plaza) AS home_plaza
FROM toll_txns t JOIN home h ON h.tag = t.tag GROUP BY t.tag"""

PREVIOUS_DAY_FLOWS_SQL = """
WITH last AS (SELECT tag, day + 1 AS day, plaza AS from_plaza FROM (
  SELECT tag, CAST(ts AS DATE) AS day, plaza,
         row_number() OVER (PARTITION BY tag, CAST(ts AS DATE) ORDER BY ts DESC, plaza DESC) AS rn
  FROM toll_txns) WHERE rn = 1),
tod AS (SELECT DISTINCT tag, CAST(ts AS DATE) AS day, plaza AS to_plaza FROM toll_txns)
SELECT l.from_plaza, t.to_plaza, t.day, CAST(count(DISTINCT t.tag) AS BIGINT) AS tags
FROM tod t JOIN last l ON l.tag = t.tag AND l.day = t.day GROUP BY ALL"""

EXITS_LOG_RECONCILIATION_SQL = """
WITH pd AS (SELECT plaza, CAST(ts AS DATE) AS day,
                   CAST(count(*) FILTER (WHERE tag IS NULL) AS BIGINT) AS null_tag_rows
            FROM plaza_exits GROUP BY ALL),
e AS (SELECT DISTINCT plaza, CAST(ts AS DATE) AS day, tag FROM plaza_exits WHERE tag IS NOT NULL),
l AS (SELECT DISTINCT plaza, CAST(ts AS DATE) AS day, tag FROM toll_txns),
ec AS (SELECT plaza, day, count(*) AS n FROM e GROUP BY ALL),
lc AS (SELECT plaza, day, count(*) AS n FROM l GROUP BY ALL),
bc AS (SELECT e.plaza, e.day, count(*) AS n FROM e JOIN l USING (plaza, day, tag) GROUP BY ALL)
SELECT pd.plaza, pd.day, CAST(coalesce(ec.n, 0) AS BIGINT) AS exit_tags, CAST(coalesce(lc.n, 0) AS BIGINT) AS log_tags,
       CAST(coalesce(bc.n, 0) AS BIGINT) AS both, CAST(coalesce(ec.n, 0) - coalesce(bc.n, 0) AS BIGINT) AS only_exits,
       CAST(coalesce(lc.n, 0) - coalesce(bc.n, 0) AS BIGINT) AS only_log, pd.null_tag_rows
FROM pd LEFT JOIN ec USING (plaza, day) LEFT JOIN lc USING (plaza, day) LEFT JOIN bc USING (plaza, day)"""

DISTANCE_AUDIT_SQL = """
WITH plazas AS (SELECT from_plaza AS p FROM plaza_distances UNION SELECT to_plaza FROM plaza_distances
                UNION SELECT plaza FROM toll_txns),
g AS (SELECT from_plaza, to_plaza, count(*) AS rows, count(distance) AS nn, count(DISTINCT distance) AS v
      FROM plaza_distances GROUP BY ALL),
present AS (
  SELECT from_plaza, to_plaza,
    CASE WHEN nn = 0 THEN 'null_distance'
         WHEN v + CASE WHEN nn < rows THEN 1 ELSE 0 END > 1 THEN 'conflicting'
         WHEN rows > 1 THEN 'repeated' END AS problem,
    CAST(rows AS BIGINT) AS rows FROM g)
SELECT * FROM present WHERE problem IS NOT NULL
UNION ALL
SELECT a.p, b.p, 'missing', CAST(0 AS BIGINT) FROM plazas a CROSS JOIN plazas b
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.from_plaza = a.p AND g.to_plaza = b.p)"""

CANDIDATE_MIX_SQL = FEATURE_BASE + """,
hist AS (SELECT plaza, perf_date, tag, count(*) FILTER (WHERE age >= 1) AS h,
                count(*) FILTER (WHERE age BETWEEN 1 AND 90) AS w FROM vis GROUP BY ALL)
""" + """
SELECT c.plaza, c.perf_date, CAST(count(*) AS BIGINT) AS candidates,
  CAST(count(*) FILTER (WHERE h.h = 0) AS BIGINT) AS first_seen,
  CAST(count(*) FILTER (WHERE h.h > 0 AND h.w = 0) AS BIGINT) AS dormant,
  CAST(count(*) FILTER (WHERE h.w > 0) AS BIGINT) AS active,
  CAST(sum(l.txn_on_input_date) AS BIGINT) AS visitors,
  CAST(sum(x.daily_pass) AS BIGINT) AS daily, CAST(sum(x.monthly_pass) AS BIGINT) AS monthly,
  CAST(sum(x.local) AS BIGINT) AS local
FROM cand c JOIN hist h USING (plaza, perf_date, tag) JOIN lab l USING (plaza, perf_date, tag)
JOIN passes x USING (plaza, perf_date, tag) GROUP BY c.plaza, c.perf_date"""

FEATURE_PROFILE_PER_REQUEST_SQL = FEATURE_BASE + """
SELECT plaza, perf_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT tag) AS BIGINT) AS candidates,
  avg(txn_on_input_date) AS label_rate, avg(dp) AS mean_dp, avg(nearer) AS near_share, avg(distant) AS far_share,
  avg(prev1) AS prev1_share, avg(CASE WHEN same_state IS NULL THEN 1 ELSE 0 END) AS null_state_share,
  avg(CASE WHEN daily_pass + monthly_pass + local > 0 THEN 1 ELSE 0 END) AS pass_share
FROM feat GROUP BY plaza, perf_date"""

APPROX_HEAVY_TAGS_EXACT_SQL = """
WITH per AS (SELECT plaza, tag, count(*) AS n FROM toll_txns GROUP BY ALL),
tot AS (SELECT plaza, sum(n) AS t FROM per GROUP BY plaza)
SELECT per.plaza, per.tag, CAST(per.n AS BIGINT) AS rows_est FROM per JOIN tot USING (plaza) WHERE per.n >= 0.01 * tot.t"""


STREAM_DAILY_PLAZA_VISITORS_SQL = """
SELECT plaza, CAST(ts AS DATE) AS day, CAST(count(DISTINCT tag) AS BIGINT) AS tags FROM toll_txns GROUP BY ALL"""

STREAM_LAST_SEEN_SQL = """
SELECT l.tag, l.plaza AS last_plaza, l.ts AS last_ts, CAST(c.n AS BIGINT) AS rows
FROM (SELECT tag, plaza, ts, row_number() OVER (PARTITION BY tag ORDER BY ts DESC, plaza DESC) AS rn
      FROM toll_txns) l
JOIN (SELECT tag, count(*) AS n FROM toll_txns GROUP BY tag) c ON c.tag = l.tag
WHERE l.rn = 1"""

STREAM_ACTUAL_VISITORS_SQL = """
SELECT plaza, CAST(ts AS DATE) AS day,
       CAST(count(DISTINCT tag) + max(CASE WHEN tag IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS actual_visitors
FROM plaza_exits GROUP BY ALL"""

STREAM_PASS_STATE_SQL = """
SELECT plaza, tag, ts AS pass_ts, discount,
       CASE discount WHEN '1' THEN 'daily' WHEN '2' THEN 'monthly' WHEN '3' THEN 'local' ELSE 'none' END AS pass
FROM (SELECT *, row_number() OVER (PARTITION BY plaza, tag ORDER BY ts DESC, discount DESC) AS rn
      FROM toll_txns WHERE discount <> '0') WHERE rn = 1"""


APPEND_FEED_TO_LOG_SQL = f"""
WITH parsed AS ({INGEST_TRANSACTION_LINES_SQL})
SELECT tag, plaza, ts, same_state, discount, vehicle_class, txn FROM toll_txns
UNION ALL
(SELECT DISTINCT tag, plaza, ts, same_state, discount, vehicle_class, txn FROM parsed
 EXCEPT
 SELECT tag, plaza, ts, same_state, discount, vehicle_class, txn FROM toll_txns)"""

RELOAD_SAVED_SCORES_SQL = SCORE_BASE + "SELECT plaza, perf_date, tag, txn_on_input_date, event FROM cls"

BACKFILL_REQUESTS_CTE = """
last_day AS (SELECT CAST(max(ts) AS DATE) AS m FROM toll_txns),
req AS (SELECT p.plaza, CAST(g.d AS DATE) AS perf_date
        FROM (SELECT DISTINCT plaza FROM toll_txns) p
        CROSS JOIN (SELECT unnest(generate_series(CAST(m - 29 AS TIMESTAMP), CAST(m AS TIMESTAMP),
                                                  INTERVAL 1 DAY)) AS d FROM last_day) g)"""

BACKFILL_FEATURES_SQL = _with(BACKFILL_REQUESTS_CTE, FEATURE_CTES) + f"SELECT {FEATURE_SELECT} FROM feat"


TAG_PLAZA_AFFINITY_SQL = """
WITH b AS (SELECT max(CAST(ts AS DATE)) AS d FROM toll_txns),
w AS (SELECT t.tag, t.plaza, CAST(t.ts AS DATE) AS day, b.d FROM toll_txns t, b
      WHERE CAST(t.ts AS DATE) BETWEEN b.d - 179 AND b.d),
per AS (SELECT tag, plaza, count(*) FILTER (WHERE day >= d - 89) AS trips,
               count(*) FILTER (WHERE day < d - 89) AS prior_trips FROM w GROUP BY tag, plaza),
tot AS (SELECT tag, sum(trips) AS t, sum(prior_trips) AS pt FROM per GROUP BY tag),
s AS (SELECT p.tag, p.plaza, p.trips, p.prior_trips,
             CASE WHEN t.t > 0 THEN p.trips / t.t END AS share,
             CASE WHEN t.pt > 0 THEN p.prior_trips / t.pt END AS prior_share
      FROM per p JOIN tot t ON t.tag IS NOT DISTINCT FROM p.tag)
SELECT tag, plaza, CAST(trips AS BIGINT) AS trips, share, CAST(prior_trips AS BIGINT) AS prior_trips,
       prior_share, share - prior_share AS share_change FROM s"""

_MEANS = ", ".join(f"avg({c}) AS {c}_mean" for c in MODEL_INPUTS)
_DRIFT = ", ".join(f"a.{c}_mean" for c in MODEL_INPUTS) + ", " + ", ".join(
    f"a.{c}_mean - b.{c}_mean AS {c}_change" for c in MODEL_INPUTS
)
REQUEST_FEATURE_DRIFT_SQL = FEATURE_BASE + f""",
m AS (SELECT plaza, perf_date, count(*) AS candidates, {_MEANS} FROM feat GROUP BY plaza, perf_date),
prev AS (SELECT a.plaza, a.perf_date, max(b.perf_date) AS prev_perf_date
         FROM m a LEFT JOIN m b ON b.plaza = a.plaza AND b.perf_date < a.perf_date
         GROUP BY a.plaza, a.perf_date)
SELECT p.plaza, p.perf_date, p.prev_perf_date, CAST(a.candidates AS BIGINT) AS candidates,
       CAST(a.candidates - b.candidates AS BIGINT) AS candidates_change, {_DRIFT}
FROM prev p JOIN m a ON a.plaza = p.plaza AND a.perf_date = p.perf_date
LEFT JOIN m b ON b.plaza = p.plaza AND b.perf_date = p.prev_perf_date"""



PLAZA_PAIR_TRAVEL_TIME_SQL = """
WITH p AS (SELECT DISTINCT tag, plaza, ts FROM toll_txns),
n AS (SELECT plaza, ts, lead(plaza) OVER w AS next_plaza, lead(ts) OVER w AS next_ts
      FROM p WINDOW w AS (PARTITION BY tag, CAST(ts AS DATE) ORDER BY ts, plaza)),
j AS (SELECT plaza AS from_plaza, next_plaza AS to_plaza, (epoch_us(next_ts) - epoch_us(ts)) / 1e6 AS s
      FROM n WHERE plaza <> next_plaza)
SELECT from_plaza, to_plaza, count(*) AS journeys, min(s) AS min_seconds, avg(s) AS mean_seconds,
       quantile_disc(s, 0.1) AS p10_seconds, quantile_disc(s, 0.5) AS p50_seconds, quantile_disc(s, 0.9) AS p90_seconds,
       max(s) AS max_seconds
FROM j GROUP BY ALL
"""

IMPOSSIBLE_JOURNEYS_SQL = """
WITH p AS (SELECT DISTINCT tag, plaza, ts FROM toll_txns),
n AS (SELECT tag, plaza AS from_plaza, ts AS from_ts, lead(plaza) OVER w AS to_plaza, lead(ts) OVER w AS to_ts
      FROM p WINDOW w AS (PARTITION BY tag ORDER BY ts, plaza)),
d AS (SELECT from_plaza, to_plaza, min(distance) AS distance FROM plaza_distances GROUP BY ALL),
j AS (SELECT *, (epoch_us(to_ts) - epoch_us(from_ts)) / 1e6 AS s FROM n JOIN d USING (from_plaza, to_plaza)
      WHERE from_plaza <> to_plaza AND distance IS NOT NULL)
SELECT tag, from_plaza, from_ts, to_plaza, to_ts, distance,
       CASE WHEN s > 0 THEN CAST(distance AS DOUBLE) * 3600 / s END AS speed_kmh
FROM j WHERE CAST(distance AS DOUBLE) * 3600 > 150 * s
"""

RETURN_RATE_BY_ABSENCE_SQL = """
WITH v AS (SELECT DISTINCT plaza, tag, CAST(ts AS DATE) AS day FROM toll_txns),
g AS (SELECT plaza, day, lead(day) OVER (PARTITION BY plaza, tag ORDER BY day) AS back FROM v),
c AS (SELECT plaza, back IS NOT NULL AS returned, unnest(range(1, coalesce(back, (SELECT max(day) FROM v)) - day + 1)) AS absence,
             coalesce(back, (SELECT max(day) FROM v)) - day AS away FROM g)
SELECT plaza, CAST(absence AS INT) AS absence, count(*) AS chances,
       count(*) FILTER (returned AND absence = away) AS returns,
       count(*) FILTER (returned AND absence = away) / count(*) AS return_rate
FROM c GROUP BY ALL
"""

MATCH_EXITS_TO_PASSAGES_SQL = """
WITH e AS (SELECT DISTINCT plaza, tag, ts FROM plaza_exits),
c AS (SELECT e.plaza, e.tag, e.ts, (SELECT max(t.ts) FROM toll_txns t WHERE t.plaza = e.plaza AND t.tag = e.tag AND t.ts <= e.ts) AS found FROM e),
m AS (SELECT *, found IS NOT NULL AND epoch_us(ts) - epoch_us(found) <= 120000000
             AND row_number() OVER (PARTITION BY plaza, tag, found ORDER BY ts) = 1 AS ok FROM c)
SELECT plaza, tag, ts AS exit_ts, CASE WHEN ok THEN 'matched' WHEN tag IS NULL THEN 'unread' ELSE 'unlogged' END AS status,
       CASE WHEN ok THEN found END AS passage_ts, CASE WHEN ok THEN (epoch_us(ts) - epoch_us(found)) / 1e6 END AS delay_seconds
FROM m
"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query whose result SQL can state."""
    return {
        "visits_as_of": VISITS_AS_OF_SQL,
        "visit_history": VISIT_HISTORY_SQL,
        "visit_days": VISIT_DAYS_SQL,
        "candidate_tags": CANDIDATE_TAGS_SQL,
        "visit_label": VISIT_LABEL_SQL,
        "visit_density": VISIT_DENSITY_SQL,
        "recent_visit_flags": RECENT_VISIT_FLAGS_SQL,
        "latest_txn_per_tag": LATEST_TXN_PER_TAG_SQL,
        "previous_day_plaza": PREVIOUS_DAY_PLAZA_SQL,
        "distance_bands": DISTANCE_BANDS_SQL,
        "same_state_values": SAME_STATE_VALUES_SQL,
        "repeat_trip_flag": REPEAT_TRIP_FLAG_SQL,
        "repeat_trip_flag_compat": REPEAT_TRIP_FLAG_COMPAT_SQL,
        "pass_flags": PASS_FLAGS_SQL,
        "last_seen": LAST_SEEN_SQL,
        "last_seen_compat": LAST_SEEN_COMPAT_SQL,
        "build_features": BUILD_FEATURES_SQL,
        "features_with_last_seen": FEATURES_WITH_LAST_SEEN_SQL,
        "validate_score_requests": VALIDATE_SCORE_REQUESTS_SQL,
        "linear_score": LINEAR_SCORE_SQL,
        "visit_probability": VISIT_PROBABILITY_SQL,
        "classify_visits": CLASSIFY_VISITS_SQL,
        "actual_visitors": ACTUAL_VISITORS_SQL,
        "actuals_for_requests": ACTUALS_FOR_REQUESTS_SQL,
        "predicted_visitors": PREDICTED_VISITORS_SQL,
        "confusion_matrix": CONFUSION_MATRIX_SQL,
        "classification_metrics": CLASSIFICATION_METRICS_SQL,
        "performance_report": PERFORMANCE_REPORT_SQL,
        "cutoff_sweep": CUTOFF_SWEEP_SQL,
        "best_f1_cutoff": BEST_F1_CUTOFF_SQL,
        "roc_auc_per_request": ROC_AUC_PER_REQUEST_SQL,
        "top_likely_visitors": TOP_LIKELY_VISITORS_SQL,
        "calibration_by_band": CALIBRATION_BY_BAND_SQL,
        "daily_plaza_traffic": DAILY_PLAZA_TRAFFIC_SQL,
        "hourly_plaza_load": HOURLY_PLAZA_LOAD_SQL,
        "duplicate_transactions": DUPLICATE_TRANSACTIONS_SQL,
        "log_quality_report": LOG_QUALITY_REPORT_SQL,
        "tag_activity_summary": TAG_ACTIVITY_SUMMARY_SQL,
        "previous_day_flows": PREVIOUS_DAY_FLOWS_SQL,
        "exits_log_reconciliation": EXITS_LOG_RECONCILIATION_SQL,
        "distance_audit": DISTANCE_AUDIT_SQL,
        "candidate_mix": CANDIDATE_MIX_SQL,
        "feature_profile_per_request": FEATURE_PROFILE_PER_REQUEST_SQL,
        "approx_heavy_tags": APPROX_HEAVY_TAGS_EXACT_SQL,
        "stream_ingest_lines": INGEST_TRANSACTION_LINES_SQL,
        "stream_daily_plaza_visitors": STREAM_DAILY_PLAZA_VISITORS_SQL,
        "stream_last_seen": STREAM_LAST_SEEN_SQL,
        "stream_actual_visitors": STREAM_ACTUAL_VISITORS_SQL,
        "stream_pass_state": STREAM_PASS_STATE_SQL,
        "stream_request_labels": VISIT_LABEL_SQL,
        "tag_plaza_affinity": TAG_PLAZA_AFFINITY_SQL,
        "request_feature_drift": REQUEST_FEATURE_DRIFT_SQL,
    }
