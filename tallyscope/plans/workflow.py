"""Case workflow: analyst notes, status updates, and the dashboard feeds.

Notes and status updates are matched to cases on the full case key plus the
billing code.  Case state is the latest valid update per case, found with a
`max_by` aggregate (partial aggregation, so a case with many updates does not
end up in one task); a note list per case is the only collected group, and
it is bounded by what analysts write about one case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyscope.functions.positions import top_with_position, with_position
from tallyscope.functions.text import EDGE_SPACE_SQL_PATTERN, signed_fixed, trim_space
from tallyscope.plans.reports import ALL_CTES, AuditFrames
from tallyscope.plans.scoring import ROW_KEY
from tallyscope.sources.cycle_files import CYCLE_KEY

CASE_MATCH = ROW_KEY + ["billing_code"]

# Workflow states of a case.
CASE_STATES = ("open", "investigating", "resolved", "false_positive")
OPEN_STATES = ("open", "investigating")
CLOSED_STATES = ("resolved", "false_positive")

NOTE_COLUMNS = ["note_id", "year", "month", "cycle_number", "bill_type", "billing_code",
                "row_no", "analyst_name", "note", "created_at"]

NOTE_LIST_TYPE = ("array<struct<note_id:bigint,analyst_name:string,note:string,"
                  "created_at:timestamp>>")

REJECT_MISSING_FIELD = "missing_field"
REJECT_UNKNOWN_CASE = "unknown_case"


def _blank(c: Column) -> Column:
    return c.isNull() | (trim_space(c) == "")


def validate_notes(notes: DataFrame, case_keys: DataFrame) -> DataFrame:
    """Every submitted note with `accepted` and `reject_reason`; names and texts
    are returned trimmed."""
    known = case_keys.select(*CASE_MATCH).withColumn("_case", F.lit(True))
    joined = notes.join(known, CASE_MATCH, "left")
    missing = (_blank(F.col("analyst_name")) | _blank(F.col("note"))
               | F.col("bill_type").isNull() | F.col("billing_code").isNull()
               | F.col("row_no").isNull())
    reason = (F.when(missing, F.lit(REJECT_MISSING_FIELD))
              .when(F.col("_case").isNull(), F.lit(REJECT_UNKNOWN_CASE)))
    return joined.select(
        "note_id", "year", "month", "cycle_number", "bill_type", "billing_code", "row_no",
        trim_space(F.col("analyst_name")).alias("analyst_name"),
        trim_space(F.col("note")).alias("note"),
        "created_at",
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"))


def append_notes(frames: AuditFrames) -> DataFrame:
    return validate_notes(frames.tables.analyst_notes, frames.cases)


def accepted_notes(frames: AuditFrames) -> DataFrame:
    return append_notes(frames).filter("accepted").select(*NOTE_COLUMNS)


def latest_case_updates(updates: DataFrame) -> DataFrame:
    """Latest valid update per case key: status (normalised), assignee,
    research flag and time.  Repeated identical updates do not matter."""
    status = F.lower(trim_space(F.col("status")))
    valid = updates.withColumn("_status", status).filter(F.col("_status").isin(*CASE_STATES))
    return (valid.groupBy(*CASE_MATCH)
            .agg(F.max_by(F.struct(F.col("_status").alias("status"), "assigned_to",
                                   "is_researched", "updated_at", "update_id"),
                          F.struct("updated_at", "update_id")).alias("_u"))
            .select(*CASE_MATCH, "_u.status", "_u.assigned_to", "_u.is_researched",
                    "_u.updated_at", "_u.update_id"))


def state_of_cases(cases: DataFrame, latest: DataFrame) -> DataFrame:
    """Current workflow state of every case; a case without valid updates is
    open, unassigned and not researched."""
    joined = cases.select(*CASE_MATCH).join(latest, CASE_MATCH, "left")
    return joined.select(
        *ROW_KEY,
        F.coalesce(F.col("status"), F.lit("open")).alias("status"),
        "assigned_to",
        F.coalesce(F.col("is_researched"), F.lit(False)).alias("is_researched"),
        "updated_at")


def case_status(frames: AuditFrames) -> DataFrame:
    return state_of_cases(frames.cases, latest_case_updates(frames.tables.case_updates))


def notes_by_case(notes: DataFrame) -> DataFrame:
    """Accepted notes gathered per case, newest first (ties: larger note_id)."""
    listed = notes.groupBy(*CASE_MATCH).agg(
        F.sort_array(F.collect_list(F.struct("created_at", "note_id", "analyst_name", "note")),
                     asc=False).alias("_n"))
    return listed.select(*CASE_MATCH, F.transform(
        "_n", lambda n: F.struct(n["note_id"].alias("note_id"),
                                 n["analyst_name"].alias("analyst_name"),
                                 n["note"].alias("note"),
                                 n["created_at"].alias("created_at"))).alias("notes"))


def _notes_or_empty() -> Column:
    return F.coalesce(F.col("notes"), F.array().cast(NOTE_LIST_TYPE))


def anomaly_feed(frames: AuditFrames) -> DataFrame:
    """Every case with its cycle, billing amounts, workflow state and notes,
    newest processed first."""
    cases = frames.cases.drop("status", "is_researched")
    state = case_status(frames)
    labels = frames.cycle_labels()
    joined = (cases.join(F.broadcast(labels), CYCLE_KEY)
              .join(state, ROW_KEY, "left")
              .join(notes_by_case(accepted_notes(frames)), CASE_MATCH, "left"))
    feed = joined.select(
        *ROW_KEY, "billing_code", "cycle_label", "processed_at",
        F.col("current_value").alias("active"), F.col("expected_value").alias("rolling_avg"),
        "severity", "anomaly_type", "status", "assigned_to", "is_researched",
        _notes_or_empty().alias("notes"))
    order = [F.col("processed_at").desc(), *[F.col(c) for c in ROW_KEY]]
    return with_position(feed, order)


def billing_rows(frames: AuditFrames) -> DataFrame:
    """Every scored row with its cycle, optional case and that case's notes."""
    cases = frames.cases.select(*CASE_MATCH, F.lit(True).alias("_case"), "severity", "score")
    labels = frames.cycle_labels().drop("processed_at")
    joined = (frames.scored.join(F.broadcast(labels), CYCLE_KEY)
              .join(cases, CASE_MATCH, "left")
              .join(notes_by_case(accepted_notes(frames)), CASE_MATCH, "left"))
    return joined.select(
        *ROW_KEY, "billing_code", "cycle_label", "processed_at", "active", "rolling_avg",
        "diff", "pct", F.coalesce(F.col("_case"), F.lit(False)).alias("has_case"),
        "severity", "score", _notes_or_empty().alias("notes"))


BILLING_GROUP = ["bill_type", "billing_code", *CYCLE_KEY]
BILLING_ORDER = BILLING_GROUP + ["row_no"]
#: Row numbers in one numbered block; a sheet has each row number once, so this bounds a block's rows.
BLOCK_ROWS = 50_000


def billing_feed(frames: AuditFrames) -> DataFrame:
    """The dashboard billing table, newest processed first.

    A row's position is the number of rows in the blocks before its own, plus its
    place in the block: a code's rows of one cycle, cut by row number.  So only
    counts are put in order over the whole table.
    """
    block = ["processed_at", *BILLING_GROUP, "_block"]
    number = F.floor(F.col("row_no") / BLOCK_ROWS).alias("_block")
    sizes = frames.scored.select("processed_at", *BILLING_GROUP, number).groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    # One row per processing time, at most one for each cycle.
    newest_first = Window.orderBy(F.col("processed_at").desc())
    newer = (frames.cycle_sizes().groupBy("processed_at").agg(F.sum("n_rows").alias("_n"))
             .select("processed_at", (F.sum("_n").over(newest_first) - F.col("_n")).alias("_newer")))
    earlier = Window.partitionBy("processed_at").orderBy(*BILLING_GROUP, "_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .join(F.broadcast(newer), "processed_at")
              .select(*block, (F.col("_before") + F.col("_newer")).alias("_before")))
    place = F.row_number().over(Window.partitionBy(*block).orderBy("row_no"))
    return (billing_rows(frames).withColumn("_block", F.floor(F.col("row_no") / BLOCK_ROWS)).join(before, block)
            .withColumn("position", (F.col("_before") + place).cast("bigint")).drop("_block", "_before"))


def billing_page(frames: AuditFrames, page: int = 1, size: int = 50) -> DataFrame:
    """One page of the billing table with the table's size and the page's
    case count.

    The table is ordered by processing time first, so the cycles' row counts
    tell which cycles the page falls in.  Only their rows are sorted, and cases
    are looked up for the rows of the page alone.
    """
    if size not in (25, 50, 100, 200):
        raise ValueError("page size must be 25, 50, 100 or 200")
    if page < 1:
        raise ValueError("pages are numbered from 1")
    first, last = (page - 1) * size + 1, page * size
    # These windows and the broadcast hold one row per processing time, at most one for each cycle.
    newest_first = Window.orderBy(F.col("processed_at").desc())
    spans = (frames.cycle_sizes().groupBy("processed_at").agg(F.sum("n_rows").alias("_n"))
             .withColumns({"_end": F.sum("_n").over(newest_first),
                           "total_rows": F.sum("_n").over(Window.partitionBy())})
             .filter((F.col("_end") >= first) & (F.col("_end") - F.col("_n") < last))
             .withColumn("_skipped", F.min(F.col("_end") - F.col("_n")).over(Window.partitionBy()))
             .select("processed_at", "total_rows", "_skipped"))
    rows = frames.scored.select(*CASE_MATCH, "processed_at").join(F.broadcast(spans), "processed_at")
    numbered = with_position(rows, [F.col("processed_at").desc(), *[F.col(c) for c in BILLING_ORDER]])
    on_page = (numbered.withColumn("position", F.col("position") + F.col("_skipped"))
               .filter(F.col("position").between(first, last)))
    found = (frames.cases.select(*CASE_MATCH)
             .join(F.broadcast(on_page.select(*CASE_MATCH)), CASE_MATCH, "left_semi")
             .withColumn("has_case", F.lit(True)))
    has_case = F.coalesce(F.col("has_case"), F.lit(False))
    return on_page.join(F.broadcast(found), CASE_MATCH, "left").select(
        "position", *ROW_KEY, "billing_code", has_case.alias("has_case"), "total_rows",
        F.ceil(F.col("total_rows") / F.lit(size)).cast("bigint").alias("page_count"),
        F.count_if(has_case).over(Window.partitionBy()).cast("bigint").alias("page_cases"))


def draft_notes(frames: AuditFrames, analyst_name: str = "Draft", k: int = 5) -> DataFrame:
    """A templated first note for the k highest-scoring cases."""
    order = [F.col("raw_score").desc(), *[F.col(c) for c in ROW_KEY]]
    top = top_with_position(frames.cases, order, k)
    note = F.concat(F.lit("Initial investigation of "), F.col("billing_code"), F.lit(" - "),
                    F.col("bill_type"), F.lit(" anomaly. Threshold exceeded by "),
                    signed_fixed(F.col("percent_change") * F.lit(100.0), 1), F.lit("%."))
    return top.select(*ROW_KEY, "billing_code", F.lit(analyst_name).alias("analyst_name"),
                      note.alias("note"))


def detach_purged_notes(notes: DataFrame, purged_cycles: DataFrame) -> DataFrame:
    """Notes with their case link nulled when their cycle is purged."""
    marked = notes.join(F.broadcast(purged_cycles.select(*CYCLE_KEY).distinct()
                                    .withColumn("_purged", F.lit(True))), CYCLE_KEY, "left")
    purged = F.coalesce(F.col("_purged"), F.lit(False))
    link = {"year": "int", "month": "int", "cycle_number": "int", "bill_type": "string",
            "billing_code": "string", "row_no": "bigint"}
    return marked.select(
        "note_id",
        *[F.when(purged, F.lit(None).cast(t)).otherwise(F.col(c)).alias(c)
          for c, t in link.items()],
        "analyst_name", "note", "created_at")


def cycles_of_month(frames: AuditFrames, year: int, month: int) -> DataFrame:
    return frames.cycle_labels().filter((F.col("year") == year) & (F.col("month") == month)) \
        .select(*CYCLE_KEY)


def purge_cycles(frames: AuditFrames, year: int, month: int) -> DataFrame:
    """Accepted notes after purging every cycle of one billing month."""
    return detach_purged_notes(accepted_notes(frames), cycles_of_month(frames, year, month))


def case_aging(frames: AuditFrames, as_of) -> DataFrame:
    """Cases still open or under investigation at `as_of` (an instant), with
    whole days since their cycle was processed and since their last status
    update (null without one).  Cycles processed and updates made later are
    left out."""
    at = F.lit(as_of)
    updates = latest_case_updates(frames.tables.case_updates.filter(F.col("updated_at") <= at))
    state = state_of_cases(frames.cases, updates).filter(F.col("status").isin(*OPEN_STATES))
    cases = frames.cases.select(*ROW_KEY, "billing_code", "severity")
    labels = frames.cycle_labels().select(*CYCLE_KEY, "processed_at").filter(F.col("processed_at") <= at)

    def days(since: Column) -> Column:
        return F.floor((F.unix_seconds(at) - F.unix_seconds(since)) / F.lit(86400)).cast("int")

    return (state.join(cases, ROW_KEY).join(F.broadcast(labels), CYCLE_KEY)
            .select(*ROW_KEY, "billing_code", "severity", "status", "assigned_to",
                    days(F.col("processed_at")).alias("days_open"),
                    days(F.col("updated_at")).alias("days_since_update")))


def analyst_workload(frames: AuditFrames) -> DataFrame:
    """Per assignee (null as its own group): open, closed and researched cases."""
    return case_status(frames).groupBy("assigned_to").agg(
        F.count_if(F.col("status").isin(*OPEN_STATES)).alias("open_cases"),
        F.count_if(F.col("status").isin(*CLOSED_STATES)).alias("closed_cases"),
        F.count_if(F.col("is_researched")).alias("researched"))


def case_resolution_summary(frames: AuditFrames) -> DataFrame:
    """Per bill type: cases by status and the false-positive share of closed ones."""
    counts = case_status(frames).groupBy("bill_type").agg(
        F.count(F.lit(1)).alias("case_count"),
        *[F.count_if(F.col("status") == s).alias(s) for s in CASE_STATES])
    closed = F.col("resolved") + F.col("false_positive")
    return counts.withColumn("false_positive_rate",
                             F.when(closed > 0, F.col("false_positive") / closed))


# ---------------------------------------------------------------------------
# DuckDB statements.

_TRIM = "regexp_replace({}, '" + EDGE_SPACE_SQL_PATTERN + "', '', 'g')"


def _trim(c: str) -> str:
    return _TRIM.replace("{}", c)


WORKFLOW_PART = f""",
notes_checked AS (
  SELECT n.note_id, n.year, n.month, n.cycle_number, n.bill_type, n.billing_code, n.row_no,
         {_trim("n.analyst_name")} AS analyst_name, {_trim("n.note")} AS note, n.created_at,
         CASE WHEN n.analyst_name IS NULL OR {_trim("n.analyst_name")} = ''
                OR n.note IS NULL OR {_trim("n.note")} = ''
                OR n.bill_type IS NULL OR n.billing_code IS NULL OR n.row_no IS NULL
              THEN 'missing_field'
              WHEN NOT EXISTS (SELECT 1 FROM cases c WHERE c.year = n.year AND c.month = n.month
                     AND c.cycle_number = n.cycle_number AND c.bill_type = n.bill_type
                     AND c.row_no = n.row_no AND c.billing_code = n.billing_code)
              THEN 'unknown_case' END AS reject_reason
  FROM analyst_notes n
),
accepted AS (SELECT * FROM notes_checked WHERE reject_reason IS NULL),
latest_update AS (
  SELECT year, month, cycle_number, bill_type, row_no, billing_code,
         arg_max({{'s': lower({_trim("status")}), 'a': assigned_to, 'r': is_researched,
                   't': updated_at}}, (updated_at, update_id)) AS u
  FROM case_updates
  WHERE lower({_trim("status")}) IN ('open', 'investigating', 'resolved', 'false_positive')
  GROUP BY year, month, cycle_number, bill_type, row_no, billing_code
),
state AS (
  SELECT c.year, c.month, c.cycle_number, c.bill_type, c.row_no,
         coalesce(u.u.s, 'open') AS status, u.u.a AS assigned_to,
         coalesce(u.u.r, false) AS is_researched, u.u.t AS updated_at
  FROM cases c LEFT JOIN latest_update u USING (year, month, cycle_number, bill_type, row_no, billing_code)
),
note_lists AS (
  SELECT year, month, cycle_number, bill_type, row_no, billing_code,
         list({{'note_id': note_id, 'analyst_name': analyst_name, 'note': note, 'created_at': created_at}}
              ORDER BY created_at DESC, note_id DESC) AS notes
  FROM accepted GROUP BY year, month, cycle_number, bill_type, row_no, billing_code
)"""

WORKFLOW_CTES = ALL_CTES + WORKFLOW_PART

APPEND_NOTES_SQL = f"""
WITH {WORKFLOW_CTES}
SELECT *, reject_reason IS NULL AS accepted FROM notes_checked
"""

CASE_STATUS_SQL = f"WITH {WORKFLOW_CTES} SELECT * FROM state"

ANOMALY_FEED_SQL = f"""
WITH {WORKFLOW_CTES}
SELECT c.year, c.month, c.cycle_number, c.bill_type, c.row_no, c.billing_code,
       g.cycle_label, g.processed_at, c.active, c.rolling_avg, c.severity, c.anomaly_type,
       s.status, s.assigned_to, s.is_researched, coalesce(l.notes, []) AS notes,
       row_number() OVER (ORDER BY g.processed_at DESC, c.year, c.month, c.cycle_number,
                          c.bill_type, c.row_no) AS position
FROM cases c
JOIN registry g USING (year, month, cycle_number)
JOIN state s USING (year, month, cycle_number, bill_type, row_no)
LEFT JOIN note_lists l USING (year, month, cycle_number, bill_type, row_no, billing_code)
"""

_BILLING_FEED_BODY = """
SELECT r.year, r.month, r.cycle_number, r.bill_type, r.row_no, r.billing_code,
       g.cycle_label, g.processed_at, r.active, r.rolling_avg, r.diff, r.pct,
       c.row_no IS NOT NULL AS has_case, c.severity, c.score, coalesce(l.notes, []) AS notes,
       row_number() OVER (ORDER BY g.processed_at DESC, r.bill_type, r.billing_code, r.year,
                          r.month, r.cycle_number, r.row_no) AS position
FROM scored r
JOIN registry g USING (year, month, cycle_number)
LEFT JOIN cases c USING (year, month, cycle_number, bill_type, row_no, billing_code)
LEFT JOIN note_lists l USING (year, month, cycle_number, bill_type, row_no, billing_code)
"""

BILLING_FEED_SQL = f"WITH {WORKFLOW_CTES} {_BILLING_FEED_BODY}"

BILLING_PAGE_SQL = f"""
WITH {WORKFLOW_CTES}, feed AS ({_BILLING_FEED_BODY})
SELECT position, year, month, cycle_number, bill_type, row_no, billing_code, has_case,
       (SELECT count(*) FROM feed) AS total_rows,
       CAST(ceil((SELECT count(*) FROM feed) / 50.0) AS BIGINT) AS page_count,
       count(*) FILTER (WHERE has_case) OVER () AS page_cases
FROM feed WHERE position BETWEEN 101 AND 150
"""

DRAFT_NOTES_SQL = f"""
WITH {WORKFLOW_CTES}
SELECT year, month, cycle_number, bill_type, row_no, billing_code, 'Draft' AS analyst_name,
       'Initial investigation of ' || billing_code || ' - ' || bill_type
         || ' anomaly. Threshold exceeded by '
         || format('{{:.1f}}', CAST(round(CAST(CAST(100 * percent_change AS VARCHAR) AS DECIMAL(38,10)), 1) AS DOUBLE))
         || '%.' AS note
FROM cases ORDER BY raw_score DESC, year, month, cycle_number, bill_type, row_no LIMIT 5
"""

PURGE_CYCLES_SQL = f"""
WITH {WORKFLOW_CTES}
SELECT note_id,
       CASE WHEN p THEN NULL ELSE year END AS year, CASE WHEN p THEN NULL ELSE month END AS month,
       CASE WHEN p THEN NULL ELSE cycle_number END AS cycle_number,
       CASE WHEN p THEN NULL ELSE bill_type END AS bill_type,
       CASE WHEN p THEN NULL ELSE billing_code END AS billing_code,
       CASE WHEN p THEN NULL ELSE row_no END AS row_no,
       analyst_name, note, created_at
FROM (SELECT a.*, EXISTS (SELECT 1 FROM registry g WHERE g.year = 2024 AND g.month = 1
                            AND g.year = a.year AND g.month = a.month
                            AND g.cycle_number = a.cycle_number) AS p
      FROM accepted a)
"""

ANALYST_WORKLOAD_SQL = f"""
WITH {WORKFLOW_CTES}
SELECT assigned_to,
       count(*) FILTER (WHERE status IN ('open', 'investigating')) AS open_cases,
       count(*) FILTER (WHERE status IN ('resolved', 'false_positive')) AS closed_cases,
       count(*) FILTER (WHERE is_researched) AS researched
FROM state GROUP BY assigned_to
"""

CASE_RESOLUTION_SUMMARY_SQL = f"""
WITH {WORKFLOW_CTES}
SELECT bill_type, count(*) AS case_count,
       count(*) FILTER (WHERE status = 'open') AS open,
       count(*) FILTER (WHERE status = 'investigating') AS investigating,
       count(*) FILTER (WHERE status = 'resolved') AS resolved,
       count(*) FILTER (WHERE status = 'false_positive') AS false_positive,
       CASE WHEN count(*) FILTER (WHERE status IN ('resolved', 'false_positive')) > 0
            THEN count(*) FILTER (WHERE status = 'false_positive')
                 / count(*) FILTER (WHERE status IN ('resolved', 'false_positive')) END
         AS false_positive_rate
FROM state GROUP BY bill_type
"""

_AS_OF = "TIMESTAMPTZ '2025-08-01 00:00:00+00'"

CASE_AGING_SQL = f"""
WITH {WORKFLOW_CTES.replace("FROM case_updates", f"FROM (SELECT * FROM case_updates WHERE updated_at <= {_AS_OF})")}
SELECT s.year, s.month, s.cycle_number, s.bill_type, s.row_no, c.billing_code, c.severity,
       s.status, s.assigned_to,
       CAST(floor((epoch({_AS_OF}) - epoch(g.processed_at)) / 86400) AS INT)
         AS days_open,
       CAST(floor((epoch({_AS_OF}) - epoch(s.updated_at)) / 86400) AS INT)
         AS days_since_update
FROM state s
JOIN cases c USING (year, month, cycle_number, bill_type, row_no)
JOIN registry g USING (year, month, cycle_number)
WHERE s.status IN ('open', 'investigating') AND g.processed_at <= {_AS_OF}
"""
