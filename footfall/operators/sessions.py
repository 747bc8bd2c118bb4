"""Duration-aware sessionization and the reports built on it.

Two rules split a user's actions into sessions, both over the same total
order per user (start second, duration, action, page, app version, ingest
time, raw start text; ascending, NULL first, binary text order):

``previous``
    The default rule.  An action opens a session when the previous
    action's end is missing, or when its start minus that end is exactly 0
    or above the gap (1200 s by default).  Overlaps continue a session.
``merged``
    True idle time.  An action opens a session when its start is missing,
    no earlier action has a start, or it starts more than the gap after the
    latest end of all earlier actions (a NULL or negative duration counts
    as 0).

Skew.  A per-user window puts all of a user's rows into one task, and a
shared account can hold a large share of the log.  Every user's actions are
therefore cut on a fixed time grid of ``grid_seconds`` (a day by default; an
hour suits logs in which one account acts millions of times a day).
Windows run per cell, in parallel; a small table with one row per user and
cell carries what crosses a cell's edge (the last action's end, the running
maximum of ends, the number of sessions opened so far).  The result is exactly
that of a single window per user, whatever the width.

Reports sum sessions up within each cell and join that table to these pieces
alone.  Only results with a row per action number the rows themselves: there,
identical rows are collapsed to one with a count and expanded afterwards.  The
small table comes from starts and durations alone, so whole rows are dealt out
to their cells once and never written in between.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.audit import with_audit_columns
from footfall.functions.time import action_end_second, parse_wall_time
from footfall.operators.common import MIN_LONG, SPANS_SQL, USER_ORDER_SQL, wall_time_from_epoch, with_spans
from footfall.plans.storage import stored

GAP_SECONDS = 1200
#: Width of the time grid on which every user's actions are cut for numbering.
GRID_SECONDS = 86_400
_PIECE = 1_000_000
RULES = ("previous", "merged")

# Internal key columns: NULL flag and filled text of the user, chunk ids.
_KEYS = ["__un", "__uk", "__c1", "__c2"]
_USER_KEYS = ["__un", "__uk"]


def _order_names(df: DataFrame, ts_col: str, dur_col: str) -> list[str]:
    names = ["start_second"]
    for c in (dur_col, "action_type", "page_id", "app_version", "ingest_time", ts_col):
        if c in df.columns and c not in names:
            names.append(c)
    return names


def _order(df: DataFrame, ts_col: str, dur_col: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in _order_names(df, ts_col, dur_col)]


def _user_keys(df: DataFrame, user_col: str) -> DataFrame:
    u = F.col(user_col)
    return df.withColumns({"__un": u.isNull(), "__uk": F.coalesce(u.cast("string"), F.lit(""))})


def _with_chunks(spans: DataFrame, grid_seconds: int, dur_col: str) -> DataFrame:
    """Add chunk ids ``__c1``, ``__c2``: the grid cell of the start.

    Rows without a start are cut by duration, which is their next ordering key.
    """
    s = F.col("start_second")
    c1 = F.when(s.isNull(), F.lit(MIN_LONG)).otherwise(F.floor(s / grid_seconds))
    c2 = F.when(s.isNull(), F.coalesce(F.col(dur_col).cast("long"), F.lit(MIN_LONG))).otherwise(F.lit(0))
    return spans.withColumns({"__c1": c1.cast("long"), "__c2": c2.cast("long")})


def _chunk_order() -> Window:
    return Window.partitionBy(*_USER_KEYS).orderBy("__c1", "__c2")


def _cells(log: DataFrame, rule: str, gap: int, grid_seconds: int, user_col: str, ts_col: str, dur_col: str) -> DataFrame:
    """What each grid cell of a user takes over from earlier ones, from starts and durations alone."""
    narrow = log.select(user_col, F.col(ts_col).alias("timestamp"), F.col(dur_col).alias("duration_ms"), F.lit(None).cast("string").alias("action_type"))
    pieces = session_pieces(narrow, rule, gap, grid_seconds, user_col)
    return _cells_previous(pieces, gap) if rule == "previous" else _cells_merged(stored(pieces, "session-pieces"), gap)


def _with_last_page(cells: DataFrame, rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``__ppp``, the page of the last action in the cell before."""
    last = rows.groupBy(*_KEYS).agg(F.max_by("page_id", F.struct(*order)).alias("__last"))
    return cells.join(last.select(*_KEYS, F.lag("__last").over(_chunk_order()).alias("__ppp")), _KEYS)


def _number_previous(x: DataFrame, order: list[Column], gap: int, page: Column) -> DataFrame:
    """Number collapsed rows (multiplicity ``__m``) that hold what ``_cells`` knows of their cell.

    Returns, per distinct row, what its first copy gets (``__n0``, ``__new0``,
    ``__pe0``, ``__pp0``) and ``__cn``, whether each further copy opens a
    session: a copy follows an identical row, so its gap is its own start
    minus its own end.
    """
    w = Window.partitionBy(*_KEYS).orderBy(*order)
    s, e, first = F.col("start_second"), F.col("end_second"), F.col("__rn") == 1
    y = x.withColumns({"__rn": F.row_number().over(w), "__pe": F.lag("end_second").over(w), "__pp": F.lag(page).over(w)})
    y = y.withColumns({"__lf": F.when(first, 0).otherwise(_opens(s, F.col("__pe"), gap).cast("int")), "__cn": _opens(s, e, gap).cast("long")})
    y = y.withColumn("__wt", F.col("__lf") + (F.col("__m") - 1) * F.col("__cn"))
    y = y.withColumn("__lc", F.sum("__wt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return y.withColumns(
        {
            "__n0": F.col("__off") + F.col("__lc") - F.col("__wt") + F.col("__lf"),
            "__new0": F.when(first, F.col("__ff") == 1).otherwise(F.col("__lf") == 1),
            "__pe0": F.when(first, F.col("__ppe")).otherwise(F.col("__pe")),
            "__pp0": F.when(first, F.col("__ppp")).otherwise(F.col("__pp")),
        }
    )


def _previous_copies(z: DataFrame, page: Column) -> DataFrame:
    """Per copy ``__j`` of a collapsed row, the columns of the default rule."""
    j, s = F.col("__j"), F.col("start_second")
    prev_end = F.when(j == 0, F.col("__pe0")).otherwise(F.col("end_second"))
    return z.withColumns(
        {
            "previous_end_second": prev_end,
            "gap_seconds": F.when(prev_end.isNull(), F.lit(0).cast("long")).otherwise(s - prev_end),
            "previous_page": F.when(j == 0, F.col("__pp0")).otherwise(page),
            "is_new_session": F.when(j == 0, F.col("__new0")).otherwise(F.col("__cn") == 1),
            "session_number": (F.col("__n0") + j * F.col("__cn")).cast("long"),
        }
    )


def _reach(dur_col: str) -> Column:
    s = F.col("start_second")
    held = F.greatest(F.coalesce(F.col(dur_col).cast("long"), F.lit(0)), F.lit(0))
    return F.when(s.isNotNull(), s + F.floor(held / 1000).cast("long"))


def _number_merged(x: DataFrame, order: list[Column], gap: int, dur_col: str) -> DataFrame:
    """Number collapsed rows under true idle time; they hold what ``_cells`` knows of their cell.

    A further copy of a row never opens a session unless its start is
    missing: the first copy's reach is at least its start.
    """
    w = Window.partitionBy(*_KEYS).orderBy(*order)
    s = F.col("start_second")
    y = x.withColumn("__r", _reach(dur_col))
    y = y.withColumn("__latest", F.greatest(F.col("__pm"), F.max("__r").over(w.rowsBetween(Window.unboundedPreceding, -1))))
    new = s.isNull() | F.col("__latest").isNull() | ((s - F.col("__latest")) > gap)
    y = y.withColumns({"__f": new.cast("long"), "__cn": s.isNull().cast("long")})
    y = y.withColumn("__wt", F.col("__f") + (F.col("__m") - 1) * F.col("__cn"))
    y = y.withColumn("__lc", F.sum("__wt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return y.withColumns({"__n0": F.col("__before") + F.col("__lc") - F.col("__wt") + F.col("__f"), "__new0": F.col("__f") == 1})


def _merged_copies(z: DataFrame) -> DataFrame:
    """Per copy ``__j`` of a collapsed row, the columns of the true-idle-time rule."""
    j = F.col("__j")
    return z.withColumns(
        {
            "latest_end_second": F.when(j == 0, F.col("__latest")).otherwise(F.greatest(F.col("__latest"), F.col("__r"))),
            "is_new_session": F.when(j == 0, F.col("__new0")).otherwise(F.col("__cn") == 1),
            "session_number": (F.col("__n0") + j * F.col("__cn")).cast("long"),
        }
    )


def _in_cells(log: DataFrame, grid_seconds: int, user_col: str, ts_col: str, dur_col: str) -> DataFrame:
    """Log rows dealt out to their cells, identical ones as one row with their number of copies ``__m``.

    This is the only shuffle of whole rows: copies meet in their cell, and the
    join and the windows that follow need no other order. Times that follow from
    the row itself are added afterwards, so they don't travel.
    """
    rows = _with_chunks(with_spans(_user_keys(log, user_col), ts_col, dur_col), grid_seconds, dur_col)
    rows = rows.select(*log.columns, "start_second", *_KEYS).repartition(*_KEYS)
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__m"))
    return rows.withColumns({"start_time": parse_wall_time(ts_col), "end_second": action_end_second("start_second", dur_col)})


def _expand(z: DataFrame) -> DataFrame:
    """One row per copy, numbered ``__j`` from 0, generated piece by piece."""
    pieces = F.sequence(F.lit(0).cast("long"), F.floor((F.col("__m") - 1) / _PIECE).cast("long"))
    copies = F.sequence(F.col("__p") * _PIECE, F.least(F.col("__m"), (F.col("__p") + 1) * _PIECE) - 1)
    return z.withColumn("__p", F.explode(pieces)).withColumn("__j", F.explode(copies)).drop("__p")


def sessionized(
    log: DataFrame,
    rule: str = "previous",
    gap_seconds: int = GAP_SECONDS,
    grid_seconds: int = GRID_SECONDS,
    user_col: str = "user_id",
    ts_col: str = "timestamp",
    dur_col: str = "duration_ms",
    with_previous_page: bool = True,
) -> DataFrame:
    """Every log row with its spans, session flag and 1-based session number.

    Adds ``start_time``, ``start_second``, ``end_second``,
    ``is_new_session`` and ``session_number``; under ``previous`` also
    ``previous_end_second``, ``gap_seconds`` and ``previous_page`` (the
    preceding row's page in the same user order, unless
    ``with_previous_page`` is off), under ``merged``
    ``latest_end_second``; and the user keys ``__un``/``__uk`` (NULL flag
    and filled text of the user) that later steps group and join on.

    ``grid_seconds`` changes the plan's task sizes, never the result.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, got {rule!r}")
    rows = _in_cells(log, grid_seconds, user_col, ts_col, dur_col)
    cells = _cells(log, rule, gap_seconds, grid_seconds, user_col, ts_col, dur_col)
    names = _order_names(rows, ts_col, dur_col)
    order = _order(rows, ts_col, dur_col)
    page = F.col("page_id") if "page_id" in log.columns and with_previous_page else F.lit(None).cast("string")
    if rule == "previous":
        extra = ["previous_end_second", "gap_seconds", *(["previous_page"] if with_previous_page else [])]
        paged = "page_id" in log.columns and with_previous_page
        cells = _with_last_page(cells, rows, names) if paged else cells.withColumn("__ppp", page)
        copies = _previous_copies(_expand(_number_previous(rows.join(cells.hint("shuffle_hash"), _KEYS), order, gap_seconds, page)), page)
    else:
        extra = ["latest_end_second"]
        copies = _merged_copies(_expand(_number_merged(rows.join(cells.hint("shuffle_hash"), _KEYS), order, gap_seconds, dur_col)))
    spans = ["start_time", "start_second", "end_second"]
    return copies.select(*log.columns, *spans, *extra, "is_new_session", "session_number", *_USER_KEYS)


def action_end_time(log: DataFrame, ts_col: str = "timestamp", dur_col: str = "duration_ms") -> DataFrame:
    """Log rows with ``start_second`` and ``end_second`` (whole epoch seconds of the wall clock)."""
    return with_spans(log, ts_col, dur_col).drop("start_time")


def action_gaps(log: DataFrame, grid_seconds: int = GRID_SECONDS, user_col: str = "user_id") -> DataFrame:
    """Log rows with spans, the previous action's end and the idle gap (0 when there is none)."""
    x = sessionized(log, "previous", grid_seconds=grid_seconds, user_col=user_col, with_previous_page=False)
    return x.select(*log.columns, "start_second", "end_second", "previous_end_second", "gap_seconds")


def sessionize(
    log: DataFrame,
    rule: str = "previous",
    gap_seconds: int = GAP_SECONDS,
    grid_seconds: int = GRID_SECONDS,
    user_col: str = "user_id",
) -> DataFrame:
    """Log rows tagged with ``is_new_session`` and ``session_number`` under the given rule."""
    x = sessionized(log, rule, gap_seconds, grid_seconds, user_col, with_previous_page=False)
    return x.select(*log.columns, "is_new_session", "session_number")


def with_cells(log: DataFrame, grid_seconds: int = GRID_SECONDS, user_col: str = "user_id") -> DataFrame:
    """Log rows with their spans and the user and grid cell that they belong to."""
    return _with_chunks(with_spans(_user_keys(log, user_col)), grid_seconds, "duration_ms")


def session_pieces(
    log: DataFrame, rule: str = "previous", gap: int = GAP_SECONDS, grid_seconds: int = GRID_SECONDS, user_col: str = "user_id"
) -> DataFrame:
    """The part of each session that lies in one grid cell, numbered ``__lc`` from 0 within the cell.

    ``__lo``, ``__hi`` and ``__n`` are its first start, latest end and actions,
    ``__le`` the end of its last action (under ``merged`` the latest end so far
    counts, ``__r``). Rows that agree in start and duration open the same
    sessions in any order, and of an action only its presence counts (missing
    ones come first, as in the full order), so no other column is read. A cell's
    first row opens nothing here; that depends on the cells before it.
    """
    rows = with_cells(log.select(user_col, "timestamp", "duration_ms", "action_type"), grid_seconds, user_col).withColumn("__a", F.col("action_type").isNotNull().cast("int"))
    rows = rows.select(*_KEYS, user_col, "start_second", "duration_ms", "__a").repartition(*_KEYS)
    rows = rows.withColumns({"end_second": action_end_second("start_second", "duration_ms"), "__r": _reach("duration_ms")})
    w = Window.partitionBy(*_KEYS).orderBy(*(F.col(c).asc_nulls_first() for c in ("start_second", "duration_ms", "__a")))
    s = F.col("start_second")
    earlier = F.lag("end_second").over(w) if rule == "previous" else F.max("__r").over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumns({"__rn": F.row_number().over(w), "__pe": earlier})
    new = F.col("__pe").isNull() | ((s - F.col("__pe")) > gap)
    new = new | ((s - F.col("__pe")) == 0) if rule == "previous" else new | s.isNull()
    opens = F.when(F.col("__rn") > 1, F.coalesce(new, F.lit(False)).cast("long")).otherwise(0)
    rows = rows.withColumn("__lc", F.sum(opens).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return rows.groupBy(*_KEYS, user_col, "__lc").agg(
        F.min("start_second").alias("__lo"),
        F.max("end_second").alias("__hi"),
        F.sum("__a").alias("__n"),
        F.max_by("end_second", "__rn").alias("__le"),
        F.max("__r").alias("__r"),
    )


def _cells_previous(pieces: DataFrame, gap: int) -> DataFrame:
    """Per cell: the end before it (``__ppe``), whether its first action opens a session (``__ff``), and that session's number (``__off``)."""
    w = _chunk_order()
    cells = pieces.groupBy(*_KEYS).agg(
        F.max(F.when(F.col("__lc") == 0, F.col("__lo"))).alias("__fs"), F.max_by("__le", "__lc").alias("__le"), F.max("__lc").alias("__cf")
    )
    cells = cells.withColumn("__ppe", F.lag("__le").over(w))
    cells = cells.withColumn("__ff", _opens(F.col("__fs"), F.col("__ppe"), gap).cast("long"))
    before = F.sum(F.col("__ff") + F.col("__cf")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return cells.select(*_KEYS, "__ppe", "__ff", (F.coalesce(before, F.lit(0)) + F.col("__ff")).alias("__off"))


def _numbered_previous(pieces: DataFrame, gap: int) -> DataFrame:
    """Pieces with their session's number under the default rule."""
    cells = _cells_previous(pieces, gap).select(*_KEYS, "__off")
    return pieces.join(cells, _KEYS).withColumn("session_number", F.col("__off") + F.col("__lc"))


def _cells_merged(pieces: DataFrame, gap: int) -> DataFrame:
    """Per cell: the latest end (``__pm``) and the sessions (``__before``) of earlier cells, and what a piece's place adds to (``__off``).

    A piece that starts within the gap after the latest end of earlier cells
    continues a session; those are a cell's first pieces.
    """
    earlier = _chunk_order().rowsBetween(Window.unboundedPreceding, -1)
    reach = pieces.groupBy(*_KEYS).agg(F.max("__r").alias("__cm")).select(*_KEYS, F.max("__cm").over(earlier).alias("__pm"))
    lo, pm = F.col("__lo"), F.col("__pm")
    opens = (lo.isNull() | pm.isNull() | ((lo - pm) > gap)).cast("long")
    counts = pieces.join(reach, _KEYS).groupBy(*_KEYS).agg(F.max("__pm").alias("__pm"), F.sum(opens).alias("__cf"), F.count(F.lit(1)).alias("__all"))
    before = F.coalesce(F.sum("__cf").over(earlier), F.lit(0))
    return counts.select(*_KEYS, "__pm", (before + F.col("__cf") - F.col("__all")).alias("__off"), before.alias("__before"))


def _numbered_merged(pieces: DataFrame, gap: int) -> DataFrame:
    """Pieces with their session's number under true idle time."""
    number = F.greatest(F.col("__off") + F.col("__lc") + 1, F.col("__before"))
    return pieces.join(_cells_merged(pieces, gap).drop("__pm"), _KEYS).withColumn("session_number", number)


def _summary_with_keys(log: DataFrame, rule: str, gap_seconds: int, grid_seconds: int, user_col: str) -> DataFrame:
    """One row per session with its user keys.

    Sessions are summed up within grid cells, where their rows are; only these
    pieces are stored, numbered across cells and put together.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, got {rule!r}")
    return _joined_pieces(stored(session_pieces(log, rule, gap_seconds, grid_seconds, user_col), "session-pieces"), rule, gap_seconds, user_col)


def _joined_pieces(pieces: DataFrame, rule: str, gap_seconds: int, user_col: str) -> DataFrame:
    numbered = (_numbered_previous if rule == "previous" else _numbered_merged)(pieces, gap_seconds)
    agg = numbered.groupBy(*_USER_KEYS, user_col, "session_number").agg(
        F.min("__lo").alias("__lo"), F.max("__hi").alias("__hi"), F.sum("__n").alias("actions_per_session")
    )
    return agg.select(
        "__un",
        "__uk",
        F.col(user_col).alias("user_id"),
        "session_number",
        wall_time_from_epoch("__lo").alias("session_start"),
        wall_time_from_epoch("__hi").alias("session_end"),
        "actions_per_session",
        (F.col("__hi") - F.col("__lo")).alias("session_duration_seconds"),
    )


def session_summary(
    log: DataFrame,
    rule: str = "previous",
    gap_seconds: int = GAP_SECONDS,
    grid_seconds: int = GRID_SECONDS,
    user_col: str = "user_id",
) -> DataFrame:
    """One row per session: start, end, non-NULL actions and length (idle time included)."""
    return _summary_with_keys(log, rule, gap_seconds, grid_seconds, user_col).drop("__un", "__uk")


def session_report(
    log: DataFrame,
    rule: str = "previous",
    run_ts: _dt.datetime | Column | None = None,
    gap_seconds: int = GAP_SECONDS,
    grid_seconds: int = GRID_SECONDS,
    user_col: str = "user_id",
) -> DataFrame:
    """Session report: one row per session with the user's mean session length, sorted by user.

    The mean is a partial aggregate joined back on the user.  The summary and
    the means are stored first: sessions are numbered once, and with
    nothing between the join and its shuffles adaptive execution can split
    the partition of a user with very many sessions.
    """
    return _report(_summary_with_keys(log, rule, gap_seconds, grid_seconds, user_col), run_ts)


def report_from_pieces(pieces: DataFrame, run_ts: _dt.datetime | Column | None = None, rule: str = "previous", gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The session report of a log whose stored ``session_pieces`` are given.

    Pieces are few compared to actions, so they are dealt out by user, in the
    report's order, and everything else happens where they are: this is the only shuffle.
    """
    user = F.col("user_id").asc_nulls_first()
    pieces = pieces.repartitionByRange(user)
    in_order = Window.partitionBy("user_id").orderBy("__c1", "__c2", "__lc")
    start = F.col("__lo")
    if rule == "previous":
        opens = (F.col("__lc") > 0) | _opens(start, F.lag("__le").over(in_order), gap_seconds)
    else:
        latest = F.max("__r").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        opens = start.isNull() | latest.isNull() | ((start - latest) > gap_seconds)
    numbered = pieces.withColumn("__new", opens.cast("long"))
    numbered = numbered.withColumn("session_number", F.sum("__new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = numbered.groupBy("user_id", "session_number").agg((F.max("__hi") - F.min("__lo")).alias("__d"), F.sum("__n").alias("actions_per_session"))
    whole = Window.partitionBy("user_id").orderBy("session_number").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return with_audit_columns(_report_rows(sessions.withColumn("avg_session_duration_seconds", F.avg("__d").over(whole))).drop("session_number"), run_ts)


def _report_rows(sessions: DataFrame) -> DataFrame:
    session_id = F.concat(F.col("user_id"), F.lit("-"), F.col("session_number").cast("string")).alias("session_id")
    return sessions.select("user_id", "session_number", session_id, "actions_per_session", "avg_session_duration_seconds")


def _report(summary: DataFrame, run_ts: _dt.datetime | Column | None) -> DataFrame:
    summary = stored(summary, "session-summary")
    means = summary.groupBy(*_USER_KEYS).agg(F.avg("session_duration_seconds").alias("avg_session_duration_seconds"))
    with_mean = summary.join(stored(means, "session-means"), _USER_KEYS)
    report = (
        _report_rows(with_mean)
        .orderBy(F.col("user_id").asc_nulls_first(), "session_number")
        .drop("session_number")
    )
    return with_audit_columns(report, run_ts)


def user_avg_session_duration(log: DataFrame, grid_seconds: int = GRID_SECONDS, rule: str = "previous") -> DataFrame:
    """Per user: number of sessions and mean session length."""
    return (
        session_summary(log, rule, grid_seconds=grid_seconds)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("sessions"), F.avg("session_duration_seconds").alias("avg_session_duration_seconds"))
    )


def avg_actions_per_session(log: DataFrame, grid_seconds: int = GRID_SECONDS, rule: str = "previous") -> DataFrame:
    """Per user: sessions, actions and actions per session."""
    return (
        session_summary(log, rule, grid_seconds=grid_seconds)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("actions_per_session").alias("actions"))
        .withColumn("avg_actions_per_session", F.col("actions") / F.col("sessions"))
    )


def session_length_histogram(log: DataFrame, grid_seconds: int = GRID_SECONDS, rule: str = "previous") -> DataFrame:
    """Number of sessions (and their distinct users) for each session size in actions."""
    return (
        session_summary(log, rule, grid_seconds=grid_seconds)
        .groupBy("actions_per_session")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users"))
    )


def sessions_per_day(log: DataFrame, grid_seconds: int = GRID_SECONDS, rule: str = "previous") -> DataFrame:
    """Sessions begun per calendar day, their users and mean length."""
    return (
        session_summary(log, rule, grid_seconds=grid_seconds)
        .groupBy(F.to_date("session_start").alias("session_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.avg("session_duration_seconds").alias("avg_session_duration_seconds"),
        )
    )


def sessions_by_device(
    log: DataFrame,
    users: DataFrame,
    grid_seconds: int = GRID_SECONDS,
    rule: str = "previous",
) -> DataFrame:
    """Sessions, users and mean session size and length per device type.

    Sessions are first reduced to one row per user (counts and sums), so
    the join with the user extract sees one row per user, not per session.
    """
    per_user = (
        session_summary(log, rule, grid_seconds=grid_seconds)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("actions_per_session").alias("_a"),
            F.sum("session_duration_seconds").alias("_d"),
            F.count("session_duration_seconds").alias("_dn"),
        )
    )
    devices = users.select("user_id", "device_type").distinct()
    return (
        per_user.join(devices, "user_id")
        .groupBy("device_type")
        .agg(
            F.sum("_n").alias("sessions"),
            F.count(F.lit(1)).alias("users"),
            (F.sum("_a") / F.sum("_n")).alias("avg_actions_per_session"),
            (F.sum("_d") / F.sum("_dn")).alias("avg_session_duration_seconds"),
        )
    )


def session_duration_quantiles(
    log: DataFrame,
    grid_seconds: int = GRID_SECONDS,
    accuracy: int = 10_000,
    rule: str = "previous",
) -> DataFrame:
    """Per month of session start: exact session count and approximate p50, p90, p99 length.

    ``percentile_approx`` is a mergeable sketch; its rank error is at most
    ``1 / accuracy`` and it always returns a length that occurs.
    """
    q = F.percentile_approx("session_duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        session_summary(log, rule, grid_seconds=grid_seconds)
        .where(F.col("session_start").isNotNull() & F.col("session_duration_seconds").isNotNull())
        .groupBy(F.trunc(F.to_date("session_start"), "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
        .select(
            "month_start",
            "sessions",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def _opens(start: Column, previous_end: Column, gap: int) -> Column:
    """Whether an action opens a session under the default rule."""
    idle = start - previous_end
    return F.coalesce(previous_end.isNull() | (idle == 0) | (idle > gap), F.lit(False))


def page_transition_counts(log: DataFrame, grid_seconds: int = GRID_SECONDS, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Counts of consecutive page pairs inside one session (default rule), with distinct users.

    Pairs are counted within grid cells; where a user's cells follow each other,
    the last action of one and the first of the next make one more pair.
    """
    rows = with_cells(log.where("user_id is not null"), grid_seconds)
    w = Window.partitionBy(*_KEYS).orderBy(*_order(rows, "timestamp", "duration_ms"))
    rows = rows.withColumns({"__rn": F.row_number().over(w), "__pe": F.lag("end_second").over(w), "from_page": F.lag("page_id").over(w)})
    start, first = F.col("start_second"), F.col("__rn") == 1
    inner = rows.where(~first & ~_opens(start, F.col("__pe"), gap_seconds)).select("__uk", "from_page", F.col("page_id").alias("to_page"))
    cells = rows.groupBy(*_KEYS).agg(
        F.max(F.when(first, start)).alias("start"),
        F.max(F.when(first, F.col("page_id"))).alias("to_page"),
        F.max_by("end_second", "__rn").alias("end"),
        F.max_by("page_id", "__rn").alias("page"),
    )
    cells = cells.withColumns({"__pe": F.lag("end").over(_chunk_order()), "from_page": F.lag("page").over(_chunk_order())})
    edges = cells.where(~_opens(F.col("start"), F.col("__pe"), gap_seconds)).select("__uk", "from_page", "to_page")
    pairs = inner.union(edges).where("from_page is not null and to_page is not null")
    per_user = pairs.groupBy("from_page", "to_page", "__uk").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("from_page", "to_page").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("users"))


# Reference SQL (DuckDB) for the tests.  Sessions under the default rule:
# CTE "sessionized" has every log row with its gap, flag and session number.
SESSIONIZED_SQL = (
    SPANS_SQL
    + """,
ranked AS (
  SELECT *, row_number() OVER (""" + USER_ORDER_SQL + """) AS rn FROM spans
),
gaps AS (
  SELECT *, lag(end_second) OVER (PARTITION BY user_id ORDER BY rn) AS previous_end_second,
            lag(page_id) OVER (PARTITION BY user_id ORDER BY rn) AS previous_page
  FROM ranked
),
flagged AS (
  SELECT *,
    CASE WHEN previous_end_second IS NULL THEN 0 ELSE start_second - previous_end_second END AS gap_seconds,
    coalesce(previous_end_second IS NULL OR start_second - previous_end_second = 0
             OR start_second - previous_end_second > 1200, false) AS is_new_session
  FROM gaps
),
sessionized AS (
  SELECT *, sum(CASE WHEN is_new_session THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY rn
    ROWS UNBOUNDED PRECEDING) AS session_number
  FROM flagged
)"""
)

# Sessions by true idle time: CTE "sessionized" under the merged rule.
# Rows are numbered once, so tied (identical) rows keep one order in every window.
SESSIONIZED_MERGED_SQL = (
    SPANS_SQL
    + """,
ranked AS (
  SELECT *, row_number() OVER (""" + USER_ORDER_SQL + """) AS rn FROM spans
),
reach AS (
  SELECT *, max(CASE WHEN start_second IS NOT NULL
                     THEN start_second + CAST(trunc(greatest(coalesce(duration_ms, 0), 0) / 1000.0) AS BIGINT) END)
            OVER (PARTITION BY user_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
  FROM ranked
),
flagged AS (
  SELECT *, (start_second IS NULL OR latest_end IS NULL OR start_second - latest_end > 1200) AS is_new_session
  FROM reach
),
sessionized AS (
  SELECT *, sum(CASE WHEN is_new_session THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY rn
    ROWS UNBOUNDED PRECEDING) AS session_number
  FROM flagged
)"""
)

_SUMMARY_TAIL = """,
summary AS (
  SELECT user_id, CAST(session_number AS BIGINT) AS session_number,
    make_timestamp(min(start_second) * 1000000) AS session_start,
    make_timestamp(max(end_second) * 1000000) AS session_end,
    count(action_type) AS actions_per_session,
    max(end_second) - min(start_second) AS session_duration_seconds
  FROM sessionized GROUP BY user_id, session_number
)"""

# CTE "summary": one row per session under the default rule.
SESSION_SUMMARY_CTE_SQL = SESSIONIZED_SQL + _SUMMARY_TAIL
SESSION_SUMMARY_MERGED_CTE_SQL = SESSIONIZED_MERGED_SQL + _SUMMARY_TAIL

_LOG_COLUMNS_SQL = 'user_id, "timestamp", action_type, page_id, duration_ms, app_version, ingest_time'

ACTION_END_TIME_SQL = "WITH " + SPANS_SQL + " SELECT " + _LOG_COLUMNS_SQL + ", start_second, end_second FROM spans"

ACTION_GAPS_SQL = (
    "WITH " + SESSIONIZED_SQL + " SELECT " + _LOG_COLUMNS_SQL
    + ", start_second, end_second, previous_end_second, gap_seconds FROM sessionized"
)

SESSIONIZE_SQL = (
    "WITH " + SESSIONIZED_SQL + " SELECT " + _LOG_COLUMNS_SQL
    + ", is_new_session, CAST(session_number AS BIGINT) AS session_number FROM sessionized"
)

SESSIONIZE_MERGED_SQL = (
    "WITH " + SESSIONIZED_MERGED_SQL + " SELECT " + _LOG_COLUMNS_SQL
    + ", is_new_session, CAST(session_number AS BIGINT) AS session_number FROM sessionized"
)

SESSION_SUMMARY_SQL = "WITH " + SESSION_SUMMARY_CTE_SQL + " SELECT * FROM summary"

# The session report without its audit stamps.
SESSION_REPORT_SQL = (
    "WITH " + SESSION_SUMMARY_CTE_SQL + """
SELECT user_id, user_id || '-' || session_number AS session_id, actions_per_session,
       avg(session_duration_seconds) OVER (PARTITION BY user_id) AS avg_session_duration_seconds
FROM summary"""
)

SESSION_REPORT_MERGED_SQL = (
    "WITH " + SESSION_SUMMARY_MERGED_CTE_SQL + """
SELECT user_id, user_id || '-' || session_number AS session_id, actions_per_session,
       avg(session_duration_seconds) OVER (PARTITION BY user_id) AS avg_session_duration_seconds
FROM summary"""
)

USER_AVG_SESSION_DURATION_SQL = (
    "WITH " + SESSION_SUMMARY_CTE_SQL + """
SELECT user_id, count(*) AS sessions, avg(session_duration_seconds) AS avg_session_duration_seconds
FROM summary GROUP BY user_id"""
)

AVG_ACTIONS_PER_SESSION_SQL = (
    "WITH " + SESSION_SUMMARY_CTE_SQL + """
SELECT user_id, count(*) AS sessions, CAST(sum(actions_per_session) AS BIGINT) AS actions,
       sum(actions_per_session) / count(*) AS avg_actions_per_session
FROM summary GROUP BY user_id"""
)

SESSION_LENGTH_HISTOGRAM_SQL = (
    "WITH " + SESSION_SUMMARY_CTE_SQL + """
SELECT actions_per_session, count(*) AS sessions, count(DISTINCT user_id) AS users
FROM summary GROUP BY actions_per_session"""
)

SESSIONS_PER_DAY_SQL = (
    "WITH " + SESSION_SUMMARY_CTE_SQL + """
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions, count(DISTINCT user_id) AS users,
       avg(session_duration_seconds) AS avg_session_duration_seconds
FROM summary GROUP BY 1"""
)

SESSIONS_BY_DEVICE_SQL = (
    "WITH " + SESSION_SUMMARY_CTE_SQL + """,
devices AS (SELECT DISTINCT user_id, device_type FROM user_metadata)
SELECT d.device_type, count(*) AS sessions, count(DISTINCT s.user_id) AS users,
       avg(s.actions_per_session) AS avg_actions_per_session,
       avg(s.session_duration_seconds) AS avg_session_duration_seconds
FROM summary s JOIN devices d ON s.user_id = d.user_id
GROUP BY d.device_type"""
)

PAGE_TRANSITION_COUNTS_SQL = (
    "WITH " + SESSIONIZED_SQL + """
SELECT previous_page AS from_page, page_id AS to_page, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM sessionized
WHERE user_id IS NOT NULL AND NOT is_new_session AND previous_page IS NOT NULL AND page_id IS NOT NULL
GROUP BY 1, 2"""
)
