"""Readers, writers, typed loads and synthetic generators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from footfall.functions.time import parse_wall_date, parse_wall_time, strip_space
from footfall.sources import synthetic
from footfall.sources.files import read_csv, read_parquet, write_csv, write_parquet
from footfall.sources.schemas import INTERACTIONS_SCHEMA
from footfall.sources.typed import interactions_typed

# Made-up log rows with text that is awkward for CSV: commas, quotes, line
# breaks, surrounding spaces, empty text and NULLs.
AWKWARD = [
    ("u000001", "2023-01-01 10:00:00", "edit", "p,1", 10, '5.0.0 "beta"', dt.datetime(2023, 1, 1, 10, 0, 0, 123456)),
    ("u000002", "", "share", "p\n2", None, "", dt.datetime(2023, 1, 1, 10, 0, 1)),
    (None, " 2023-01-02 00:00:00 ", None, "  spaced  ", 0, None, dt.datetime(2023, 1, 2, 0, 0, 0, 1)),
    ("u000003", "N/A", "x" * 300, None, 2147483647, "7.9.9-rc.1+build", dt.datetime(2023, 1, 3)),
]


def _awkward(spark):
    return spark.createDataFrame(AWKWARD, INTERACTIONS_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_text_nulls_and_micros(spark, scratch_dir):
    path = f"{scratch_dir}/csv"
    write_csv(_awkward(spark), path)
    write_csv(_awkward(spark), path)
    back = read_csv(spark, path, INTERACTIONS_SCHEMA)
    assert back.schema == INTERACTIONS_SCHEMA
    assert _rows(back) == _rows(_awkward(spark))


def test_csv_columns_matched_by_header_name(spark, scratch_dir):
    path = f"{scratch_dir}/reordered"
    cols = list(reversed(INTERACTIONS_SCHEMA.fieldNames())) + ["extra"]
    write_csv(_awkward(spark).withColumn("extra", F.lit("x")).select(*cols), path)
    back = read_csv(spark, path, INTERACTIONS_SCHEMA)
    assert back.columns == INTERACTIONS_SCHEMA.fieldNames()
    assert _rows(back) == _rows(_awkward(spark))


def test_parquet_second_write_replaces_first(spark, scratch_dir):
    path = f"{scratch_dir}/pq"
    write_parquet(_awkward(spark), path)
    write_parquet(_awkward(spark).limit(1), path)
    assert read_parquet(spark, path).count() == 1


def test_partitioned_write_keeps_values(spark, scratch_dir):
    path = f"{scratch_dir}/part"
    df = _awkward(spark).withColumn("d", F.to_date(parse_wall_time("timestamp")))
    write_parquet(df, path, partition_by=["d"])
    back = read_parquet(spark, path)
    assert _rows(back.select(*df.columns)) == _rows(df)
    assert back.where(F.col("d") == dt.date(2023, 1, 1)).count() == 1


def test_wall_time_parsing_is_strict_and_zone_free(spark):
    texts = [
        ("2023-06-05 08:15:00", dt.datetime(2023, 6, 5, 8, 15)),
        (" 2023-06-05 08:15:00\t", dt.datetime(2023, 6, 5, 8, 15)),
        ("2023-03-12 02:30:00", dt.datetime(2023, 3, 12, 2, 30)),  # a DST gap in some zones
        ("2023-02-30 08:15:00", None),
        ("2023-13-01 00:00:00", None),
        ("0000-01-01 00:00:00", None),
        ("2023-06-05 24:00:00", None),
        ("2023-06-05 23:59:60", None),
        ("2023-1-05 08:15:00", None),
        ("2023-06-05T08:15:00", None),
        ("31/12/2023 10:00", None),
        ("", None),
        ("N/A", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string").select("t", parse_wall_time("t").alias("p"))
    got = {r.t: r.p for r in df.collect()}
    assert got == {t: p for t, p in texts}
    # Cast to text, not date_format: Spark formats TIMESTAMP_NTZ through the
    # session zone, which would move a wall time inside a DST gap.
    fmt = df.where(F.col("p").isNotNull()).select(strip_space("t").alias("t"), F.col("p").cast("string").alias("f"))
    assert all(r.t == r.f for r in fmt.collect())


def test_date_parsing(spark):
    texts = [("2021-07-04", dt.date(2021, 7, 4)), ("2021/07/04", None), ("04-07-2021", None), ("", None),
             ("TBD", None), ("2022-02-29", None), (" 2020-02-29 ", dt.date(2020, 2, 29)), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string").select("t", parse_wall_date("t").alias("d"))
    assert {r.t: r.d for r in df.collect()} == {t: d for t, d in texts}


def test_typed_load_keeps_every_row(spark, odd):
    raw = read_parquet(spark, f"{odd}/user_interactions.parquet")
    typed = interactions_typed(raw)
    assert typed.count() == raw.count()
    assert typed.where(F.col("start_valid") != F.col("start_time").isNotNull()).count() == 0


def test_generators_are_reproducible_across_partitionings(spark):
    a = synthetic.interactions(spark, 2000, seed=7, partitions=1)
    b = synthetic.interactions(spark, 2000, seed=7, partitions=8)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert synthetic.interactions(spark, 2000, seed=8).exceptAll(a).count() > 0
    stats = a.agg(
        F.min("duration_ms").alias("lo"), F.max("duration_ms").alias("hi"),
        F.count_if(parse_wall_time("timestamp").isNull()).alias("bad"),
        F.count_distinct("action_type").alias("actions"),
    ).first()
    assert 100 <= stats.lo and stats.hi <= 300_000 and stats.bad == 0 and stats.actions == 5
    u = synthetic.users(spark, 3000, seed=1, unique_keys=True)
    assert u.select("user_id").distinct().count() == 3000
    assert u.where(parse_wall_date("join_date").isNull()).count() == 0


def _python_parse(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0c")
    if len(t) != 19 or not all(c.isdigit() or c in "-: " for c in t) or [t[4], t[7], t[10], t[13], t[16]] != list("-- ::"):
        return None
    if not (t[:4] + t[5:7] + t[8:10] + t[11:13] + t[14:16] + t[17:]).isdigit() or t[:4] == "0000":
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_wall_time_parsing_matches_a_strict_reference_on_random_text(spark):
    import random

    rng = random.Random(11)
    # Made-up near-miss timestamp texts: valid ones, shifted fields, bad
    # calendar values, stray characters and surrounding space.
    texts = []
    for _ in range(3000):
        y, mo, d = rng.randint(0, 2100), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        text = f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}"
        roll = rng.random()
        if roll < 0.1:
            text = " " + text + "\t"
        elif roll < 0.2:
            pos = rng.randrange(len(text))
            text = text[:pos] + rng.choice("x/ 0:-+.T") + text[pos + 1:]
        elif roll < 0.25:
            text = text[:-1]
        texts.append(text)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", parse_wall_time("t").alias("p")).collect()}
    assert all(got[i] == _python_parse(t) for i, t in enumerate(texts))
    assert sum(v is not None for v in got.values()) > 300


def test_typed_start_columns_become_text(spark):
    from footfall.sources.typed import as_text_times

    # Made-up rows with the start already typed, one inside a DST gap.
    df = spark.createDataFrame(
        [("u1", dt.datetime(2023, 3, 12, 2, 30, 0, 500000)), ("u2", None)], "user_id string, ts timestamp_ntz"
    )
    out = as_text_times(df, "ts")
    assert dict((r.user_id, r.ts) for r in out.collect()) == {"u1": "2023-03-12 02:30:00", "u2": None}
    days = spark.createDataFrame([(dt.date(2023, 1, 2),)], "d date")
    assert as_text_times(days, "d").first().d == "2023-01-02 00:00:00"
    assert as_text_times(out, "ts").collect() == out.collect()
