"""Stage files keep every value through a CSV round trip; database read options are well formed.

The names and addresses below are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from leadmend.operators.queue import queue_union
from leadmend.schemas import TRACKED
from leadmend.sources.files import csv_append, csv_scan, csv_sink, save_progress, status_export
from leadmend.sources.jdbc import jdbc_options, range_filters, read_by_ranges

ODD_ROWS = [
    (1, 9007199254740993, "", 7, " spaced name ", "q\"x,y@z.test", 2147483650, "Success"),
    (2, 0, "line\nbreak@x.test", 7, "Émile Ñandú", None, 0, None),
    (3, -5, "plain@x.test", None, "comma, inside", "", None, "No data found"),
]


def test_csv_round_trip_keeps_values(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, TRACKED)
    csv_sink(df, f"{scratch}/stage")
    back = csv_scan(spark, f"{scratch}/stage", schema=TRACKED)
    assert back.columns == df.columns
    expected = [tuple(None if v == "" else v for v in row) for row in ODD_ROWS]
    assert sorted(tuple(r) for r in back.collect()) == sorted(expected)


def test_csv_header_is_checked_against_schema(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, TRACKED)
    csv_sink(df.select(*reversed(df.columns)), f"{scratch}/moved")
    with pytest.raises(Exception):
        csv_scan(spark, f"{scratch}/moved", schema=TRACKED).collect()


def test_csv_missing_tokens(spark, scratch):
    df = spark.createDataFrame([("NULL",), ("n/a",), ("kept",)], "v string")
    csv_sink(df, f"{scratch}/tokens")
    back = csv_scan(spark, f"{scratch}/tokens", schema=df.schema, missing_tokens=["NULL", "n/a"])
    assert sorted([r["v"] for r in back.collect()], key=lambda v: (v is None, v)) == ["kept", None, None]


def test_append_twice_keeps_every_row(spark, scratch):
    queue = spark.createDataFrame([(1, "a@x.test", 5, "pending")], "lead_id bigint, email string, "
                                  "reference_id bigint, status string")
    csv_append(queue, f"{scratch}/queue")
    csv_append(queue, f"{scratch}/queue")
    assert csv_scan(spark, f"{scratch}/queue", schema=queue.schema).count() == 2
    both = queue_union(queue_union(queue.withColumn("load_id", F.lit(1).cast("bigint")), queue, 2), queue, 3)
    assert sorted(r["load_id"] for r in both.collect()) == [1, 2, 3]


def test_progress_never_overwrites(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, TRACKED)
    saved = save_progress(df, f"{scratch}/progress")
    assert saved.count() == 3
    with pytest.raises(Exception):
        save_progress(df, f"{scratch}/progress")
    assert spark.read.parquet(f"{scratch}/progress").count() == 3


def test_status_export_one_and_all(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, TRACKED)
    path = status_export(df, f"{scratch}/exports", "Success")
    assert [r["lead_id"] for r in spark.read.parquet(path).collect()] == [1]
    status_export(df, f"{scratch}/by_status")
    parts = spark.read.parquet(f"{scratch}/by_status")
    assert sorted((r["status"] for r in parts.collect()), key=str) == sorted(["Success", None, "No data found"],
                                                                           key=str)


def test_key_ranges_cover_every_row_once(spark, scratch):
    assert range_filters("id", []) == ["1 = 1"]
    keys = [None, None, *([5] * 40), *range(100), 10**18, -3]
    spark.createDataFrame([(k,) for k in keys], "id bigint").write.parquet(f"{scratch}/table")
    table = spark.read.parquet(f"{scratch}/table")
    for ranges in (1, 2, 7, 200):
        parts = read_by_ranges(table, "id", ranges)
        assert sorted((r.id is not None, r.id or 0) for r in parts.collect()) == sorted((k is not None, k or 0) for k in keys)
    clustered = spark.range(1000).selectExpr("CASE WHEN id < 900 THEN id ELSE id * 1000000 END AS id")
    cuts = clustered.selectExpr("percentile_approx(id, array(0.25, 0.5, 0.75))").first()[0]
    assert [clustered.where(f).count() for f in range_filters("id", cuts)] == [250, 250, 250, 250]
    assert read_by_ranges(table.limit(0), "id", 5).count() == 0


def test_database_reader_options():
    options = jdbc_options("jdbc:postgresql://db/leads", 'public."public.lead"', {"user": "reader"})
    assert options["dbtable"] == 'public."public.lead"' and options["user"] == "reader"


def test_split_stage_files_ascend_by_lead_id(spark, scratch):
    """One pass writes a folder per split; files in name order ascend by lead_id, hot lead included."""
    import glob
    import os
    from collections import Counter

    from leadmend.plans.extract_clean import write_splits
    from leadmend.schemas import EXTRACT_COLUMNS

    # Made-up extract rows: lead 7 holds most rows, all identical, and some lead ids are NULL.
    rows = [(7, "hot@x.test", 1, "c", None, 5, "clean")] * 400
    rows += [(i, f"p{i}@x.test", i % 3, "c", "o@x.test", 0 if i % 4 == 0 else 5,
              ["clean", "duplicate", "ownerless"][i % 3]) for i in range(1, 300)]
    rows += [(None, "n@x.test", 2, "c", None, 5, "duplicate")] * 3
    schema = ("lead_id bigint, lead_email string, client_id bigint, client_name string, client_email string, "
              "fc_contact_owner_id bigint, split string")
    saved = save_progress(spark.createDataFrame(rows, schema).repartition(6), f"{scratch}/labelled")
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_splits(saved, scratch, ["clean", "duplicate", "ownerless"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    for split in ["clean", "duplicate", "ownerless"]:
        files = sorted(glob.glob(os.path.join(scratch, "splits_csv", f"split={split}", "part-*.csv")))
        assert files
        ids = []
        for f in files:
            ids += [None if r["lead_id"] is None else int(r["lead_id"])
                    for r in csv_scan(spark, f, multiline=False).collect()]
        present = [i for i in ids if i is not None]
        assert present == sorted(present)
        assert all(i is None for i in ids[len(present):])
        want = Counter(r[0] for r in rows if r[6] == split)
        assert Counter(ids) == want
    hot_files = [f for f in glob.glob(os.path.join(scratch, "splits_csv", "split=clean", "part-*.csv"))
                 if "hot@x.test" in open(f).read()]
    assert len(hot_files) > 1
    assert EXTRACT_COLUMNS == csv_scan(spark, os.path.join(scratch, "splits_csv", "split=clean")).columns
