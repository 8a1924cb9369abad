"""Operators on small hand-built frames with awkward shapes."""

from __future__ import annotations

import time

from waferline.operators.graph import bipartite_components


def test_components_of_a_long_chain(spark):
    # A chain L000 - T000 - L001 - T001 - ... - L059, listed in reverse so the least lot id starts
    # at the far end, plus an isolated lot and a separate pair.
    n = 60
    lots = [(f"L{i:03d}",) for i in range(n)] + [("Z-alone",), ("Y-pair",)]
    edges = [(f"L{i:03d}", f"T{i:03d}") for i in range(n - 1)]
    edges += [(f"L{i + 1:03d}", f"T{i:03d}") for i in range(n - 1)]
    edges += [("Y-pair", "T-pair")]
    left = spark.createDataFrame(list(reversed(lots)), "lot string")
    pairs = spark.createDataFrame(edges, "lot string, tool string")
    start = time.perf_counter()
    labels, tool_labels = bipartite_components(left, pairs, "lot", "tool")
    got = {r["lot"]: r["component"] for r in labels.collect()}
    tools = {r["tool"]: r["component"] for r in tool_labels.collect()}
    assert all(got[f"L{i:03d}"] == "L000" for i in range(n))
    assert got["Z-alone"] == "Z-alone" and got["Y-pair"] == "Y-pair"
    assert all(tools[f"T{i:03d}"] == "L000" for i in range(n - 1)) and tools["T-pair"] == "Y-pair"
    # Pointer jumping keeps the rounds logarithmic in the chain length.
    assert time.perf_counter() - start < 120


def _collapse(labels):
    out = []
    for x in labels:
        if not out or out[-1] != x:
            out.append(x)
    return ">".join(out)


def test_collapse_paths_stitches_a_hot_key_split_over_chunks(spark):
    from waferline.operators.ordered import collapse_paths

    rows = [("hot", i, i, "ABBCCCAD"[i % 8]) for i in range(600)]
    rows += [("cold", 1, 1, "X"), ("cold", 2, 2, "X"), ("cold", 3, 3, "Y"), ("one", 5, 9, "Q")]
    df = spark.createDataFrame(rows, "k string, t long, id long, label string")
    got = {r["k"]: r["path"] for r in collapse_paths(df, "k", ["t", "id"], "label", ">", partitions=7).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        want[k] = _collapse([r[3] for r in ordered])
    assert got == want


def test_sessionize_matches_a_sequential_scan(spark):
    import datetime as dt

    from waferline.operators.ordered import sessionize

    base = dt.datetime(2026, 3, 1)
    offsets = [0, 30, 50, 200, 210, 400, 401, 402, 1000] * 40
    rows = [("hot", base + dt.timedelta(seconds=o + 2000 * (i // 9)), i, f"c{i % 3}") for i, o in enumerate(offsets)]
    rows += [("cold", base, 1, "a"), ("cold", base + dt.timedelta(seconds=61), 2, "b")]
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long, tag string")
    got = sorted(
        (r["k"], r["session_start"], r["session_end"], r["rows"], tuple(sorted(r["tags"])))
        for r in sessionize(df, "k", "ts", "id", 60, "tag").collect()
    )
    want = []
    for k in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        cur = None
        for r in ordered:
            if cur is not None and r[1] <= cur[2] + dt.timedelta(seconds=60):
                cur = (k, cur[1], r[1], cur[3] + 1, cur[4] | {r[3]})
            else:
                if cur is not None:
                    want.append(cur)
                cur = (k, r[1], r[1], 1, {r[3]})
        want.append(cur)
    want = sorted((k, s, e, n, tuple(sorted(tags))) for k, s, e, n, tags in want)
    assert got == want


def _plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_broadcast_only_when_rows_and_bytes_are_bounded(spark):
    from waferline.operators.core import broadcast_if_small

    facts = spark.range(1000).withColumnRenamed("id", "k")
    wide = spark.range(100).withColumnRenamed("id", "k").selectExpr("k", "repeat('x', 1000) AS text")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = facts.join(broadcast_if_small(wide, max_rows=1000, max_bytes=10_000_000), "k")
        too_wide = facts.join(broadcast_if_small(wide, max_rows=1000, max_bytes=50_000), "k")
        too_long = facts.join(broadcast_if_small(wide, max_rows=50, max_bytes=10_000_000), "k")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(too_wide)
        assert "BroadcastHashJoin" not in _plan(too_long)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_sessions_of_a_hot_key_without_reused_shuffles(spark):
    from pyspark.sql import functions as F

    from waferline.operators.ordered import sessionize

    # Five rows a minute apart, then a pause of ten minutes, a million times on one key.
    at = F.timestamp_seconds(F.col("id") * 60 + F.floor(F.col("id") / 5) * 600)
    df = spark.range(1_000_000).select(F.lit("hot").alias("k"), at.alias("ts"), "id", (F.col("id") % 3).alias("tag"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = sessionize(df, "k", "ts", "id", 60, "tag").agg(F.count("*"), F.sum("rows"), F.min("rows"), F.max("rows")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(found) == (200_000, 1_000_000, 5, 5)
