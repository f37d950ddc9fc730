"""Page and request readers against a plain-Python reading of the same rows."""

import json
import os

import duckdb
import pytest

from commentlens.plans import sources as S


def _key(r):
    return str(r)


def expected_threads(data_dir):
    pages = duckdb.sql(f"select * from '{os.path.join(data_dir, 'comment_pages.parquet')}'").fetchall()
    out = []
    for page_id, video_id, page_no, _fetched, body in pages:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        items = doc.get("items") if isinstance(doc, dict) else None
        for i, item in enumerate(items or []):
            s = item["snippet"]["topLevelComment"]["snippet"]
            author = (s.get("authorChannelId") or {}).get("value") or "Unknown"
            out.append((page_id, video_id, page_no, i, s.get("textOriginal"), s.get("publishedAt"), author))
    return out


def expected_batches(data_dir):
    rows = duckdb.sql(f"select request_id, endpoint, payload from "
                      f"'{os.path.join(data_dir, 'comment_batches.parquet')}'").fetchall()
    out = []
    for rid, endpoint, payload in rows:
        try:
            doc = json.loads(payload) if payload is not None else None
        except ValueError:
            doc = None
        items = doc.get("comments") if isinstance(doc, dict) else None
        if not isinstance(items, list) or not items:
            out.append((rid, endpoint, None, None, None, None, "missing"))
            continue
        if endpoint == "predict":
            ok = all(isinstance(e, str) for e in items)
        else:
            ok = all(isinstance(e, dict) and isinstance(e.get("text"), str) for e in items)
        if not ok:
            out.append((rid, endpoint, None, None, None, None, "bad_item"))
            continue
        for i, e in enumerate(items):
            if endpoint == "predict":
                out.append((rid, endpoint, i, e, None, None, None))
            else:
                ts, au = e.get("timestamp"), e.get("authorId")
                out.append((rid, endpoint, i, e["text"],
                            ts if ts is None or isinstance(ts, str) else json.dumps(ts),
                            au if au is None or isinstance(au, str) else json.dumps(au), None))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flatten_comment_threads(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = [tuple(r) for r in S.flatten_comment_threads(spark, d).collect()]
    assert sorted(got, key=_key) == sorted(expected_threads(d), key=_key)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_read_comment_batches(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = [tuple(r) for r in S.read_comment_batches(spark, d).collect()]
    assert sorted(got, key=_key) == sorted(expected_batches(d), key=_key)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_keeps_latest_readable_fetch(spark, request, folder):
    d = request.getfixturevalue(folder)
    pages = duckdb.sql(f"select page_id, video_id, page_no, fetched_at, body from "
                       f"'{os.path.join(d, 'comment_pages.parquet')}'").fetchall()
    readable = {}
    for page_id, video_id, page_no, fetched, body in pages:
        try:
            json.loads(body)
        except ValueError:
            continue
        key = (video_id, page_no)
        if key not in readable or (fetched, page_id) > readable[key][:2]:
            readable[key] = (fetched, page_id)
    keep = {v[1] for v in readable.values()}
    want = [(v, p, i, t, ts, a) for (pid, v, p, i, t, ts, a) in expected_threads(d) if pid in keep]
    got = [tuple(r) for r in S.ingest_comment_pages(spark, d).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_repeated_json_keys_are_accepted(spark):
    """Made-up payloads; of a repeated key the last value counts."""
    from commentlens.sources.batches import read_comment_batches

    rows = [(1, "predict", '{"comments": ["old"], "comments": ["a", "b"]}'), (2, "predict", '{"comments": ["a"]} x')]
    found = read_comment_batches(spark.createDataFrame(rows, "request_id long, endpoint string, payload string"))
    assert sorted((r.request_id, r.text, r.error) for r in found.collect() if r.request_id == 1) == [(1, "a", None), (1, "b", None)]
    assert [r.error for r in found.collect() if r.request_id == 2] == ["missing"]
