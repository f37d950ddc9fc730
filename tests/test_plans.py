"""The physical plans keep the properties the jobs rely on at scale."""
from commentlens.plans import feed_reports as FR


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_aggregates_map_side_and_prunes_columns(spark, sf001):
    text = plan(FR.video_report(spark, sf001))
    assert "partial_count" in text and "partial_max" in text
    scan = [ln for ln in text.splitlines() if "ReadSchema" in ln]
    assert scan and all("published_at" not in ln and "updated_at" not in ln for ln in scan)


def test_first_n_limits_before_the_shuffle(spark, sf001):
    text = plan(FR.cap_comments(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_counts_scan_prunes_text(spark, sf001):
    df = FR.sentiment_counts(spark, sf001)
    scan = [ln for ln in plan(df).splitlines() if "FileScan" in ln or "ReadSchema" in ln]
    assert scan and all("text:" not in ln for ln in scan)


def test_csv_splits_round_trip(spark, tmp_path):
    from commentlens.sources.corpus import read_splits, write_splits

    # Made-up rows with quotes, newlines and outer spaces.
    rows = [(1, ' a "q" b\nline2 ', 1, "train"), (2, "  ", 0, "test"), (3, "x,y", -1, "test")]
    df = spark.createDataFrame(rows, "line_no bigint, text string, category int, split string")
    path = str(tmp_path / "splits")
    write_splits(df, path, "csv")
    write_splits(df.where("split = 'test'"), path, "csv")
    back = read_splits(spark, path, "line_no bigint, text string, category int", "csv")
    assert sorted(tuple(r) for r in back.select("line_no", "text", "category", "split").collect()) == rows
