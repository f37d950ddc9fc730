"""What counts as whole JSON, as an instant, and as a missing table."""

import pytest
from pyspark.sql import functions as F

from commentlens.functions.json import parse_whole_json
from commentlens.functions.times import parse_instant
from commentlens.tables import read_if_present


def test_only_whole_json_counts(spark):
    texts = ['{"a": [1]}', '{"a": 1} x', "[1],[2", "1,2", "", None, '"#end#"', '1,"#end#"', "{"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_whole_json("t").isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False, False, False, False, True, False, False]


def test_only_dated_times_are_instants(spark):
    texts = ["2024-01-05T10:00:00Z", "2024-01-05T10:00:00.25+01:00", "10:30", "2024", "2024-01-05", "soon", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant("t").isNotNull()).collect()
    assert [r[0] for r in rows] == [True, True, False, False, False, False, False]


def test_only_a_missing_path_is_a_missing_table(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none")) is None
    spark.range(3).write.parquet(str(tmp_path / "table"))
    assert read_if_present(spark, str(tmp_path / "table")).agg(F.count("*")).head()[0] == 3
    (tmp_path / "broken.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer|read"):
        read_if_present(spark, str(tmp_path / "broken.parquet"))
