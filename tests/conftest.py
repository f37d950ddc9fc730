import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="run-")
    session = (SparkSession.builder.master("local[*]")
               .appName("commentlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", ckpt)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def odd_promised(odd, tmp_path_factory) -> str:
    """The odd tables, except that feed rows tied on (comment_id, ingested_at)
    with different values keep only one version: the feed promises such ties
    are identical, and reports may pick any of them."""
    import glob

    import duckdb

    out = tmp_path_factory.mktemp("odd_promised")
    con = duckdb.connect()
    for path in glob.glob(os.path.join(odd, "*.parquet")):
        name = os.path.basename(path)
        if name == "comment_feed.parquet":
            tag = ("md5(concat_ws(chr(1), " + ", ".join(
                f"coalesce(CAST({c} AS VARCHAR), chr(2))" for c in
                ("video_id", "seq", "text", "published_at", "updated_at", "author_id", "sentiment")) + "))")
            con.execute(f"""COPY (SELECT * FROM read_parquet('{path}')
                QUALIFY {tag} = min({tag}) OVER (PARTITION BY comment_id, ingested_at))
                TO '{out / name}' (FORMAT PARQUET)""")
        else:
            os.symlink(path, out / name)
    return str(out)
