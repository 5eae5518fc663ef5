import pytest
from pyspark.sql import functions as F

from tillmark.llm.frames import BROADCAST_SETTING


@pytest.fixture
def documents(spark):
    """Return a factory that builds a documents table from ``(doc_id, text[, lang[, source]])``."""

    def build(rows):
        padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
        schema = "doc_id long, text string, lang string, source string"
        return spark.createDataFrame(padded_rows, schema).coalesce(3)

    return build


@pytest.fixture(scope="session")
def colliding_words(spark):
    """Return two distinct 512-byte words with the same 32-bit hash."""
    hash_exprs = ", ".join(f"sha2(id || '{suffix}', 512)" for suffix in "abcd")
    words_df = spark.range(300_000).selectExpr("id", f"concat({hash_exprs}) AS text")
    buckets_df = words_df.groupBy(F.hash("text")).agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    ids = buckets_df.filter("size(ids) = 2").agg(F.min("ids")).first()[0]
    return [row.text for row in words_df.filter(F.col("id").isin(ids)).collect()]


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so every lookup uses a salted join, as on a large corpus."""
    settings = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
