"""Data skew tests: heavily duplicated rows, including their IDs, must not all be shuffled to one task."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, when

from starwake.llm import byte_bpe, pii, url_rules
from starwake.llm.calibration import Calibration
from starwake.llm.pii_candidates import KINDS

NUM_ROWS = 3_000


@pytest.fixture
def repeated(spark: SparkSession) -> DataFrame:
    """Return rows with identical text, half with a null ID, in a session with kilobyte-scale AQE skew thresholds."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session.range(0, NUM_ROWS, 1, 4).select(
        when(col("id") % 2 == 1, col("id")).alias("doc_id"),
        # The URL and email address are synthetic.
        lit("https://example.org/a write to ada@example.org").alias("text"),
        sha2(col("id").cast("string"), 512).alias("payload"),
    )


def collect_with_skew_join(df: DataFrame) -> list:
    rows = df.collect()
    assert len(rows) == NUM_ROWS
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    return rows


def test_applies_url_rules_to_all_duplicate_rows(repeated):
    rules = url_rules.create_rule_table(repeated.sparkSession, [("block", "org", "/a")])
    result_df = url_rules.apply_url_rules(
        repeated, rules, id_column="doc_id", url_column="text"
    )
    assert {row.verdict for row in collect_with_skew_join(result_df)} == {"block"}


def test_redacts_pii_in_all_duplicate_rows(repeated):
    rules_only_model = pii.PiiModel((0.0,), Calibration(), dict.fromkeys(KINDS, 1.0))
    results = collect_with_skew_join(pii.find_pii(repeated, rules_only_model))
    assert {row.redacted for row in results} == {
        "https://example.org/a write to [EMAIL]"
    }


def test_encodes_chunked_text_in_all_duplicate_rows(repeated):
    vocabulary = byte_bpe.Vocabulary.read()
    results = collect_with_skew_join(
        byte_bpe.encode(repeated, vocabulary, byte_bpe.ChunkingConfig(24, 16))
    )
    assert all(
        b"".join(vocabulary.tokens[token_id] for token_id in row.token_ids).decode()
        == row.text
        for row in results
    )
