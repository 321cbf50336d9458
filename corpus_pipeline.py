"""Pipeline that turns raw documents into a tokenised training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Each stage processes the full
output of the previous one, and all but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from starwake.llm import byte_bpe, line_templates, mixing, quality, queries, simhash
from starwake.llm.tables import read_table
from starwake.sources import scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the corpus's quality model, including those with null or blank text."""
    return quality.filter_by_quality(
        docs, queries.trained_quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop recurring lines from all but the first document that contains them, and recompute ``n_chars``.

    Keeping the first occurrence prevents heavily duplicated text from being removed entirely. A row is dropped
    only if removing lines leaves its text blank, meaning that all of its content was duplicated.
    """
    cleaned_df = line_templates.drop_recurring_lines(
        docs, keep_first=True, count_column="_lines_dropped"
    )
    filtered_df = cleaned_df.filter(
        (col("_lines_dropped") == 0) | col("text").rlike(r"\S")
    ).drop("_lines_dropped")
    return filtered_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, queries.SIMHASH_CONFIG)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the configured source mix, emitting each row 0 to 2 times. Null is treated as its own source."""
    return mixing.mix_documents(
        docs, queries.MIX_CONFIG, mixing.lexical_diversity(col("text"))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and flag whether the encoding round-trips. Null text is treated as empty.

    Other columns pass through unless their names collide with an output column or ``decoded``.
    """
    encoded_df = byte_bpe.encode_and_decode(docs, byte_bpe.Vocabulary.read())
    round_trip = col("decoded") == coalesce("text", lit("")).cast("binary")
    result_df = encoded_df.withColumns(
        {"n_tokens": size("token_ids").cast("long"), "round_trip": round_trip}
    )
    return result_df.drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_template_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to the shared scratch directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = scratch.create_scratch_folder(spark, name)
        # Clean up each stage's intermediate tables as soon as its result is written.
        with scratch.scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.mode("append").parquet(stage_dir)
        docs = spark.read.schema(result_df.schema).parquet(stage_dir)
    return docs
