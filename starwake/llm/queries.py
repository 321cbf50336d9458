"""Queries that run each corpus operator with production settings on a full table of the corpus at ``location``.

Queries that can be expressed in SQL are followed by a DuckDB reference statement, and the tests compare the results.
"""

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, lower, lpad, sha2, size

from starwake.llm import (
    byte_bpe,
    line_templates,
    mixing,
    pii,
    quality,
    secret_scan,
    simhash,
    spans,
    top_k,
    url_rules,
)
from starwake.llm.neighbour_descent import DescentConfig, near_duplicate_vectors
from starwake.llm.pii_candidates import KINDS
from starwake.llm.pii_examples import generate_example_sentences
from starwake.llm.tables import read_table

SIMHASH_CONFIG = simhash.SimHashConfig(shingle_words=4, max_distance=4)
MIX_CONFIG = mixing.MixConfig(
    mixing.cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2
)
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
MIN_QUALITY = 0.7


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, location, "documents"), SIMHASH_CONFIG
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's word allocation for a mix sized at 150% of the corpus, with source weights 5, 2, 1."""
    return mixing.allocate_copies(
        read_table(spark, location, "documents"),
        MIX_CONFIG,
        mixing.lexical_diversity(col("text")),
    )


def template_free_texts(spark: SparkSession, location: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(
        read_table(spark, location, "documents").select("doc_id", "text")
    )


def embedding_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each vector's degree at a cosine similarity threshold of 0.95, and the smallest id in its connected component."""
    return near_duplicate_vectors(
        read_table(spark, location, "embeddings"), DescentConfig(threshold=0.95)
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return the best-matching rule and its verdict for each page's URL. Unmatched URLs are allowed."""
    pages = read_table(spark, location, "pages").select("page_id", "url")
    return url_rules.apply_url_rules(
        pages, url_rules.create_rule_table(spark, URL_RULES)
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Report the email addresses, IP addresses, card numbers and phone numbers in each document."""
    model = pii.fit_pii_model(generate_example_sentences(spark))
    return _build_span_report(
        pii.find_pii(read_table(spark, location, "documents"), model), KINDS
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's quality using a model trained with 25% of the labels held out."""
    scored = quality.score_quality(
        read_table(spark, location, "documents"), trained_quality_model(spark, location)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def trained_quality_model(spark: SparkSession, location: str) -> quality.QualityModel:
    """Train a quality model on the corpus, excluding the held-out labels."""
    labels = read_table(spark, location, "labels").filter(~_is_held_out())
    examples = quality.labelled_texts(
        read_table(spark, location, "documents"), labels, "quality"
    )
    return quality.fit_quality_model(examples)


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """For each vector whose id is divisible by 50, return the top five other vectors by quantized inner product."""
    vectors = top_k.quantize_embeddings(
        read_table(spark, location, "embeddings"), scale=256
    )
    return top_k.top_matches(
        vectors.filter(col("id") % 50 == 0), vectors, top_k.TopKConfig(k=5)
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id, (row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, c.vec_id))::INT AS rank,
       c.vec_id, score
FROM vectors q
JOIN vectors c ON c.vec_id <> q.vec_id, LATERAL (SELECT list_inner_product(q.vector, c.vector)::BIGINT AS score)
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5
"""


def secret_findings(spark: SparkSession, location: str) -> DataFrame:
    """Report the credential assignments, access keys, hex strings and other high-entropy strings in each document."""
    findings = secret_scan.find_secrets(read_table(spark, location, "documents"))
    return _build_span_report(
        findings, [secret_format.kind for secret_format in secret_scan.SECRET_FORMATS]
    )


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    vocabulary = byte_bpe.Vocabulary.read()
    encoded = byte_bpe.encode(
        read_table(spark, location, "documents").select("doc_id", "text"), vocabulary
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2(byte_bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _build_span_report(findings: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a digest of each document's rule-based spans, along with the list of all its spans."""
    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return findings.select(
        "doc_id",
        *(
            spans.count_spans_of_kind(rule_spans, kind).alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(spans.format_spans(rule_spans), 256).alias("base_sha256"),
        spans.format_spans(col("spans")).alias("spans"),
    )
