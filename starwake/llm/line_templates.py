"""Remove lines whose template recurs across documents, using a fixed-depth parse tree (He et al., 2017).

1. Tokenize each line into words, and mask tokens that contain a digit.
2. Assign each line to a leaf of the tree by its token count and then by its leading tokens.
3. Within a leaf, each line votes for its token at each position. A line's template keeps its most frequent tokens
   and replaces the rest with ``<*>``.
4. Drop lines whose template occurs in enough documents. The threshold is two documents, except for short lines.

Voting replaces sequential line comparison. Votes are sums, so the result is independent of row order. A regular leaf
is counted in a single task, so its lines are shuffled only once, before being exploded. A skewed leaf is counted per
token across all tasks, with the same result.

A ``wording`` is the hash of a line's masked tokens, and its ``quorum`` is the number of documents needed to recur.

Prose is filtered out before voting. Each line is split into one more segment than the maximum number of wildcards,
so lines with the same template must match in at least one full segment. A wording that shares no segment with
another cannot share a template either, so it skips voting and becomes its own template.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    first,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starwake.llm.frames import (
    document_key,
    lookup_join,
    pack_columns,
    unpack_columns,
    split_words,
)
from starwake.operators import skew
from starwake.sources.scratch import materialize

WILDCARD = "<*>"
_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_WITHOUT_DIGIT = r"(?<!\S)[^\s0-9]++(?!\S)"
# A template also keeps any token with at least this fraction of the votes of its least frequent required token.
_MIN_RELATIVE_SUPPORT = 0.8
# A leaf with more segments or tokens than this is treated as skewed.
MAX_LEAF_ITEMS = 500_000
_SHARED_KEY_CONDITION = "wordings > 1 AND lines >= quorum"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree settings and recurrence thresholds.

    A template keeps at least a ``similarity`` fraction of its tokens, including at least two beyond the leading
    tokens so that short lines don't match on their prefix alone. The remaining tokens may be wildcards.

    A template with at least ``long_line`` tokens is recurring if it appears in two or more documents. Shorter lines
    can match by chance, so they require ``min_documents``. A template of any length that appears in at least
    ``min_documents`` documents is boilerplate.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 5
    long_line: int = 8

    def __post_init__(self):
        if (
            self.leading_tokens < 0
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError(
                f"{self} needs a depth of 0 or more, a similarity in (0, 1] and at least 2 documents."
            )


def find_recurring_templates(
    documents_df: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each recurring ``template`` with its ``documents`` count, for review before dropping lines."""
    texts_df = _split_into_lines(documents_df, id_column, text_column)
    lines_df = _explode_and_parse_lines(texts_df, config)
    lines_df = lookup_join(
        lines_df,
        _mine_templates(materialize(lines_df.drop("tokens")), texts_df, config),
        ["wording"],
    )
    template_tokens = transform(
        "tokens",
        lambda token, pos: when(~array_contains("kept", pos), WILDCARD).otherwise(
            token
        ),
    )
    by_template = lines_df.groupBy(
        array_join(template_tokens, " ").alias("template"), "quorum"
    )
    return (
        by_template.agg(count_distinct("document").alias("documents"))
        .filter("documents >= quorum")
        .drop("quorum")
    )


def drop_recurring_lines(
    documents_df: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_column: str | None = "n_dropped",
) -> DataFrame:
    """Remove lines matching a recurring template from each row's text, and count them in ``count_column``.

    With ``keep_first``, each template is retained in the document with the smallest id, so it is never removed from
    the corpus entirely. Templates below the boilerplate threshold are always retained in that document. Text is split
    on line feeds, and the remaining lines keep their order and exact content.

    Blank lines are always kept, null text stays null, and text with every line removed becomes empty. Texts and lines
    are never truncated. Rows with the same id and text count as one document and get the same result; null ids sort
    last. Other columns pass through, but an existing ``count_column`` is overwritten. Empty input yields empty output.
    """
    texts_df = _split_into_lines(documents_df, id_column, text_column)
    lines_df = materialize(_explode_and_parse_lines(texts_df, config).drop("tokens"))
    # Drop the kept positions: they dominate the lookup's size and would force an unnecessary shuffle of all lines.
    lines_df = lookup_join(
        lines_df, _mine_templates(lines_df, texts_df, config).drop("kept"), ["wording"]
    )
    by_template = (
        lines_df.select("template", "quorum", "document")
        .distinct()
        .groupBy("template", "quorum")
    )
    first_document = F.min(struct(col("document.id").isNull(), "document"))["document"]
    counts_df = by_template.agg(
        count("*").alias("documents"), first_document.alias("first")
    )
    exempt_document = when(
        lit(keep_first) | (col("documents") < config.min_documents), col("first")
    )
    recurring_df = materialize(
        counts_df.filter("documents >= quorum").select(
            "template", exempt_document.alias("keeper")
        )
    )
    lines_to_drop_df = lookup_join(lines_df, recurring_df, ["template"]).filter(
        ~col("document").eqNullSafe(col("keeper"))
    )
    removals_df = materialize(
        lines_to_drop_df.groupBy("document").agg(collect_set("number").alias("dropped"))
    )

    packed_df = pack_columns(
        documents_df, document=document_key(id_column, text_column)
    )
    text = col("row")[text_column]
    dropped_indices = col("dropped")
    count_exprs = (
        {count_column: coalesce(array_size(dropped_indices), lit(0)).cast("long")}
        if count_column
        else {}
    )
    text_exprs = {
        text_column: when(dropped_indices.isNull(), text).otherwise(
            _remove_lines(text, dropped_indices)
        )
    }
    return unpack_columns(
        lookup_join(packed_df, removals_df, ["document"], "left"),
        **text_exprs,
        **count_exprs,
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the split result to a lambda argument so the text is split once rather than once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def _split_into_lines(
    documents_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return documents_df.select(
        document_key(id_column, text_column), split(text_column, "\n")
    ).toDF("document", "lines")


def _explode_and_parse_lines(
    texts_df: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    return _parse_lines(
        texts_df.select("document", posexplode("lines").alias("number", "line")), config
    )


def _mine_templates(
    lines_df: DataFrame, texts_df: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Build a materialized lookup from ``wording`` to its ``template`` and ``kept`` token positions.

    Wordings without a template are omitted. A null ``kept`` means that all positions are kept.
    """
    # Duplicate lines can be a large part of the input, so parse each once and weight its votes by its count.
    first_document = struct(
        *(first(f"document.{field}").alias(field) for field in ("id", "digest"))
    )
    representative_aggs = [
        first_document.alias("document"),
        first("number").alias("number"),
    ]
    wordings = materialize(
        lines_df.groupBy("wording", "leaf", "quorum").agg(
            count("*").alias("copies"), *representative_aggs
        )
    )

    candidates_df = materialize(_filter_by_shared_segments(wordings, texts_df, config))
    tokenized_df = _attach_tokens(
        lookup_join(wordings, candidates_df, ["wording"], "left_semi"), texts_df, config
    )
    duplicates_df = lookup_join(
        wordings.filter("copies >= quorum"), candidates_df, ["wording"], "left_anti"
    )
    literal_templates_df = duplicates_df.select(
        "wording", col("wording").alias("template")
    )
    return materialize(
        _infer_templates_by_vote(tokenized_df, config).unionByName(
            literal_templates_df, allowMissingColumns=True
        )
    )


def _filter_by_shared_segments(
    wordings: DataFrame, texts_df: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return each ``wording`` that shares a segment with others in the same leaf. Only hashes are compared."""
    shared_leaf_df = _attach_tokens(
        _filter_by_shared_key(wordings, "leaf"), texts_df, config
    )
    hashed_df = shared_leaf_df.select(
        "wording", "leaf", "quorum", "copies", _segment_hashes(config).alias("hashes")
    )
    regular_df, skewed_df = (
        df.withColumn("segment", explode("hashes")).drop("hashes")
        for df in _split_skewed_leaves(hashed_df, "hashes")
    )
    window = Window.partitionBy("segment", "leaf")
    counts_df = regular_df.withColumns(
        {"wordings": count("*").over(window), "lines": F.sum("copies").over(window)}
    )
    candidates_df = (
        counts_df.filter(_SHARED_KEY_CONDITION)
        .select("wording", "leaf")
        .distinct()
        .drop("leaf")
    )
    return candidates_df.unionByName(
        _filter_by_shared_key(skewed_df, "segment").select("wording").distinct()
    )


def _split_skewed_leaves(
    wordings: DataFrame, array_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct wordings of regular leaves, partitioned by leaf, and those of skewed leaves.

    Skew is measured by the total number of ``array_column`` elements in a leaf.
    """
    with_length_df = materialize(wordings.withColumn("length", size(array_column)))
    leaf_sizes_df = with_length_df.groupBy("leaf").agg(F.sum("length").alias("items"))
    skewed_leaves_df = materialize(
        leaf_sizes_df.filter(col("items") > MAX_LEAF_ITEMS).select("leaf")
    )
    regular_df, skewed_df = (
        lookup_join(with_length_df, skewed_leaves_df, ["leaf"], how)
        for how in ("left_anti", "left_semi")
    )
    return regular_df.repartition("leaf").distinct(), materialize(skewed_df.distinct())


def _filter_by_shared_key(wordings: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is shared by multiple wordings with a combined line count of at least ``quorum``."""
    counts_df = wordings.groupBy(key, "quorum").agg(
        count("*").alias("wordings"), F.sum("copies").alias("lines")
    )
    shared_keys_df = materialize(counts_df.filter(_SHARED_KEY_CONDITION).select(key))
    return lookup_join(wordings, shared_keys_df, [key], "left_semi")


def _attach_tokens(
    wordings: DataFrame, texts_df: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Parse each wording's tokens from its representative line. Duplicate documents produce duplicate wordings."""
    locations_df = wordings.groupBy("document").agg(
        collect_list(struct("number", "copies")).alias("places")
    )
    selected_lines = transform(
        "places",
        lambda location: struct(location["copies"], col("lines")[location["number"]]),
    )
    lines_df = lookup_join(texts_df, materialize(locations_df), ["document"]).select(
        inline(selected_lines).alias("copies", "line")
    )
    return _parse_lines(lines_df, config)


def _parse_lines(lines_df: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Parse each non-blank line into ``tokens``, a ``wording`` hash, a ``leaf`` and a recurrence ``quorum``."""
    line = col("line")
    # Skip masking when every token contains a digit, or the line would match all such lines of the same length.
    masked_line = when(
        line.rlike("[0-9]") & line.rlike(_WITHOUT_DIGIT),
        regexp_replace(line, _WITH_DIGIT, WILDCARD),
    )
    tokenized_df = (
        lines_df.filter(line.rlike(r"\S"))
        .withColumn("tokens", split_words(masked_line.otherwise(line)))
        .drop("line")
    )
    leaf_key = xxhash64(size("tokens"), F.slice("tokens", 1, config.leading_tokens))
    min_documents = when(size("tokens") >= config.long_line, 2).otherwise(
        config.min_documents
    )
    return tokenized_df.withColumns(
        {"wording": xxhash64("tokens"), "leaf": leaf_key, "quorum": min_documents}
    )


def _segment_hashes(config: TemplateTreeConfig) -> Column:
    """Hash each segment after the leading tokens. Lines in the same leaf have the same segment boundaries."""
    num_tokens = size("tokens")
    num_segments = num_tokens - _min_constant_tokens(num_tokens, config) + 1
    suffix_length = greatest(num_tokens - config.leading_tokens, lit(0))

    def hash_segment(index: Column) -> Column:
        start, end = (
            (suffix_length * boundary.cast("long") / num_segments).cast("int")
            for boundary in (index, index + 1)
        )
        return xxhash64(
            "leaf",
            index,
            F.slice("tokens", config.leading_tokens + start + 1, end - start),
        )

    return transform(sequence(lit(0), num_segments - 1), hash_segment)


def _min_constant_tokens(num_tokens: Column, config: TemplateTreeConfig) -> Column:
    lower_bounds = [
        ceil(num_tokens * config.similarity),
        lit(config.leading_tokens + 2),
    ]
    return least(num_tokens, greatest(*lower_bounds)).cast("int")


def _infer_templates_by_vote(
    wordings: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Infer the ``template`` and ``kept`` token positions of each wording that has enough frequent tokens."""
    regular_df, skewed_df = map(
        _explode_token_fields, _split_skewed_leaves(wordings, "tokens")
    )
    regular_votes_df = regular_df.withColumn(
        "votes", F.sum("copies").over(Window.partitionBy("field", "leaf"))
    )
    field_votes_df = (
        skewed_df.groupBy("field", "quorum")
        .agg(F.sum("copies").alias("votes"))
        .filter("votes >= quorum")
    )
    skewed_votes_df = skew.split_join(
        skewed_df.drop("copies", "quorum"), field_votes_df.drop("quorum"), ["field"]
    )
    return _select_template_fields(
        regular_votes_df.filter("votes >= quorum"), config, "leaf"
    ).unionByName(_select_template_fields(skewed_votes_df, config))


def _explode_token_fields(wordings: DataFrame) -> DataFrame:
    """Explode to one row per token, with its position ``at`` and a ``field`` hash of its leaf, position and value."""
    exploded_df = wordings.select("*", posexplode("tokens").alias("at", "token"))
    return exploded_df.withColumn("field", xxhash64("leaf", "at", "token")).drop(
        "tokens", "token"
    )


def _select_template_fields(
    frequent_fields_df: DataFrame, config: TemplateTreeConfig, *partition_columns: str
) -> DataFrame:
    """Build each wording's template from the fields whose ``votes`` meet the recurrence threshold."""
    ranked_fields = col("ranked")
    min_fields = _min_constant_tokens(col("length"), config)
    cutoff_votes = get(ranked_fields, min_fields - 1)["votes"]
    # A token below the boilerplate threshold must not split a template that meets that threshold.
    min_votes = greatest(
        _MIN_RELATIVE_SUPPORT * cutoff_votes,
        least(cutoff_votes, lit(config.min_documents)),
    )
    constant_fields = F.filter(ranked_fields, lambda field: field["votes"] >= min_votes)
    return (
        frequent_fields_df.groupBy("wording", "length", *partition_columns)
        .agg(
            sort_array(collect_list(struct("votes", "at", "field")), asc=False).alias(
                "ranked"
            )
        )
        .filter(size(ranked_fields) >= min_fields)
        .select("wording", constant_fields.alias("fields"))
        .select(
            "wording",
            xxhash64("fields.field").alias("template"),
            col("fields.at").alias("kept"),
        )
    )
