"""PII candidate span generation and format and context feature extraction, using only DataFrame functions.

The patterns use possessive quantifiers and match only from the start of a run of their characters, so they take linear
time and avoid stack overflows even when the text is a single very long word or number.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
)

KINDS = ("email", "ip", "card", "phone")
# Number of characters on each side of a candidate used for context features.
CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from matches of ``pattern``, using the cheaper ``trigger`` regex as a prefilter.

    Valid matches of a strict generator are classified as PII by rule. All other matches are classified by the model.
    """

    kind: str
    trigger: str
    pattern: str
    strict: bool = False


_LOCAL = r"[A-Za-z0-9._%+-]"
_LABEL = r"[A-Za-z0-9-]++"
_ANY_LOCAL = r"[\p{L}\p{N}._%+-]"
_ANY_LABEL = r"[\p{L}\p{N}-]++"
_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"

GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
        strict=True,
    ),
    CandidateGenerator(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", strict=True
    ),
    CandidateGenerator(
        "card", "[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9]){11,}+", strict=True
    ),
    CandidateGenerator("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", strict=True),
    # Internationalized email addresses, and addresses obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        r"@|[\[({](?i:at|dot)[\])}]| (?:dot|DOT) ",
        rf"(?i)(?<!{_ANY_LOCAL}){_ANY_LOCAL}++{_AT}{_ANY_LABEL}(?:{_DOT}{_ANY_LABEL})++",
    ),
    # Defanged IPv4 addresses and IPv6-like strings.
    CandidateGenerator(
        "ip", r"\[\.]", r"(?<![0-9])[0-9]{1,3}+(?:(?:\.|\[\.])[0-9]{1,3}+){3}(?![0-9])"
    ),
    CandidateGenerator(
        "ip",
        ":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?+[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
    ),
    # Card numbers with other separators, or next to other digit groups.
    CandidateGenerator(
        "card",
        "[0-9]{4}",
        r"(?<!\d)\d{4}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)",
    ),
    # Any run of digits and separators at least as long as a local phone number.
    CandidateGenerator(
        "phone", "[0-9]{2}", r"(?<![\w+(])\+?+\(?+[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+"
    ),
)

# Keywords that often precede either PII or non-PII numbers with a similar format.
CUE_PATTERNS = {
    "contact_cue": "e-?mail|mail|write|contact|reach|courriel|correo|kontakt",
    "network_cue": "ip|ipv6|address|host|server|client|login|ssh|adresse",
    "payment_cue": "card|visa|mastercard|amex|credit|debit|paid|pay|karte|kreditkarte|carte|tarjeta",
    "call_cue": "phone|telephone|tel|call|mobile|cell|fax|text|dial|telefon|handy|appelez|llame",
    "catalogue_cue": "order|invoice|tracking|isbn|sku|serial|part|ticket|ref|id|doi|version|build|release|section",
    "quantity_cue": "total|price|population|sum|amount|timestamp|pages|years|scores|coordinates|usd|eur",
}


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Extract candidate spans from rows with a ``document`` key and ``text``. Candidates may overlap.

    Returns ``document``, ``kind`` as an index into ``KINDS``, ``start``, ``end``, ``by_rule`` and the features. Only
    the matches and their short contexts are shuffled. Matches from duplicate document rows are deduplicated.
    """
    text = col("text")
    gaps = col("gaps")
    match_number = col("number")

    def extract_matches(index: int, generator: CandidateGenerator) -> Column:
        matches = regexp_extract_all(text, lit(generator.pattern), 0).alias("matches")
        result = struct(
            lit(index).alias("generator"),
            matches,
            split(text, generator.pattern).alias("gaps"),
        )
        return when(text.rlike(generator.trigger), result)

    def with_context(value: Column, index: Column) -> Column:
        return struct(
            value.alias("value"),
            length(gaps[index]).alias("gap"),
            right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    extracted = texts.select(
        "document",
        inline(array(*(extract_matches(*entry) for entry in enumerate(GENERATORS)))),
    )
    exploded = posexplode(transform("matches", with_context)).alias("number", "match")
    matches = extracted.select("document", "generator", exploded).select(
        "document", "generator", "number", "match.*"
    )
    # Gaps and matches cover the whole text, so the cumulative sum of their lengths is each match's end offset.
    window = (
        Window.partitionBy("document", "generator")
        .orderBy(match_number)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    kinds = lit([KINDS.index(generator.kind) for generator in GENERATORS])
    strict_flags = lit([generator.strict for generator in GENERATORS])
    with_offsets = (
        matches.distinct()
        .withColumn("end", F.sum(col("gap") + length("value")).over(window).cast("int"))
        .withColumns(
            {"start": col("end") - length("value"), "kind": kinds[col("generator")]}
        )
        .withColumn("digit_string", regexp_replace("value", "[^0-9]+", ""))
    )
    features = [
        value.cast("int").alias(name)
        for name, value in _feature_columns().items()
        if name != "kind"
    ]
    by_rule = strict_flags[col("generator")] & _is_valid()
    return with_offsets.select(
        "document", "kind", "start", "end", by_rule.alias("by_rule"), *features
    )


def feature_names() -> list[str]:
    return list(_feature_columns())


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[F.ascii(digit) - ord("0")]
        return when(position % 2 == 1, doubled).otherwise(F.ascii(digit) - ord("0"))

    terms = transform(reverse(regexp_extract_all(digits, lit("[0-9]"), 0)), luhn_term)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10


def _is_valid() -> Column:
    checks = {
        "email": lit(True),
        "ip": _has_valid_octets(),
        "card": _passes_luhn(),
        "phone": _digit_count().between(9, 15),
    }
    return array(*(checks[kind] for kind in KINDS))[col("kind")]


def _digit_count() -> Column:
    return length("digit_string")


def _passes_luhn() -> Column:
    return when(
        _digit_count().between(12, 19), luhn_remainder(col("digit_string")) == 0
    ).otherwise(False)


def _has_valid_octets() -> Column:
    octet = "(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
    return col("value").rlike(rf"^{octet}(?:(?:\.|\[\.]){octet}){{3}}$")


def _feature_columns() -> dict[str, Column]:
    value = col("value")
    before = col("before")
    after = col("after")
    return {
        # Format features.
        "kind": col("kind"),
        "digits": _digit_count(),
        "digit_groups": regexp_count(value, lit("[0-9]+")),
        "first_group": length(regexp_extract(value, "[0-9]+", 0)),
        "last_group": length(regexp_extract(reverse(value), "^[0-9]*", 0)),
        "first_digit": F.ascii("digit_string"),
        "dots": regexp_count(value, lit(r"\.")),
        "dashes": regexp_count(value, lit("-")),
        "colons": regexp_count(value, lit(":")),
        "has_plus": value.startswith("+"),
        "has_brackets": value.rlike(r"[\[({]"),
        "has_at_sign": value.contains("@"),
        "has_spelled_dot": value.rlike(r"(?i)\bdot\b"),
        "has_double_colon": value.contains("::"),
        "has_hex_quad": value.rlike("^[0-9a-fA-F]{4}:"),
        "ends_in_domain": value.rlike(
            r"(?i)[^\p{L}\p{N}](?:com|org|net|edu|gov|info|io|[cdefnu][aehklrsu])$"
        ),
        "passes_luhn": _passes_luhn(),
        "has_octets": _has_valid_octets(),
        "starts_with_date": value.rlike(
            r"^(?:(?:19|20)\d\d[./-][01]?\d[./-]|(?:[0-3]?\d[./-]){2}(?:19|20)\d\d)"
        ),
        "is_years": value.rlike(r"^(?:(?:1[5-9]|20)[0-9]{2}[ /-]?+)++$"),
        "is_decimal": value.rlike(r"^[0-9]++\.[0-9]++$"),
        "is_thousands": value.rlike(r"^[1-9][0-9]{0,2}+(?:[ .][0-9]{3})++$"),
        # Context features.
        "after_symbol": before.rlike(r"(?:[#$€£=]|\w[-./]|\bv) ?$"),
        "before_unit": after.rlike(
            r"(?i)^ ?(?:[%€$£°]|(?:km|kg|ms|bytes|euros?|dollars|people|views)\b)"
        ),
        "before_expiry": after.rlike(
            r"(?i)^[ ,(]{1,3}(?:exp|cvv|cvc|[01][0-9]/[0-9]{2})"
        ),
        **{
            name: before.rlike(rf"(?i)\b(?:{keywords})\b")
            for name, keywords in CUE_PATTERNS.items()
        },
    }
