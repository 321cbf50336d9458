"""Synthetic annotated sentences for training the PII model when no labelled data is available.

Each sentence inserts a random value into a context template. No real personal data is used. In a format string, ``#``
is a digit, ``N`` a digit from 2 to 9, ``H`` a hex digit, ``?`` a letter, and ``L`` the Luhn check digit.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    create_map,
    explode,
    instr,
    length,
    lit,
    pmod,
    replace,
    sequence,
    split,
    struct,
    substr,
    transform,
    translate,
    xxhash64,
)

from starwake.llm.pii_candidates import luhn_remainder

_ALPHABETS = {
    "#": "0123456789",
    "N": "23456789",
    "H": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
}
_NEUTRAL_CONTEXTS = (
    "{}",
    "{} was on the list.",
    "and then {} came up",
    "She wrote down {}.",
    "Notiz: {}, danke",
    "voir {} ici",
)


@dataclass(frozen=True)
class ExampleFamily:
    """Value formats and context templates for one PII ``kind``, or for hard negatives if ``kind`` is None."""

    kind: str | None
    formats: tuple[str, ...]
    contexts: tuple[str, ...]


_PHONE_CONTEXTS = (
    "Call me on {} tonight.",
    "Tel: {}",
    "phone {}, fax",
    "Her mobile is {}.",
    "Telefon {}",
    "appelez le {}",
)
_PAYMENT_CONTEXTS = (
    "Paid by card {} today.",
    "Visa: {}",
    "{} exp 04/29",
    "{} 11/27 123",
    "credit card no. {}",
    "Karte {}",
)
_LOCAL_PHONE_FORMATS = (
    "N##-####",
    "N##N######",
    "0N#########",
    "N## N## ####",
    "N##-N##-####",
)
_PLAIN_CARD_FORMATS = ("################", "#### #### #### ####", "####-####-####-####")

FAMILIES = (
    ExampleFamily(
        "email",
        (
            "?????.????@??????.com",
            "????.##@????#.???????.org",
            "???ü??@??ñ???.de",
            "????? [at] ?????? [dot] net",
            "??????(at)?????.fr",
            "???? at ?????? dot com",
            "?????? @ ?????.edu",
        ),
        (*_NEUTRAL_CONTEXTS, "Write to {} for more.", "E-mail: {}", "Kontakt: {}"),
    ),
    ExampleFamily(
        "ip",
        (
            *("1##.##.1##.#", "N#[.]1##[.]##[.]##", "1##.#.##[.]1##"),
            *(
                "2HHH:HHH:HHHH::HHHH:HHH",
                "2HHH:HHH::H",
                "fe80::HHHH:HHHH:HHHH:HHHH",
                "2HHH" + ":HHHH" * 7,
            ),
        ),
        (*_NEUTRAL_CONTEXTS, "Login from {} failed.", "client address {}", "IP: {}"),
    ),
    ExampleFamily(
        "card",
        (
            "4##############L",
            "5### #### #### ###L",
            "4###-####-####-###L",
            "5###.####.####.###L",
            "37## ###### ####L",
        ),
        (*_NEUTRAL_CONTEXTS, *_PAYMENT_CONTEXTS),
    ),
    # A mistyped card number is as sensitive as a valid one.
    ExampleFamily(
        "card", _PLAIN_CARD_FORMATS, (*_NEUTRAL_CONTEXTS, *_PAYMENT_CONTEXTS)
    ),
    ExampleFamily(
        "phone",
        (
            *("(N##) N##-####", "N##-N##-####", "N##.N##.####", "1-N##-N##-####"),
            *("0N ## ## ## ##", "0N# #### ####", "0N##/#######", "(0N#) ### ####"),
            *(
                "+1 (N##) N##-####",
                "+N# ## #### ####",
                "+N#/##/#######",
                "00N# ### #######",
            ),
        ),
        (*_NEUTRAL_CONTEXTS, *_PHONE_CONTEXTS),
    ),
    ExampleFamily("phone", _LOCAL_PHONE_FORMATS, _PHONE_CONTEXTS),
    ExampleFamily(
        None,
        (
            *(
                "20##-0N-1#",
                "1#.0N.20##",
                "0N/2#/19##",
                "20##-11-2# 1#",
                "19##-20##",
                "19## 19## 20## 20##",
            ),
            *("1#:3#:0#", "#:2#:4#", "HH:HH:HH", "cafe::add::face"),
            *(
                "#.##.####.###",
                "##.#.#####",
                "N##.N##.3##.9##",
                "#.#.#.####",
                "N##-N##-#",
            ),
        ),
        (
            *_NEUTRAL_CONTEXTS,
            "Released on {}.",
            "version {} is out",
            "Call me on {} tonight.",
        ),
    ),
    ExampleFamily(
        None,
        (
            *("N ### ###", "N#.###.###", "N## ### ### ###"),
            *("#" * (1 + places % 3) + "." + "#" * places for places in range(5, 17)),
            *(
                "#######",
                "########",
                "#########",
                "1#########",
                "1############",
                "####################",
            ),
            *(
                "978-#-###-#####-#",
                "# # ## ## ## ##",
                "## ## ## ## ## ## ##",
                "####-####",
                "#####-####",
                "###-####",
            ),
        ),
        (
            *_NEUTRAL_CONTEXTS,
            "The total is {} euros.",
            "population {}",
            "about {} people",
            "${}",
            "timestamp {}",
            "scores: {}",
        ),
    ),
    ExampleFamily(
        None,
        (*_PLAIN_CARD_FORMATS, *_LOCAL_PHONE_FORMATS),
        (
            "Your order {} is out.",
            "Invoice {}",
            "tracking {}",
            "SKU: {}",
            "serial no. {}",
            "ticket #{}",
            "id={}",
        ),
    ),
    ExampleFamily(
        None,
        (
            "???? at ?????.com",
            "????? at ???.????.org",
            "??? at #.##",
            "????@#.#.##",
            "## @ #.##",
            "??? at ????.????",
        ),
        (*_NEUTRAL_CONTEXTS, "You can {} today.", "Contact: {}"),
    ),
)


def generate_example_sentences(
    spark: SparkSession, per_combination: int = 8, seed: int = 0
) -> DataFrame:
    """Generate ``per_combination`` sentences per format and context pair, as ``text`` and ground-truth ``spans``."""
    families = [
        struct(
            lit(family.kind).cast("string").alias("kind"),
            split(lit("\n".join(family.formats)), "\n").alias("formats"),
            split(lit("\n".join(family.contexts)), "\n").alias("contexts"),
        )
        for family in FAMILIES
    ]
    combinations = (
        spark.tvf.inline(array(*families))
        .withColumn("format", explode("formats"))
        .withColumn("context", explode("contexts"))
        .withColumn("draw", explode(sequence(lit(1), lit(per_combination))))
    )

    def fill_placeholder(symbol: Column, position: Column) -> Column:
        alphabets = create_map(
            *(lit(part) for entry in _ALPHABETS.items() for part in entry)
        )
        alphabet = coalesce(alphabets[symbol], symbol)
        hash_value = xxhash64(lit(seed), "kind", "format", "context", "draw", position)
        return substr(
            alphabet, pmod(hash_value, length(alphabet)).cast("int") + 1, lit(1)
        )

    drafts = combinations.withColumn(
        "draft", array_join(transform(split("format", ""), fill_placeholder), "")
    )
    check_digit = (10 - luhn_remainder(translate("draft", "L", "0"))) % 10
    values = drafts.withColumn(
        "value", replace("draft", lit("L"), check_digit.cast("string"))
    )
    start = instr("context", "{}") - 1
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return values.select(
        replace("context", lit("{}"), "value").alias("text"),
        F.filter(array(span), lambda annotation: annotation["kind"].isNotNull()).alias(
            "spans"
        ),
    )
