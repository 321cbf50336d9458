"""Column expressions for parsing names, tags and release notes, and for formatting numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    format_number,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    substring_index,
    when,
)

BOT_SUFFIX = "[bot]"

# Line patterns for release notes. Only LF ends a line; surrounding spaces, tabs and CR are ignored.
_LINE_START = r"(?md)^[ \t\r]*+"
_NON_BLANK_REMAINDER = r"[ \t\r]*+[^\n]"


def is_bot(username_col: str = "username") -> Column:
    """Check whether the username belongs to a bot account."""
    return col(username_col).endswith(BOT_SUFFIX)


def owner(full_name_col: str = "full_name") -> Column:
    """Return the part of ``owner/name`` before the first slash, or the whole string if there is no slash."""
    return substring_index(full_name_col, "/", 1)


def version_kind(tag: Column) -> Column:
    """Classify a tag such as ``core/v1.2.0`` as 'major', 'minor' or 'patch', and any other format as 'other'."""
    return (
        when(tag.rlike(r"\A[^0-9]*[0-9]+\.0+\.0+\z"), "major")
        .when(tag.rlike(r"\A[^0-9]*[0-9]+\.[0-9]+\.0+\z"), "minor")
        .when(tag.rlike(r"\A[^0-9]*[0-9]+\.[0-9]+\.[0-9]+\z"), "patch")
        .otherwise("other")
    )


def note_structure_metrics(note: Column) -> dict[str, Column]:
    """Return structure metrics for a Markdown release note, keyed by column name."""
    return {
        "body_length": length(note),
        "text_lines": regexp_count(note, lit(_LINE_START + r"[^\n]")),
        "headings": regexp_count(
            note, lit(_LINE_START + "#{1,6} " + _NON_BLANK_REMAINDER)
        ),
        "list_items": regexp_count(
            note, lit(_LINE_START + "[-*] " + _NON_BLANK_REMAINDER)
        ),
        "links": regexp_count(note, lit("https?://")),
        "mentions_breaking": note.rlike("(?i)breaking"),
    }


def words(text: Column) -> Column:
    """Split text in any script into lowercase words. ``c++`` and ``c#`` stay distinct from ``c``."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+[+#]*"), 0)


def with_thousands_separators(number: Column | str) -> Column:
    """Format a number with thousands separators, e.g. 12345 as '12,345'."""
    return format_number(number, 0)
