"""String and time expressions over post fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed timestamps look like 'Mon Mar 04 05:06:30 +0000 2024'.  Spark refuses
# the weekday letter 'EEE' when parsing, so the weekday is skipped (and never
# checked) and the rest is parsed with an explicit offset, which makes the
# result a true UTC instant whatever the session time zone.
_CREATED_AT_TAIL = "MMM dd HH:mm:ss Z yyyy"

# Words are maximal runs of letters, combining marks, digits and underscore.
WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_of_day(created_at) -> Column:
    """'HH:mm': five characters from position 12 (1-based); dates fold together."""
    return F.substring(_col(created_at), 12, 5)


def decimal_hour(hhmm) -> Column:
    """'05:06' -> 5.1; null unless the value is exactly two digits, ':', two digits."""
    c = _col(hhmm)
    return F.when(
        c.rlike(r"^[0-9]{2}:[0-9]{2}$"),
        F.substring(c, 1, 2).cast("int") + F.substring(c, 4, 2).cast("int") / F.lit(60.0),
    )


def parse_created_at(created_at) -> Column:
    """The posting instant of a feed timestamp; null when the value does not fit.

    The literal offset must be '+0000'; the weekday is not checked.
    """
    c = _col(created_at)
    return F.when(
        F.substring(c, 20, 7) == F.lit(" +0000 "),
        F.try_to_timestamp(F.substring(c, 5, 1 << 16), F.lit(_CREATED_AT_TAIL)),
    )


def posting_day(created_at) -> Column:
    """UTC calendar date of a feed timestamp, read from its text (no time-zone conversion)."""
    c = _col(created_at)
    return F.when(
        F.substring(c, 20, 7) == F.lit(" +0000 "),
        F.try_to_date(F.concat(F.substring(c, 5, 6), F.lit(" "), F.substring(c, 27, 4)), "MMM dd yyyy"),
    )


def client_label(source) -> Column:
    """Display label of a client anchor: text after the first '>' up to the next '</a>'.

    Untrimmed; null when a marker is missing or the text between is empty.
    """
    return F.nullif(
        F.regexp_extract(_col(source), r"(?s)^[^>]*>(.*?)</a>", 1), F.lit("")
    )


def hashtag_texts(entities) -> Column:
    """The text of every hashtag element, in order (null texts kept)."""
    return _col(entities).getField("hashtags").getField("text")


def word_list(text) -> Column:
    """Lower-cased words of a text, empty strings removed.

    Built without lambdas, so it is code-generated and a literal phrase folds
    to a constant list at planning time.
    """
    return F.array_remove(F.split(F.lower(_col(text)), WORD_SEPARATOR), "")


def phrase_matches(text_words: Column, phrase_words: Column) -> Column:
    """True when every word of the phrase occurs among the text's words.

    A phrase without any word matches nothing.
    """
    return (F.size(phrase_words) > 0) & (F.size(F.array_except(phrase_words, text_words)) == 0)
