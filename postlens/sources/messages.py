"""Decoding raw collector lines.

Every received line is one of four kinds:

* ``blank``  - empty or only white space;
* ``broken`` - anything else that is not one complete JSON object (lines that are
  cut off, or go on after an object);
* ``notice`` - a JSON object without a non-null top-level ``id_str`` (rate-limit
  and delete notices);
* ``post``   - a JSON object with a non-null top-level ``id_str``.

Decoding uses ``from_json`` under a fixed schema, so it runs inside the JVM and
only the declared fields are materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.schema import POST_COLUMNS, POST_SCHEMA

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

LINE_KINDS = ("blank", "broken", "notice", "post")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(value) -> Column:
    """Empty or only white space, in any script."""
    return _col(value).rlike(r"(?U)^\s*$")


def whole_object(value, schema: T.StructType) -> Column:
    """The line as a struct if it is one complete JSON object and nothing else, null otherwise.

    Spark's parser stops after the first value of a text.  Read as an array with
    a closing element of our own, a line has exactly two elements only if it is
    one object to its end.
    """
    closed = T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.BooleanType())]))
    parsed = F.from_json(F.concat(F.lit("["), _col(value), F.lit(',{"_end":true}]')), closed, _STRICT_JSON)

    def pick(both: Column) -> Column:
        ends = (F.size(both) == 2) & F.coalesce(F.get(both, F.lit(1))["_end"], F.lit(False))
        return F.when(ends, F.get(both, F.lit(0)))

    # Bound to a lambda, so that each line is parsed once however often it is looked at.
    return F.get(F.transform(F.array(parsed), pick), F.lit(0))


def _probe(value) -> Column:
    return whole_object(value, T.StructType([T.StructField("id_str", T.StringType())]))


def _kind(value: Column, probe: Column) -> Column:
    return (
        F.when(is_blank(value), F.lit("blank"))
        .when(probe.isNull(), F.lit("broken"))
        .when(probe.getField("id_str").isNull(), F.lit("notice"))
        .otherwise(F.lit("post"))
    )


def line_kind(value) -> Column:
    """One of 'blank', 'broken', 'notice', 'post' for a raw line."""
    v = _col(value)
    return _kind(v, _probe(v))


def classify_lines(messages: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``kind`` and ``post_id`` (the top-level id_str of post lines); each line is parsed once."""
    probed = messages.withColumn("_probe", _probe(F.col(value)))
    return (
        probed.withColumn("kind", _kind(F.col(value), F.col("_probe")))
        .withColumn("post_id", F.when(F.col("kind") == "post", F.col("_probe.id_str")))
        .drop("_probe")
    )


def decode_lines(messages: DataFrame, keep=("run_id", "msg_id"), value: str = "value") -> DataFrame:
    """One nested post row per non-blank line, carrying the ``keep`` columns.

    Post fields are taken by name under the fixed post schema; absent keys and
    JSON nulls give null, other keys are ignored and strings are kept exactly.
    Lines that are not posts (notices, broken lines) give all-null post fields.
    Redeliveries give repeated rows.
    """
    parsed = whole_object(value, POST_SCHEMA)
    rows = messages.where(~is_blank(F.col(value))).select(*keep, parsed.alias("_post"))
    is_post = F.col("_post.id_str").isNotNull()
    fields = F.struct(*[F.when(is_post, F.col(f"_post.{name}")).alias(name) for name in POST_COLUMNS])
    # The fields leave through a one-row generator: Spark does not push a
    # caller's filter on them below it, so each line is parsed exactly once.
    return rows.select(*keep, F.inline(F.array(fields)))


def post_text(value) -> Column:
    """Top-level ``text`` of a JSON object line, null otherwise."""
    return whole_object(value, T.StructType([T.StructField("text", T.StringType())])).getField("text")
