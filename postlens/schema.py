"""The fixed post schema and input validation.

Captured posts are JSON objects in the feed's public layout.  Only the fields
the analyses read are declared; every field is nullable and other keys are
ignored.  Reading with this schema (instead of inferring one) avoids a full
inference pass and keeps nested paths resolvable on sparse captures, where an
all-null ``place`` would otherwise be inferred as a plain string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

USER_TYPE = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("friends_count", T.LongType()),
        T.StructField("verified", T.BooleanType()),
    ]
)

POST_SCHEMA = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("user", USER_TYPE),
        T.StructField("place", T.StructType([T.StructField("country_code", T.StringType())])),
        T.StructField(
            "coordinates",
            T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))]),
        ),
        T.StructField(
            "entities",
            T.StructType(
                [
                    T.StructField(
                        "hashtags",
                        T.ArrayType(T.StructType([T.StructField("text", T.StringType())])),
                    )
                ]
            ),
        ),
    ]
)

POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

# Raw collector messages: one row per received line.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Every nested path some analysis of the report reads.
REPORT_FIELDS = (
    "created_at",
    "lang",
    "source",
    "user.id_str",
    "user.screen_name",
    "user.location",
    "user.friends_count",
    "user.verified",
    "place.country_code",
    "coordinates.coordinates",
    "entities.hashtags",
)


def _resolve(dtype: T.DataType, path: list[str]) -> T.DataType | None:
    for name in path:
        if isinstance(dtype, T.StructType) and name in dtype.fieldNames():
            dtype = dtype[name].dataType
        elif (
            isinstance(dtype, T.ArrayType)
            and isinstance(dtype.elementType, T.StructType)
            and name in dtype.elementType.fieldNames()
        ):
            dtype = T.ArrayType(dtype.elementType[name].dataType)
        else:
            return None
    return dtype


def missing_fields(df: DataFrame, paths=REPORT_FIELDS) -> list[str]:
    """Dotted paths that do not resolve to a field of ``df``'s schema."""
    return [p for p in paths if _resolve(df.schema, p.split(".")) is None]


def require_fields(df: DataFrame, paths=REPORT_FIELDS) -> DataFrame:
    """Fail early when a nested field is absent.

    Spark resolves a bare ``user`` to the session user name when no such column
    exists, so a mistyped or inferred schema would otherwise give wrong rows
    instead of an error.
    """
    missing = missing_fields(df, paths)
    if missing:
        raise ValueError(f"input lacks required fields: {', '.join(missing)}")
    return df
