"""JSON text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_valid_json(c: Column | str) -> Column:
    """True when the whole text is one JSON value without repeated object keys; NULL input is valid.

    The parser stops after the first value. Inside brackets and as a member, text after it
    makes the whole invalid.
    """
    col = F.col(c) if isinstance(c, str) else c
    alone = F.try_parse_json(col).isNotNull()
    listed = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]"))).isNotNull()
    member = F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}"))).isNotNull()
    return col.isNull() | (alone & listed & member)


def to_json_text(c: Column | str, data_type: T.DataType) -> Column:
    """Serialize nested values (struct, map, array, variant) to JSON text.

    NULL members are written as ``null``. Strings and other scalars pass through
    unchanged, so text that already holds JSON is never encoded twice.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, (T.StructType, T.MapType, T.ArrayType, T.VariantType)):
        return F.to_json(col, {"ignoreNullFields": "false"})
    return col
