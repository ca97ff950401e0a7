"""Which update types may be stored in which target types.

The verdicts drive both the up-front check of an update (``update_schema_check``)
and the casts inside every keyed update, so the two can never disagree.

* ``same``   - identical types.
* ``widen``  - a whole number into a wider or equal whole-number type, or any
  number into DOUBLE (or FLOAT into FLOAT); the cast is exact.
* ``narrow`` - a whole number into a narrower whole-number type; Spark's ANSI cast
  raises at write time for any value that does not fit.
* ``reject`` - everything else: fractional into whole numbers (which would
  truncate silently), numbers into text, text into numbers, nested into scalar.
"""

from __future__ import annotations

from pyspark.sql import types as T

_WHOLE_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def _whole_width(dt: T.DataType) -> int | None:
    for cls, width in _WHOLE_WIDTH.items():
        if isinstance(dt, cls):
            return width
    return None


def _is_number(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def store_verdict(update_type: T.DataType, target_type: T.DataType) -> str:
    """Classify storing a value of ``update_type`` into a column of ``target_type``."""
    if _strip_nullability(update_type) == _strip_nullability(target_type):
        return "same"
    uw, tw = _whole_width(update_type), _whole_width(target_type)
    if uw is not None and tw is not None:
        return "widen" if uw <= tw else "narrow"
    if _is_number(update_type) and isinstance(target_type, T.DoubleType):
        return "widen"
    if isinstance(update_type, T.FloatType) and isinstance(target_type, T.FloatType):
        return "same"
    if isinstance(update_type, T.NullType):
        return "widen"
    return "reject"


def _strip_nullability(dt: T.DataType) -> T.DataType:
    """Nullability is not part of a column's type here (Parquet reads every field as nullable)."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    return dt


def same_type_ignoring_nullability(a: T.DataType, b: T.DataType) -> bool:
    return _strip_nullability(a) == _strip_nullability(b)


def storable(update_type: T.DataType, target_type: T.DataType) -> bool:
    return store_verdict(update_type, target_type) != "reject"
