"""Canonicalization of arrays, structs and maps for comparison and CSV serialization.

Spark cannot group, sort or hash a map, and equal maps may store their entries in any order. The canonical form
recursively replaces each map with an array of its entries sorted by key. Array element order is significant.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    from_json,
    map_entries,
    map_from_entries,
    parse_json,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    transform,
    unbase64,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Serialize timestamps with microsecond precision, independent of session settings.
TIME_FORMATS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_JSON_OPTIONS = {"ignoreNullFields": "false", **TIME_FORMATS}
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def to_comparable(value: Column, kind: DataType) -> Column:
    """Convert `value` to a form that can be grouped, sorted and hashed. Only maps and variants are affected."""
    if isinstance(kind, VariantType):
        return to_json(value, _JSON_OPTIONS)
    if isinstance(kind, MapType):
        return sort_array(
            to_comparable(map_entries(value), _get_map_entries_type(kind))
        )
    return _transform_children(value, kind, to_comparable)


def from_comparable(value: Column, kind: DataType) -> Column:
    """Convert the output of `to_comparable` back to its original type `kind`."""
    if isinstance(kind, VariantType):
        return parse_json(value)
    if isinstance(kind, MapType):
        return map_from_entries(from_comparable(value, _get_map_entries_type(kind)))
    return _transform_children(value, kind, from_comparable)


def get_csv_field_type(kind: DataType) -> DataType:
    """Return the data type that `to_csv_field` produces for `kind`."""
    return StringType() if isinstance(kind, (*_NESTED_TYPES, BinaryType)) else kind


def to_csv_field(value: Column, kind: DataType) -> Column:
    """Serialize `value` for CSV: binary as Base64, and nested types as JSON that is identical for equal values.

    Maps with string keys become JSON objects sorted by key. Other maps become sorted arrays of entries.
    """
    if isinstance(kind, _NESTED_TYPES):
        return to_json(_to_json_compatible(value, kind), _JSON_OPTIONS)
    return (
        regexp_replace(base64(value), r"\s", "")
        if isinstance(kind, BinaryType)
        else value
    )


def from_csv_field(field: Column, kind: DataType) -> Column:
    """Deserialize a field written by `to_csv_field` back to type `kind`."""
    if isinstance(kind, _NESTED_TYPES):
        return _from_json_compatible(
            from_json(field, _get_json_type(kind), _JSON_OPTIONS), kind
        )
    return unbase64(field) if isinstance(kind, BinaryType) else field


def _to_json_compatible(value: Column, kind: DataType) -> Column:
    if not isinstance(kind, MapType):
        return _transform_children(value, kind, _to_json_compatible)
    entries = _to_json_compatible(
        from_comparable(to_comparable(value, kind), _get_map_entries_type(kind)),
        _get_map_entries_type(kind),
    )
    return map_from_entries(entries) if _has_string_keys(kind) else entries


def _from_json_compatible(value: Column, kind: DataType) -> Column:
    if not isinstance(kind, MapType):
        return _transform_children(value, kind, _from_json_compatible)
    return map_from_entries(
        _from_json_compatible(
            map_entries(value) if _has_string_keys(kind) else value,
            _get_map_entries_type(kind),
        )
    )


def _get_json_type(kind: DataType) -> DataType:
    if isinstance(kind, MapType):
        return (
            MapType(kind.keyType, _get_json_type(kind.valueType))
            if _has_string_keys(kind)
            else _get_json_type(_get_map_entries_type(kind))
        )
    if isinstance(kind, StructType):
        return StructType(
            [StructField(field.name, _get_json_type(field.dataType)) for field in kind]
        )
    return (
        ArrayType(_get_json_type(kind.elementType))
        if isinstance(kind, ArrayType)
        else kind
    )


def _transform_children(
    value: Column, kind: DataType, convert: Callable[[Column, DataType], Column]
) -> Column:
    """Apply `convert` to array elements or struct fields. A null struct stays distinct from a struct of nulls."""
    if _is_canonical(kind) or isinstance(kind, VariantType):
        return value
    if isinstance(kind, ArrayType):
        return transform(value, lambda element: convert(element, kind.elementType))
    fields = (
        convert(value[field.name], field.dataType).alias(field.name) for field in kind
    )
    return when(value.isNotNull(), struct(*fields))


def _is_canonical(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_canonical(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _is_canonical(kind.elementType)
    return not isinstance(kind, (MapType, VariantType))


def _has_string_keys(kind: MapType) -> bool:
    return isinstance(kind.keyType, StringType)


def _get_map_entries_type(kind: MapType) -> ArrayType:
    return ArrayType(
        StructType(
            [StructField("key", kind.keyType), StructField("value", kind.valueType)]
        )
    )
