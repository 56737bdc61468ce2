"""Apply a schema to JSON stored as VARIANT, without coercing types or dropping extra fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

# Added to every struct: a VARIANT object holding the fields that are not in its schema.
OTHER_FIELDS = "other_fields"

VARIANT_MAP_TYPE = "map<string, variant>"
VARIANT_ARRAY_TYPE = "array<variant>"

# The VARIANT types that each target type accepts, as reported by `schema_of_variant`.
_COMPATIBLE_VARIANT_TYPES = {
    BooleanType: "BOOLEAN",
    IntegralType: "BIGINT",
    FractionalType: "BIGINT|DECIMAL|DOUBLE",
    StringType | DateType | TimestampType | TimestampNTZType: "STRING",
}


def cast_variant_strict(value: Column, data_type: DataType) -> Column:
    """Cast a VARIANT to `data_type`, or to null on a type mismatch (e.g. '7' is not a number).

    A mismatch inside an array or object nulls only that element or field.
    """
    if isinstance(data_type, VariantType):
        return value
    if isinstance(data_type, StructType):
        # Wrap in a single-element array so the cast is evaluated once rather than per field.
        return F.transform(
            F.array(value.try_cast(VARIANT_MAP_TYPE)),
            lambda field_map: variant_map_to_struct(field_map, data_type),
        )[0]
    if isinstance(data_type, ArrayType):
        return F.transform(
            value.try_cast(VARIANT_ARRAY_TYPE),
            lambda item: cast_variant_strict(item, data_type.elementType),
        )
    if isinstance(data_type, MapType) and isinstance(data_type.keyType, StringType):
        fields = value.try_cast(VARIANT_MAP_TYPE)
        return F.transform_values(
            fields, lambda _, item: cast_variant_strict(item, data_type.valueType)
        )
    for target_type, type_pattern in _COMPATIBLE_VARIANT_TYPES.items():
        if isinstance(data_type, target_type):
            return F.when(
                F.schema_of_variant(value).rlike(f"^({type_pattern})"),
                value.try_cast(data_type),
            )
    raise ValueError(f"JSON holds no values of the type {data_type.simpleString()}.")


def variant_map_to_struct(
    fields: Column, schema: StructType, **overrides: Column
) -> Column:
    """Convert a `VARIANT_MAP_TYPE` column to a struct of `schema` plus `OTHER_FIELDS`.

    Field names are case-sensitive. `overrides` replaces the values of the named schema fields.
    """
    if OTHER_FIELDS in (name.lower() for name in schema.names):
        raise ValueError(
            f"The name {OTHER_FIELDS!r} is taken by the fields that are not declared."
        )

    def extract_field(field: StructField) -> Column:
        if field.name in overrides:
            return overrides[field.name].alias(field.name)
        value = F.try_element_at(fields, F.lit(field.name))
        return cast_variant_strict(value, field.dataType).alias(field.name)

    extra_fields = F.to_variant_object(
        F.map_filter(fields, lambda name, _: ~name.isin(schema.names))
    )
    return F.when(
        fields.isNotNull(),
        F.struct(*map(extract_field, schema), extra_fields.alias(OTHER_FIELDS)),
    )
