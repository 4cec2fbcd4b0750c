"""Infer the payment feed's schema on load to detect schema drift: new keys and changed types.

Records are stored as variants, so any number of keys is preserved. Unlike Spark's schema inference,
this keeps keys that differ only in case or hold empty objects, and skips every line that is not
exactly one JSON object.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_join,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    count,
    inline,
    lit,
    map_keys,
    map_values,
    nvl2,
    parse_json,
    regexp_replace,
    schema_of_variant,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from tillsift.jobs.guards import guarded
from tillsift.operators.skew import join_lookup
from tillsift.runtime.scratch import materialize
from tillsift.runtime.session import preferring
from tillsift.schemas import PAYMENTS_SCHEMA, get_leaf_paths
from tillsift.sources.lines import scan_lines
from tillsift.sources.records import json_kind, json_objects
from tillsift.sources.tables import replace_table

KIND_TYPES = {
    "boolean": BooleanType(),
    "decimal": DoubleType(),
    "string": StringType(),
    "array": ArrayType(VariantType()),
}
# An integer field takes the type of its widest value, keyed by the prefix of Spark's type name.
INTEGER_TYPES = {"BI": LongType(), "DE": DecimalType(38), "DO": DoubleType()}

# At this many digits, a variant no longer distinguishes integer literals from decimal literals.
LONG_NUMBER_PATTERN = r"\d{19}"
# Captures a whole JSON string, or the first digit of a run of digits.
STRING_OR_DIGITS_PATTERN = r'("(?:[^"\\]++|\\.)*+")|(\d)\d++'

VARIANT_SETTINGS = {
    # Keep the last value of a duplicate key, as the typed readers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Variant shredding doubles the cost and can turn integers into decimals.
    "spark.sql.variant.inferShreddingSchema": "false",
}


@dataclass(frozen=True)
class InferredFeed:
    """A stored feed and the merged schema of all its records.

    ``records`` holds each object as the variant ``record``, plus the raw line as ``verbatim`` if a
    long number may have lost precision. ``examples`` holds a value per path of each distinct schema.
    """

    records: DataFrame
    examples: DataFrame

    @property
    def fields(self) -> DataFrame:
        """One row per field, with its inferred JSON type and non-null value count.

        Fields that always hold an object are expanded into dotted paths; arrays are not traversed.
        A number is an ``integer`` if written as an integer literal. Integers mixed with decimals
        are ``decimal``; any other mix, or only nulls, is ``string``. ``declared`` indicates whether
        the field is in the payment schema.
        """
        n_values = F.sum(nvl2("kind", "n", lit(0))).alias("n_values")
        is_declared = col("field_path").isin(
            PAYMENTS_SCHEMA.names + get_leaf_paths(PAYMENTS_SCHEMA)
        )
        field_stats = self.examples.groupBy("field_path").agg(_common_kind(), n_values)
        return field_stats.withColumn("declared", is_declared)

    def typed(self, *keys: str) -> DataFrame:
        """Return the records with a typed ``payment`` struct, limited to ``keys`` if given."""
        examples = (
            self.examples.filter(col("path")[0].isin(*keys)) if keys else self.examples
        )
        widest_type = F.max(nvl2("kind", schema_of_variant("value"), lit(None)))
        fields = (
            examples.groupBy("path").agg(_common_kind(), widest_type).orderBy("path")
        )
        structs = {(): StructType()}
        for path, kind, type_name in fields.toLocalIterator():
            if kind == "object":
                structs[tuple(path)] = data_type = StructType()
            else:
                data_type = (
                    INTEGER_TYPES[type_name[:2]]
                    if kind == "integer"
                    else KIND_TYPES[kind]
                )
            structs[tuple(path[:-1])].add(path[-1], data_type)
        return self.records.withColumn("payment", col("record").try_cast(structs[()]))


def load_inferred(spark: SparkSession, feed_path: str, table_path: str) -> InferredFeed:
    """Overwrite a table with the feed's JSON objects, keeping all keys, and infer their schema."""
    verbatim = when(col("texto").rlike(LONG_NUMBER_PATTERN), col("texto")).alias(
        "verbatim"
    )
    with preferring(spark, VARIANT_SETTINGS):
        with guarded(
            spark, "The inferred load", reads=[feed_path], writes=[table_path]
        ):
            objects = json_objects(scan_lines(spark, feed_path))
            records = replace_table(objects.select("record", verbatim), table_path)
        levels = [_explode_fields(materialize(_group_by_schema(records), "shapes"))]
        while not levels[-1].filter(col("kind") == "object").isEmpty():
            levels.append(_explode_fields(_filter_object_fields(levels[-1])))
    return InferredFeed(records, reduce(DataFrame.unionByName, levels))


def _group_by_schema(records: DataFrame) -> DataFrame:
    """Return an example ``value``, its ``spelling`` and the record count for each distinct schema.

    ``spelling`` is the same object with long numbers truncated, to tell integers from decimals.
    """
    truncated = parse_json(regexp_replace("verbatim", STRING_OR_DIGITS_PATTERN, "$1$2"))
    example = struct("record", coalesce("shortened", "record").alias("spelling"))
    return (
        records.withColumn("shortened", truncated)
        .groupBy(schema_of_variant("record"), schema_of_variant("shortened"))
        .agg(any_value(example).alias("example"), count("*").alias("n"))
        .select(
            array().cast("array<string>").alias("path"),
            col("example.record").alias("value"),
            "example.spelling",
            "n",
        )
    )


def _explode_fields(objects: DataFrame) -> DataFrame:
    values, truncated = (
        col(name).cast("map<string, variant>") for name in ("value", "spelling")
    )
    entries = arrays_zip(map_keys(values), map_values(values), map_values(truncated))
    path = array_append("path", col("key"))
    return objects.select(
        "path", "n", inline(entries).alias("key", "value", "spelling")
    ).select(
        path.alias("path"),
        array_join(path, ".").alias("field_path"),
        "value",
        "spelling",
        "n",
        json_kind(col("spelling")).alias("kind"),
    )


def _filter_object_fields(entries: DataFrame) -> DataFrame:
    """Return the values of fields whose non-null values are all objects."""
    is_object = col("kind") == "object"
    object_fields = entries.groupBy("field_path").agg(_common_kind()).filter(is_object)
    objects = join_lookup(
        entries.filter(is_object), object_fields, "field_path", "left_semi"
    )
    return materialize(objects, "objects")


def _common_kind() -> Column:
    return (
        when(F.min("kind") == F.max("kind"), F.min("kind"))
        .when(bool_and(col("kind").isin("integer", "decimal")), "decimal")
        .otherwise("string")
        .alias("kind")
    )
