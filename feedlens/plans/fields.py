"""Which fields the API sends, and with which types, per source and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import json as J
from feedlens.sources import pages as P

# Fields that the readers of each resource declare.
DECLARED_FIELDS = {
    "users": ["id", "firstName", "lastName", "address", "address.city", "address.state"],
    "users/filter": ["id"],
}
DECLARED_POST_FIELDS = ["id", "userId", "views", "reactions", "reactions.likes", "reactions.dislikes"]


def json_kind(value: Column) -> Column:
    """``array``, ``boolean``, ``integer``, ``number``, ``object`` or ``string``; NULL for a JSON null."""
    shape = J.json_type(value)
    # An integer beyond 64 bits is held as a decimal of 19 digits or more.
    integer = shape.isin(*J.INTEGER_TYPES) | shape.rlike(r"^DECIMAL\((19|[23]\d),0\)$")
    return (F.when(F.is_variant_null(value), None).when(integer, "integer").when(shape == "STRING", "string")
            .when(shape == "BOOLEAN", "boolean").when(shape.startswith("OBJECT"), "object")
            .when(shape.startswith("ARRAY"), "array").otherwise("number"))


def _members(value: Column, prefix: Column) -> Column:
    """Name, after ``prefix``, and value of each member of an object."""
    entries = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    return F.transform(entries, lambda e: F.struct(F.concat(prefix, e["key"]).alias("field"), e["value"].alias("value")))


def _fields(record: Column) -> Column:
    """Field and JSON type of a record's members and of those of objects inside it.

    One entry without a field stands for the record itself.
    """
    def of_member(m: Column) -> Column:
        inner = F.when(J.is_object(m["value"]), _members(m["value"], F.concat(m["field"], F.lit("."))))
        return F.concat(F.array(m), F.coalesce(inner, F.filter(F.array(m), lambda _: F.lit(False))))

    found = F.flatten(F.transform(_members(record, F.lit("")), of_member))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("object").alias("kind")))
    return F.concat(itself, F.transform(found, lambda m: F.struct(m["field"].alias("field"), json_kind(m["value"]).alias("kind"))))


def field_drift(pages: DataFrame) -> DataFrame:
    """Per source, resource and day (UTC): every field that is declared or was sent.

    ``pages`` are landed responses; copies of one count once. ``records`` is the
    number of records of that day, ``present`` those that have the field,
    ``nulls`` those where it is null, ``types`` the JSON types of the others.

    Each body is reduced to its distinct (field, type) pairs and their numbers
    before anything is shuffled.
    """
    array = F.when(F.col("resource").isin(*DECLARED_FIELDS), F.try_variant_get("doc", "$.users", "array<variant>")).otherwise(
        F.try_variant_get("doc", "$.posts", "array<variant>"))
    parsed = (pages.where(F.col("status") == 200).withColumn("doc", J.parse("body"))
              .select("source", "resource", "request_id", "path", "fetched_at", F.filter(array, J.is_object).alias("records")))
    sent = parsed.withColumn("sent", F.flatten(F.transform("records", _fields))).drop("records")
    counts = F.transform(F.array_distinct("sent"),
                         lambda s: F.struct(s["field"].alias("field"), s["kind"].alias("kind"),
                                            F.size(F.filter("sent", lambda t: t.eqNullSafe(s))).alias("n")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    once = (sent.where(F.size("sent") > 0).withColumn("sent", counts)
            .dropDuplicates(["source", "resource", "request_id", "path", "fetched_at"]))
    declared = F.lit(DECLARED_POST_FIELDS)
    for resource, names in DECLARED_FIELDS.items():
        declared = F.when(F.col("resource") == resource, F.lit(names)).otherwise(declared)
    # A declared field that a day lacks is there with no records.
    expected = F.transform(declared, lambda f: F.struct(f.alias("field"), F.lit(None).cast("string").alias("kind"), F.lit(0).alias("n")))
    group = ["source", "resource", "day"]
    fields = (once.select("source", "resource", day.alias("day"), F.explode(F.concat("sent", expected)).alias("f"))
              .groupBy(*group, F.col("f.field").alias("field"))
              .agg(F.sum("f.n").alias("present"),
                   F.coalesce(F.sum(F.when(F.col("f.kind").isNull(), F.col("f.n"))), F.lit(0)).alias("nulls"),
                   F.sort_array(F.collect_set("f.kind")).alias("types")))
    records = F.max(F.when(F.col("field").isNull(), F.col("present"))).over(Window.partitionBy(*group))
    return (fields.withColumn("records", records).where(F.col("field").isNotNull()).withColumn("declared", F.array_contains(declared, F.col("field")))
            .select(*group, "field", "records", "present", "nulls", "types", "declared"))
