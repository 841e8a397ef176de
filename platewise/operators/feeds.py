"""Parse the incremental JSON Lines feeds that arrive after the bulk dumps."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    max_by,
    struct,
)

from platewise.functions import json_values as json
from platewise.plans.scratch import materialize_with
from platewise.plans.sizing import repartition_if_small

OK = "ok"
ARRIVAL_COLUMNS = ["received_at", "line_id"]


def _field(key: str) -> Column:
    return json.get_field("record", key)


def _parse_records(feed: DataFrame) -> DataFrame:
    return json.with_json_object(repartition_if_small(feed), "raw_line", "record")


def _classify_lines(
    feed: DataFrame, fields: dict[str, Column], reject_rules: dict[str, str]
) -> DataFrame:
    """Set each line's `status` to `malformed`, the first matching reject rule, or `ok`.

    Valid lines keep their parsed `fields`; rejected lines keep their raw text.
    """
    field_columns = [value.alias(name) for name, value in fields.items()]
    # `inline` makes each field a plain column, so downstream filters do not extract it again.
    extracted = inline(
        array(struct(isnull("record").alias("malformed"), *field_columns))
    )
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in reject_rules.items()
    )
    status_expr = f"CASE WHEN malformed THEN 'malformed' {cases} ELSE '{OK}' END"
    field_exprs = [f"if(status = '{OK}', {name}, NULL) AS {name}" for name in fields]
    raw_line_expr = f"if(status = '{OK}', NULL, raw_line) AS raw_line"
    return (
        _parse_records(feed)
        .select(*feed.columns, extracted)
        .withColumn("status", expr(status_expr))
        .selectExpr(
            "line_id", "file_name", "received_at", raw_line_expr, "status", *field_exprs
        )
    )


def parse_reviews(feed: DataFrame) -> DataFrame:
    """Parse each line into a `status` and, if the status is `ok`, the nine review columns.

    The other statuses are `malformed`, `missing_id` and `bad_stars`. A date, text or vote of the
    wrong JSON type becomes null but does not reject the line.
    """
    fields = {
        "review_id": json.as_string(_field("review_id")),
        "user_id": json.as_string(_field("user_id")),
        "business_id": json.as_string(_field("business_id")),
        "stars": json.as_int(_field("stars")),
        "date": json.as_string(_field("date")),
        "text": json.as_string(_field("text")),
        "useful": json.as_int(_field("useful")),
        "funny": json.as_int(_field("funny")),
        "cool": json.as_int(_field("cool")),
    }
    reject_rules = {
        "missing_id": "(review_id != '' AND user_id != '' AND business_id != '') IS NOT TRUE",
        "bad_stars": "(stars >= 1 AND stars <= 5) IS NOT TRUE",
    }
    return _classify_lines(feed, fields, reject_rules)


def parse_businesses(feed: DataFrame) -> DataFrame:
    """Parse each line into a `status` and, if the status is `ok`, the eight business columns.

    Also supports the legacy schema: a numeric address, an array of categories, and the key
    `postal code`.
    """
    legacy_categories = array_join(json.as_string_array(_field("categories")), ", ")
    postal_codes = (
        json.as_string(_field(key)) for key in ("postal_code", "postal code")
    )
    fields = {
        "business_id": json.as_string(_field("business_id")),
        "name": json.as_string(_field("name")),
        "address": coalesce(
            json.as_string(_field("address")), json.as_digits(_field("address"))
        ),
        "city": json.as_string(_field("city")),
        "state": json.as_string(_field("state")),
        "postal_code": coalesce(*postal_codes),
        "stars": json.as_number(_field("stars")),
        "categories": coalesce(json.as_string(_field("categories")), legacy_categories),
    }
    return _classify_lines(
        feed, fields, {"missing_id": "(business_id != '') IS NOT TRUE"}
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the typed records from valid lines, with `line_id` and `received_at`."""
    return parsed.filter(col("status") == OK).drop("status", "file_name", "raw_line")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and status."""
    rejected = parsed.filter(col("status") != OK)
    return rejected.select("line_id", "file_name", "received_at", "raw_line", "status")


def get_latest_records(records: DataFrame, key: str) -> DataFrame:
    """Return the most recently received record for each key, breaking ties by highest `line_id`."""
    value_columns = [name for name in records.columns if name != key]
    latest_record = max_by(struct(*value_columns), struct(*ARRIVAL_COLUMNS))
    return (
        records.groupBy(key).agg(latest_record.alias("newest")).select(key, "newest.*")
    )


def validate_review_files(feed: DataFrame) -> DataFrame:
    """Count the malformed and incomplete lines a strict reader would reject in each review file."""
    is_incomplete = col("record").isNotNull() & (
        json.as_string(_field("user_id")).isNull()
        | json.as_string(_field("business_id")).isNull()
        | json.as_number(_field("stars")).isNull()
    )
    return (
        _parse_records(feed)
        .withColumns({"malformed": col("record").isNull(), "incomplete": is_incomplete})
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if("malformed").alias("malformed_lines"),
            count_if("incomplete").alias("incomplete_lines"),
            expr(
                "min(if(malformed OR incomplete, line_id, NULL)) AS first_bad_line_id"
            ),
        )
        .withColumn("accepted", col("first_bad_line_id").isNull())
    )


def profile_field_types(feed: DataFrame) -> DataFrame:
    """Profile the JSON types of every field path in the feed and flag paths with type drift.

    Nested objects are flattened one level at a time until none remain.
    """
    spark = feed.sparkSession
    objects = _parse_records(feed).selectExpr("line_id", "'' AS prefix", "record")
    levels = []
    while True:
        exploded = objects.lateralJoin(spark.tvf.variant_explode(col("record").outer()))
        fields = exploded.withColumn(
            "json_type", json.json_type(col("value"))
        ).selectExpr(
            "line_id",
            "concat(prefix, key) AS path",
            "json_type",
            "if(json_type = 'object', value, NULL) AS nested",
        )
        fields, stats = materialize_with(fields, objects=count("nested"))
        levels.append(fields)
        if not stats["objects"]:
            break
        objects = fields.filter("nested IS NOT NULL").selectExpr(
            "line_id", "path || '.' AS prefix", "nested AS record"
        )

    # Deduplicate, since a key containing a dot can collide with a nested path in the same line.
    occurrences = (
        reduce(DataFrame.unionByName, levels)
        .select("path", "json_type", "line_id")
        .distinct()
    )
    type_counts = occurrences.groupBy("path", "json_type").agg(
        count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )
    num_non_null_types = count_if(col("json_type") != "null").over(
        Window.partitionBy("path")
    )
    return type_counts.withColumn("mixed", num_non_null_types > 1)
