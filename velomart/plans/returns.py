"""The service desk's export of customer returns: latest state per return, bad records set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.operators import sinks
from velomart.operators.dimension import latest_per_key
from velomart.session import work_dir


def typed_returns(export: DataFrame, lines: DataFrame) -> DataFrame:
    """Every exported record with its typed fields and the reasons to reject it (none: accepted).

    A record must be a complete JSON object with whole-number ids, a line that exists, a quantity of at
    least 1 (as a number or text), an existing return date and a full time of its last change.
    """
    def text(field: str):
        return F.try_variant_get("_json", f"$.{field}", "string")

    def whole(field: str):
        number = F.schema_of_variant(F.try_variant_get("_json", f"$.{field}", "variant")) == "BIGINT"
        return F.when(number, F.try_variant_get("_json", f"$.{field}", "bigint"))

    day = F.regexp_replace(text("returned_on"), r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$2-$1")
    changed, quantity = text("updated_at"), text("qty")
    parsed = export.withColumn("_json", F.when(F.trim("record").endswith("}"), F.try_parse_json("record")))
    rows = parsed.select(
        "file_name", "line_no", "received_at", "record",
        F.coalesce(F.schema_of_variant("_json").startswith("OBJECT"), F.lit(False)).alias("_object"),
        whole("return_id").alias("return_id"), whole("line_id").alias("line_id"),
        F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), day.try_cast("date")).alias("returned_on"),
        F.when(quantity.rlike(r"^\d+$"), quantity.try_cast("int")).alias("qty"),
        text("reason").alias("reason"), text("state").alias("state"), text("note").alias("note"),
        F.when(changed.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"), changed.try_cast("timestamp_ntz")).alias("updated_at"))
    known = lines.select("line_id").distinct().withColumn("_known", F.lit(True))
    bad = {"return_id": F.col("return_id").isNull(), "line_id": F.col("_known").isNull(), "returned_on": F.col("returned_on").isNull(),
           "qty": ~F.coalesce(F.col("qty") >= 1, F.lit(False)), "updated_at": F.col("updated_at").isNull()}
    reasons = F.when(F.col("_object"), F.array_compact(F.array(*(F.when(c, F.lit(name)) for name, c in bad.items())))) \
        .otherwise(F.array(F.lit("json")))
    return rows.join(known, "line_id", "left").withColumn("reasons", reasons).drop("_object", "_known")


def load_return_export(spark, root: str, base: str | None = None) -> DataFrame:
    """Load the exported returns: one row per return in its latest state, rejected records to a quarantine.

    Both tables are published under ``base``.  What is already there is merged in, so loading a
    file again changes nothing, and a rejected record never replaces an accepted one.
    """
    base = base or work_dir(spark, "returns")
    rows = typed_returns(spark.read.parquet(f"{root}/return_export.parquet"), spark.read.parquet(f"{root}/order_line.parquet"))
    accepted = rows.filter(F.size("reasons") == 0).select(
        "return_id", "line_id", "returned_on", "qty", "reason", "state", "note", "updated_at", "file_name", "line_no", "received_at")
    rejected = rows.filter(F.size("reasons") > 0).select("file_name", "line_no", "received_at", "record", "reasons")
    if sinks.current_version(spark, f"{base}/returns"):
        accepted = accepted.unionByName(sinks.read_current(spark, f"{base}/returns"))
    if sinks.current_version(spark, f"{base}/rejected"):
        rejected = rejected.unionByName(sinks.read_current(spark, f"{base}/rejected"))
    sinks.publish_version(rejected.distinct(), f"{base}/rejected")
    latest = latest_per_key(accepted, "return_id", ["updated_at", "received_at", "file_name", "line_no"])
    sinks.publish_version(latest, f"{base}/returns")
    return sinks.read_current(spark, f"{base}/returns").select(
        "return_id", "line_id", "returned_on", "qty", "reason", "state", "note", "updated_at", "file_name", "line_no")
