"""Product catalogue: flattened hierarchy with tidy category names and an unknown member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions import squish, tidy_case
from velomart.operators.dimension import build_dimension
from velomart.sources import RawTables

UNKNOWN = "Unknown"


def product_categories(tables: RawTables) -> DataFrame:
    """product_id -> subcategory_name and tidy category_name (Unknown when missing)."""
    sub = tables.product_subcategory.select(
        "subcategory_id", "subcategory_name", tidy_case("category_name").alias("category_name"))
    prod = tables.product.select("product_id", "subcategory_id")
    joined = prod.join(sub, "subcategory_id", "left")
    return joined.select("product_id",
                         F.coalesce("subcategory_name", F.lit(UNKNOWN)).alias("subcategory_name"),
                         F.coalesce("category_name", F.lit(UNKNOWN)).alias("category_name"))


def with_category(lines: DataFrame, tables: RawTables) -> DataFrame:
    """Attach the tidy category name of each line's product; Unknown for unknown products."""
    cats = product_categories(tables).select("product_id", "category_name")
    return (lines.join(cats, "product_id", "left")
            .withColumn("category_name", F.coalesce("category_name", F.lit(UNKNOWN))))


def product_dimension(spark, root: str) -> DataFrame:
    """One row per product with tidy names and an is_sold flag, plus the unknown member -1.

    name is trimmed with inner white space collapsed; category_name is trimmed with its
    first letter upper case.  A product is sold when its subcategory exists and its list
    price is positive.
    """
    t = RawTables(spark, root)
    sub = t.product_subcategory.select("subcategory_id", "subcategory_name",
                                       tidy_case("category_name").alias("_cat"),
                                       F.lit(True).alias("_has_sub"))
    attributes = {
        "product_id": F.col("product_id"), "product_number": F.col("product_number"), "name": squish("name"),
        "subcategory_name": F.when(F.col("_has_sub"), F.col("subcategory_name")).otherwise(F.lit(UNKNOWN)),
        "category_name": F.coalesce("_cat", F.lit(UNKNOWN)),
        "list_price": F.col("list_price"), "standard_cost": F.col("standard_cost"),
        "is_sold": F.coalesce("_has_sub", F.lit(False)) & (F.col("list_price") > 0),
    }
    return build_dimension(t.product, [(sub, "subcategory_id")], attributes,
                           {"product_id": -1, "name": UNKNOWN, "subcategory_name": UNKNOWN,
                            "category_name": UNKNOWN, "is_sold": False})


PRODUCT_DIMENSION_SQL = """
SELECT p.product_id, p.product_number,
       trim(regexp_replace(p.name, '\\s+', ' ', 'g')) AS name,
       CASE WHEN s.subcategory_id IS NULL THEN 'Unknown' ELSE s.subcategory_name END AS subcategory_name,
       COALESCE(upper(substr(trim(s.category_name), 1, 1)) || lower(substr(trim(s.category_name), 2)), 'Unknown') AS category_name,
       p.list_price, p.standard_cost,
       (s.subcategory_id IS NOT NULL AND p.list_price > 0) AS is_sold
FROM product p LEFT JOIN product_subcategory s ON p.subcategory_id = s.subcategory_id
UNION ALL
SELECT -1, NULL, 'Unknown', 'Unknown', 'Unknown', NULL, NULL, false
"""
