"""Mixing of sources to target weights: how often each document is taken so that every source has its share of all words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.operators.ranking import with_global_order
from velomart.session import work_dir

#: Steps in which a source's border between drawn and undrawn documents is set.
STEPS = 1 << 16


def cycling_weights(*weights: float) -> Column:
    """Weights that repeat over the sources in the order of their names."""
    return F.array(*map(F.lit, weights))[((F.col("position") - 1) % len(weights)).cast("int")]


def word_count(text: Column) -> Column:
    """Number of strings between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int, *kept: Column) -> DataFrame:
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col).cast("string")), 11) / F.lit(float(1 << 53))
    return docs.select(*kept, F.col(source_col).alias("_source"), word_count(F.col(text_col)).alias("_size"), chance.alias("_chance"))


def share_out(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Add each source's ``target``: its part of all words by ``weight``, at most ``most`` times its own ``source_size``.

    What a full source leaves is shared by the others by weight, until none is above its limit.  Every round is one
    sum over the sources, and the level (words per unit of weight) only rises.
    """
    limit, weight = F.col("source_size") * F.lit(float(most)), F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    total, weights = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    level, risen = 0.0, total / weights if weights else 0.0
    while risen > level * (1 + 1e-12):
        level = risen
        full = limit <= F.lit(level) * weight
        held, open_weights = sources.agg(F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.sum(F.when(~full, weight))).first()
        risen = (total - held) / open_weights if open_weights else level
    return sources.withColumn("target", F.least(limit, F.lit(level) * weight))


def plan_mix(measured: DataFrame, weight: Column, most: float, folder: str) -> DataFrame:
    """Per source: its size, target, how often every document is taken (``whole``), and who is taken once more.

    The rest of a target is every document's chance of one more copy: those whose hashed number lies below a border are taken once more.
    The border stands where the words drawn come nearest to the rest, so a few long documents can't throw a source off.
    """
    spark = measured.sparkSession
    sizes = measured.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    named = with_global_order(sizes, [F.asc_nulls_last("_source")]).df.withColumn("weight", weight.cast("double"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    share_out(named, most).withColumn("whole", F.floor(rate)).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    steps = _placed(measured, targets).groupBy("_source", "place").agg(
        F.sum("_size").alias("words"), F.first("target").alias("target"), F.first("whole").alias("whole"), F.first("source_size").alias("source_size"))
    before = F.sum("words").over(Window.partitionBy("_source").orderBy("place")) - F.col("words") / 2
    borders = steps.withColumn("before", before) \
        .filter(F.col("before") <= F.col("target") - F.col("whole") * F.col("source_size")) \
        .groupBy(F.col("_source").alias("_of")).agg(F.max("place").alias("border"))
    targets.join(borders, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of") \
        .withColumn("border", F.coalesce("border", F.lit(-1))).write.parquet(f"{folder}/plan")
    return spark.read.parquet(f"{folder}/plan")


def _placed(measured: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows with their source's plan and their ``place`` in its order."""
    by_source = sources.withColumnRenamed("_source", "_of")
    return measured.join(by_source, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of") \
        .withColumn("place", F.floor(F.col("_chance") * STEPS).cast("int"))


def _copies() -> Column:
    return F.col("whole") + F.when(F.col("place") <= F.col("border"), 1).otherwise(0)


def source_mix(docs: DataFrame, weight: Column, most: float = 3.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source") -> DataFrame:
    """How much of every document a mix takes: (id, size, source_size, target, taken), all but the id counted in words.

    ``weight`` is an expression over ``_source`` (its name) and ``position`` (from 1, by name, NULL last).  Together the sources
    have as many words as before, each its part by weight, but none more than ``most`` times its own.  ``taken`` counts repeats.
    NULL texts are empty, a NULL source is a source, and a source without words gets none.  Rows with one id are drawn
    alike.  The same input and seed give the same mix.  An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "source_mix")
    _measured(docs, id_col, text_col, source_col, seed, F.col(id_col).alias("_id")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    return _placed(sizes, plan_mix(sizes, weight, most, folder)).select(
        F.col("_id").alias(id_col), F.col("_size").alias("size"), "source_size", "target", (_copies() * F.col("_size")).alias("taken"))


def mixed_documents(docs: DataFrame, weight: Column, most: float = 3.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", copy_col: str = "copy") -> DataFrame:
    """The mix of :func:`source_mix` itself: every row of ``docs`` as often as it is taken, numbered from 1 in ``copy_col``.

    A column of that name is replaced; all others are kept.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != copy_col]).alias("_row")
    measured = _measured(docs, id_col, text_col, source_col, seed, row)
    plan = plan_mix(measured.drop("_row"), weight, most, work_dir(docs.sparkSession, "source_mix"))
    return _placed(measured, plan).withColumn("_copies", _copies()).filter(F.col("_copies") > 0) \
        .select("_row.*", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias(copy_col))


def documents_by_source_weight(spark, root: str) -> DataFrame:
    """Mix the documents so that sources weigh 1, 2, 3, repeating, and none is used more than three times."""
    return source_mix(spark.read.parquet(f"{root}/documents.parquet"), cycling_weights(1, 2, 3))
