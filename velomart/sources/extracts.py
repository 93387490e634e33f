"""CSV and JSON table exports read under an explicit schema, malformed records kept apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velomart.sources.csv_records import read_records

CORRUPT = "_corrupt_record"


def load_extract(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
                 options: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Read a CSV or JSON export and return (parsed rows, malformed records).

    Parsing is PERMISSIVE with a corrupt-record column: a record that does not fit the
    schema lands in the second frame as its raw text, and never in the first.  The parsed records
    are cached so both frames come from one scan.

    Quoted CSV fields may hold line breaks, and one large file is still read by many tasks
    (:func:`velomart.sources.csv_records.read_records`).  With the option ``header`` the first record of every file is left out.
    """
    if fmt not in ("csv", "json"):
        raise ValueError("fmt must be csv or json")
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    if fmt == "csv":
        options = {"sep": ",", "escape": '"', **(options or {})}
        header = str(options.pop("header", False)).lower() == "true"
        records = read_records(spark, path, options["sep"]).filter(F.col("record_no") >= int(header))
        parsed = F.from_csv("raw_record", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in full), {
            "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, **options})
        return _parted(records.select(parsed.alias("row")).select("row.*"))
    reader = (spark.read.format(fmt).schema(full)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return _parted(reader.load(path))


def _parted(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    raw = rows.cache()
    good = raw.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = raw.filter(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw_record"))
    return good, bad
