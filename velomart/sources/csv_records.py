"""Records of delimited text whose quoted fields hold delimiters and line breaks, also of one large file in many tasks.

A double quote opens a quoted field only where the field starts, and a doubled quote inside it stands for one.
Anywhere else a quote is an ordinary character (``wheel 26" black``).  A record ends at LF or CRLF outside quoted fields,
and a quoted field that is never closed reaches to the end of the text.  Empty lines are not records.

Whether a line break ends a record depends on all text before it, so a plain reader starts at the top of a file.  Here every
block of a file first reports what it would do to that one fact, whether a quoted field is open, for both possible
beginnings.  Chaining these reports, one small row per block, tells each block how it begins, and then all blocks are
read at the same time.  Records that cross from one block into the next are put together from their parts.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The functions below run in Python workers; shipped by value, they work where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@lru_cache
def _patterns(delimiter: str) -> tuple[re.Pattern, re.Pattern]:
    """A field with what ends it (quoted text and its rest, or plain text), and the rest of a quoted field that is already open."""
    d = re.escape(delimiter)
    quoted = rf'((?:[^"]++|"")*+)("?)([^{d}\n]*+)'
    return re.compile(rf'(?:"{quoted}|([^{d}\n]*+))({d}|\n|\Z)'), re.compile(rf"{quoted}({d}|\n|\Z)")


def parse_records(text: str, delimiter: str = ",") -> Iterator[tuple[str, list[str]]]:
    """(raw text, fields) of every record; a byte order mark at the start is no part of it."""
    field, _ = _patterns(delimiter)
    start = at = 1 if text.startswith("\ufeff") else 0
    fields: list[str] = []
    while at < len(text) or fields:
        found = field.match(text, at)
        inside, _, after, plain, end = found.groups()
        value = plain if inside is None else inside.replace('""', '"') + after
        at = found.end()
        if end == delimiter:
            fields.append(value)
            continue
        raw = text[start:at - len(end)]
        if raw.endswith("\r") and value.endswith("\r"):
            raw, value = raw[:-1], value[:-1]
        if raw:
            yield raw, [*fields, value]
        start, fields = at, []


def stays_open(line: str, is_open: bool, delimiter: str = ",") -> bool:
    """Whether a quoted field is open after ``line``, given whether one was before it."""
    if '"' not in line:
        return is_open
    field, rest = _patterns(delimiter)
    at = 0
    if is_open:
        found = rest.match(line)
        if not found[2]:
            return True
        at = found.end()
        if found[4] != delimiter:
            return False
    while True:
        found = field.match(line, at)
        if found[1] is not None and not found[2]:
            return True
        at = found.end()
        if found[5] != delimiter:
            return False


def _blocks(batches) -> Iterator[tuple[str, int, bool, Iterator[str]]]:
    """(file, block, its lines) in the order of the task's rows; the lines of a block must be used before the next is asked for."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    held = next(rows, None)

    def lines(key):
        nonlocal held
        while held is not None and held[:2] == key:
            line, held = held[2], next(rows, None)
            yield line

    while held is not None:
        yield held[0], held[1], lines(held[:2])


def read_records(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """(file, record_no, raw_record) of all records in the text files under ``path``, numbered from 0 in each file.

    A quoted field that is never closed ends before the file's last line break.
    Large files are read in blocks of ``spark.sql.files.maxPartitionBytes``.  The driver gets one small row per block.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")

    def report(batches):
        for file, block, found in _blocks(batches):
            state, begun = [False, True], [0, 0]
            for line in found:
                for k in (0, 1):
                    begun[k] += not state[k] and line not in ("", "\r")
                    state[k] = stays_open(line, state[k], delimiter)
            yield pa.RecordBatch.from_pylist([{"file": file, "block": block, "open0": state[0], "open1": state[1], "n0": begun[0], "n1": begun[1]}])

    reports = lines.mapInArrow(report, "file string, block long, open0 boolean, open1 boolean, n0 long, n1 long").collect()
    begins: dict[tuple[str, int], tuple[bool, int]] = {}
    of, is_open, records = None, False, 0
    for r in sorted(reports):
        if r.file != of:
            of, is_open, records = r.file, False, 0
        begins[r.file, r.block] = is_open, records
        is_open, records = (r.open1, records + r.n1) if is_open else (r.open0, records + r.n0)

    def cut(batches):
        for file, block, found in _blocks(batches):
            is_open, number = begins[file, block]
            held, whole, rows = [], not is_open, []
            for line in found:
                if not is_open:
                    if line in ("", "\r"):
                        continue
                    number += 1
                held.append(line)
                is_open = stays_open(line, is_open, delimiter)
                if not is_open:
                    rows.append((file, number - 1, block, whole, "\n".join(held)))
                    held, whole = [], True
                if len(rows) >= 10_000:
                    yield batch_of(rows)
                    rows = []
            if held:
                rows.append((file, number - 1, block, False, "\n".join(held)))
            if rows:
                yield batch_of(rows)

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*rows)], names=["file", "record_no", "block", "whole", "raw"])

    parts = lines.mapInArrow(cut, "file string, record_no long, block long, whole boolean, raw string")
    # At most two parts of records come from a block, so only these few are shuffled.
    joined = parts.filter(~F.col("whole")).groupBy("file", "record_no").agg(F.array_sort(F.collect_list(F.struct("block", "raw"))).alias("parts")) \
        .select("file", "record_no", F.concat_ws("\n", "parts.raw").alias("raw"))
    return parts.filter("whole").select("file", "record_no", "raw").unionByName(joined) \
        .select("file", "record_no", F.regexp_replace("raw", r"\r\z", "").alias("raw_record"))
