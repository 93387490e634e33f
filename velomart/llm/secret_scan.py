"""Secrets in texts: assigned passwords and keys, access keys, and strings whose characters look random."""

from __future__ import annotations

import re
from collections.abc import Iterable
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.llm.texts import map_texts

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
DIGIT = re.compile("[0-9]")
WORDS = r"(?:[A-Z]?[a-z]++[0-9]*+|[A-Z]++[0-9]*+|[0-9]++)"
#: Classes of characters, narrowest first, and the bits per character that a window must reach: what all but about one in a
#: hundred random strings of a window's length have.  Words with numbers, as in names and paths, must reach more.
ENTROPY = ((re.compile("[0-9A-Fa-f-]+"), 2.9), (re.compile(f"[-+/_=]*+{WORDS}(?:[-+/_=]++{WORDS})*+[-+/_=]*+"), 3.9),
           (re.compile("[0-9a-z_=-]+|[0-9A-Z_=-]+"), 3.4),
           (re.compile("[0-9A-Za-z_=-]+"), 3.64), (re.compile(".+"), 3.64))
WINDOW = 20
#: Strings that look random but are no secrets: UUIDs, dates and numbers, and the usual placeholders.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"[0-9_/=+-]+", r"(?i).*(example|placeholder|changeme|your[_-]?key).*")


def high_entropy(text: str, window: int, least: float) -> list[tuple[int, int]]:
    """Parts of a string covered by windows with at least ``least`` bits of Shannon entropy per character.

    The sum of n log n over the characters' counts changes by one count for each character
    that enters or leaves, so a window costs the same however long it is.
    """
    table = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += table[n + 1] - table[n]
        if i + 1 < window:
            continue
        if log2(window) - total / window >= least - 1e-9:
            start = i + 1 - window
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
        out = text[i + 1 - window]
        n = counts[out]
        counts[out] = n - 1
        total += table[n - 1] - table[n]
    return found


def find_secrets(text: str | None, allowed: Iterable[re.Pattern] = tuple(map(re.compile, ALLOWED))) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) of a text in code points, by start and then by the order of ``KINDS``.

    ``assign``, ``access`` and ``hex`` follow fixed patterns.  ``random`` spans are whole strings that mix
    letters and digits and have a window of high entropy for their characters, unless the string is allow-listed or lies in
    a span already found.
    """
    if not text:
        return []
    lowered = text.lower()
    spans = []
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    spans += [(*m.span(), 2) for m in HEX.finditer(text)]
    known, reach = sorted(spans, reverse=True), 0
    for m in CANDIDATE.finditer(text):
        value = m[0]
        while known and known[-1][0] < m.end():
            reach = max(reach, known.pop()[1])
        if reach > m.start() or not DIGIT.search(value):
            continue
        kind, least = next((k, bits) for k, (chars, bits) in enumerate(ENTROPY) if chars.fullmatch(value))
        if kind and not re.search("[A-Za-z]", value) or any(a.fullmatch(value) for a in allowed):
            continue
        if high_entropy(value, WINDOW, least):
            spans.append((*m.span(), 3))
    return [(a, b, KINDS[k]) for a, b, k in sorted(spans, key=lambda s: (s[0], s[2]))]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of every text: (id, n_assign, n_access, n_hex, n_random, base_spans, spans), spans as kind:start:end.

    ``base_spans`` leaves out the random strings.  NULL and empty texts have no spans; rows are
    scanned one by one, so repeated rows and ids, NULL or not, each give a row.
    """
    def scan(text):
        found = find_secrets(text)
        told = [f"{kind}:{a}:{b}" for a, b, kind in found]
        kinds = [kind for _, _, kind in found]
        return (*map(kinds.count, KINDS), ",".join(t for t, k in zip(told, kinds) if k != "random"), ",".join(told))

    return map_texts(docs, text_col, [id_col],
                     "n_assign long, n_access long, n_hex long, n_random long, base_spans string, spans string", scan)


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with every secret span, overlapping ones together, replaced by a mark."""
    parts, end = [], 0
    for a, b, _ in find_secrets(text):
        if a >= end:
            parts += [text[end:a], mark]
        end = max(end, b)
    return "".join(parts) + text[end:] if parts else text


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """Replace secrets in all texts; a column with the text's length follows.  All rows stay, NULL texts as they are."""
    others = [c for c in docs.columns if c != text_col]
    kinds = dict(docs.dtypes)
    clean = map_texts(docs, text_col, others, "_clean string", lambda t: (redact(t),))
    length = F.length("_clean").cast(kinds[length_col]) if length_col in kinds else None
    return clean.select(*(F.col("_clean").alias(c) if c == text_col else length.alias(c) if c == length_col else F.col(c)
                          for c in docs.columns))


def secret_spans(spark, root: str) -> DataFrame:
    """Per document: secrets by kind, a digest of the fixed patterns' spans, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
