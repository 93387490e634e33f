"""Licence notices in texts, found through a positional index of rare words."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.llm.texts import map_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass(frozen=True)
class Template:
    """A notice: its label, its words, and phrases without which a match does not count; ``exact`` wants all words."""

    label: str
    text: str
    phrases: tuple[str, ...] = ()
    exact: bool = False


#: Phrases that name a licence or reserve rights wherever they stand.
PHRASES = (Template("cc-by", "cc by", exact=True), Template("gpl", "general public license", exact=True),
           Template("reserved", "all rights reserved", exact=True))
#: Usual notices of public licences.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license",)),
    Template("mit", "released under the mit license", ("mit license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files", ("permission is hereby granted",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met", ("source and binary forms",)),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", ("general public license", "version 3")),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
)


def words_of(text: str | None) -> list[str]:
    """Words of a text: runs of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII."""
    return WORD.findall(text.encode().lower().decode()) if text else []


def templates_from(table: DataFrame, limit: int = 64_000_000) -> tuple[Template, ...]:
    """Notices from a table of ``label``, ``text`` (a notice or a whole licence) and ``phrases`` (array of strings, or NULL).

    Texts are read as documents are, so punctuation and line breaks do not matter; rows without a label or without words are left
    out.  Every task holds all templates, so a table of more than ``limit`` bytes of text is refused.
    """
    rows = table.filter("label IS NOT NULL AND text IS NOT NULL")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > limit:
        raise ValueError(f"templates hold {size} bytes of text, more than {limit}")
    found = (Template(label, " ".join(words_of(text)), tuple(" ".join(words_of(p)) for p in phrases or () if p))
             for label, text, phrases in rows.select("label", "text", "phrases").collect())
    return tuple(sorted({t for t in found if t.text}, key=lambda t: (t.label, t.text, t.phrases)))


class RareWordIndex:
    """Postings (template, position, weight) of each template's rarest words, those with the highest IDF in the corpus.

    The words indexed carry at least half of a template's weight.  A place that holds the share ``least`` of all weight
    must hold a part of theirs, so comparing only places with that part finds every match.
    """

    def __init__(self, templates: tuple[Template, ...], idf: dict[str, float], least: float = 0.7):
        self.least, self.templates, self.postings = least, [], {}
        for k, t in enumerate(templates):
            words = t.text.split()
            weights = [1e-9 + idf.get(w, 0.0) for w in words]
            total, indexed = sum(weights), 0.0
            for i in sorted(range(len(words)), key=lambda i: (-weights[i], i)):
                self.postings.setdefault(words[i], []).append((k, i, weights[i]))
                indexed += weights[i]
                if t.exact or indexed >= total / 2:
                    break
            needed = 0.0 if t.exact else indexed - (1 - least) * total - 1e-6 * total
            self.templates.append((t, words, [p.split() for p in t.phrases], weights, total, needed))

    def matches(self, words: list[str]) -> list[tuple[int, int, float]]:
        """(template, first word, share of the template's IDF weight present there), by template and place.

        Rare words that stand at the same distances as in a template point to one start.  Where
        enough of them do, the template is compared, and its mandatory phrases must stand within it.
        """
        starts: dict[tuple[int, int], float] = defaultdict(float)
        for i, w in enumerate(words):
            for k, at, weight in self.postings.get(w, ()):
                starts[k, i - at] += weight
        found = []
        for k, start in sorted(s for s, weight in starts.items() if weight >= self.templates[s[0]][-1]):
            template, expected, phrases, weights, total, _ = self.templates[k]
            there = words[max(0, start):start + len(expected)]
            if template.exact:
                if start >= 0 and there == expected:
                    found.append((k, start, 1.0))
                continue
            skipped = max(0, -start)
            same = sum(x for w, e, x in zip(there, expected[skipped:], weights[skipped:]) if w == e)
            if same >= self.least * total and all(_holds(there, p) for p in phrases):
                found.append((k, max(0, start), same / total))
        return found


def _holds(words: list[str], phrase: list[str]) -> bool:
    return any(words[i:i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


def word_idf(docs: DataFrame, text_col: str, vocabulary: set[str]) -> dict[str, float]:
    """IDF over all texts of the templates' words; as many numbers reach the driver as the templates have words."""
    counts = (map_texts(docs, text_col, [], "present string", lambda t: (" ".join(sorted(vocabulary.intersection(words_of(t)))),))
              .select(F.explode(F.split("present", " ")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect())
    seen = {r["word"]: r["n"] for r in counts}
    total = docs.count()
    return {w: log((total + 1) / (seen.get(w, 0) + 0.5)) for w in vocabulary}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: tuple[Template, ...] = PHRASES,
                  notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Licence phrases and notices of every text, one row per input row.

    Returns the id, ``n_words``, ``n_base`` (places of the given phrases), ``first_word`` and ``last_word`` (their
    smallest and largest start, else NULL), ``base_labels``, ``labels`` (with those of the notices) and
    ``score``, the best match's share of its template (0 to 1).  Labels are distinct, sorted and
    comma-joined.  NULL and empty texts have no words and no labels.  Notices may come from a table, see ``templates_from``.
    """
    templates = phrases + notices
    index = docs.sparkSession.sparkContext.broadcast(
        RareWordIndex(templates, word_idf(docs, text_col, {w for t in templates for w in t.text.split()})))

    def scan(text):
        words = words_of(text)
        found = index.value.matches(words)
        base = [start for k, start, _ in found if k < len(phrases)]
        labels = [sorted({templates[k].label for k, _, _ in found if k < n}) for n in (len(phrases), len(templates))]
        return (len(words), len(base), min(base, default=None), max(base, default=None), *map(",".join, labels),
                min(1.0, max((s for _, _, s in found), default=0.0)))

    return map_texts(docs, text_col, [id_col], "n_words long, n_base long, first_word long, last_word long, "
                                               "base_labels string, labels string, score double", scan)


def license_notices(spark, root: str) -> DataFrame:
    """Per document: licence phrases, where they stand, and the licences its notices name."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
