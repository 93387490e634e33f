"""Licence, secret, URL and language operators; texts, credentials and addresses are made up for the test."""

import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from velomart.llm.language_id import identify_languages, learn_languages, training_sample
from velomart.llm.license_scan import RareWordIndex, Template, scan_licenses, templates_from
from velomart.llm.secret_scan import find_secrets, high_entropy, redact, redact_secrets, scan_secrets
from velomart.llm.url_filter import judge_urls


def test_licence_phrases_and_notices(spark):
    texts = [None, "", "CC BY and cc-by, then ccby: All  Rights\nReserved!", "Released under the MIT License.",
             "the GNU General Public License, general public licence", "cc cc by by rights reserved", "ünder cc by"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r["doc_id"]: tuple(r)[1:] for r in scan_licenses(docs).collect()}
    assert rows[0] == rows[1] == (0, 0, None, None, "", "", 0.0)
    assert rows[2][:5] == (10, 3, 0, 7, "cc-by,reserved")
    assert rows[3][4:6] == ("", "mit")
    assert rows[4][:5] == (8, 1, 2, 2, "gpl")
    assert rows[5][:5] == (6, 1, 1, 1, "cc-by") and rows[6][:4] == (3, 1, 1, 1)
    assert scan_licenses(docs.limit(0)).collect() == []


def test_secret_spans(spark):
    key = "Zk3vQ9xT1mB7rW5yL0pD8sHc"
    texts = [None, "", "PassWord = 'abcdefghijkl' token: short", "token: password = abcdefghijklmnop",
             "AKIA" + "Q7" * 7 + " AKIA123", "é " + "ab12" * 4, f"run {key} now", "123e4567-e89b-42d3-a456-426614174000",
             "to\u212Aen: abcdefghijklmnop", "antidisestablishmentarianism2"]
    spans = [",".join(f"{k}:{a}:{b}" for a, b, k in find_secrets(t)) for t in texts]
    assert spans == ["", "", "assign:0:24", "", "access:0:18", "hex:2:18", "random:4:28", "", "", ""]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "spans int, text string, n_chars int")
    assert {r["id"]: r["spans"] for r in scan_secrets(docs.withColumnRenamed("spans", "id"), "id").collect()} == dict(enumerate(spans))
    clean = {r["spans"]: (r["text"], r["n_chars"]) for r in redact_secrets(docs).collect()}
    assert clean[0] == (None, None) and clean[1] == ("", 0) and clean[6] == ("run [SECRET] now", 16)
    assert redact_secrets(docs).schema == docs.schema


def test_random_strings_of_every_class_are_redacted_whole():
    rng = random.Random(4)
    for letters in ("0123456789ABCDEF", "abcdefghijklmnopqrstuvwxyz0123456789", string.ascii_letters + string.digits):
        keys = ["7" + "".join(rng.choices(letters, k=n - 1)) for n in (20, 32, 40) for _ in range(200)]
        assert sum(redact(f"run {key} now") == "run [SECRET] now" for key in keys) >= 0.98 * len(keys)


def test_window_entropy_matches_its_definition():
    rng = random.Random(1)
    text = "".join(rng.choice("aaab01xyzQRS") for _ in range(300))
    bits = lambda w: -sum(w.count(c) / len(w) * math.log2(w.count(c) / len(w)) for c in set(w))
    covered = {i for a, b in high_entropy(text, 20, 2.9) for i in range(a, b)}
    assert covered == {i for s in range(281) if bits(text[s:s + 20]) >= 2.9 - 1e-9 for i in range(s, s + 20)}


def test_url_rules(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme.com/": ("", "", None, "allow"), "http://": ("", "", None, "allow"),
        "http://a.COM/x?y": ("a.com", "/x", "com/", "allow"), "http://com": ("com", "", None, "allow"),
        "https://m.Example.com/en/1#t": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://m.example.com/EN/1": ("m.example.com", "/EN/1", "com/", "allow"),
        "x://www.example.com/en/?u=http://b.net/es/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://b.net/es/9": ("b.net", "/es/9", "net/es/", "block"), "http://b.net/es": ("b.net", "/es", None, "allow"),
        "http://spam-farm.example.org/": ("spam-farm.example.org", "/", None, "block"),
    }
    rows = [(k, u, "x") for k, u in enumerate(cases)] * 2
    pages = spark.createDataFrame(rows, "page_id int, url string, host string")
    found = sorted(map(tuple, judge_urls(pages, ["page_id"]).collect()), key=str)
    assert found == sorted([(k, *v) for k, v in enumerate(cases.values())] * 2, key=str)
    assert judge_urls(pages.limit(0), ["page_id"]).collect() == []
    assert "Python" not in judge_urls(pages.select(F.col("page_id"), "url"), ["page_id"])._jdf.queryExecution().toString()


def test_rules_from_a_table_equal_trying_every_rule(spark):
    rng = random.Random(11)
    names = ["shop", "news", "cdn", "blog", "en", "fr", "it", "x"]
    host = lambda: ".".join(rng.choices(names, k=rng.randint(1, 3)) + [rng.choice(["com", "net", "it"])])
    path = lambda: "/" + "/".join(rng.choices(names, k=rng.randint(0, 3))) + rng.choice(["", "/"])
    sites = [(rng.choice(["allow", "block"]), host() + rng.choice(["", "/", path()]), None, "") for _ in range(1500)]
    patterns = [("block", None, r"/x/.*blog", "x"), ("allow", None, "cdn.*-", "cdn")]
    urls = [f"https://{host()}{path()}" for _ in range(1200)] + ["http://cdn.org/a-b", "http://a.org/x/my.blog", "http://a.org/x/"]

    def expected(url):
        address = url.split("://")[1]
        name, _, rest = address.partition("/")
        fits = []
        for verdict, site, _, _ in sites:
            own, slash, start = site.partition("/")
            if ("." + name).endswith("." + own) and (not slash or address[len(name):].startswith("/" + start)):
                fits.append((len(site), site, verdict))
        tried = [verdict for verdict, _, pattern, _ in patterns if re.search(pattern, address)]
        return max(fits)[1:] if fits else (None, max(tried, default="allow"))

    rules = spark.createDataFrame(sites + patterns, "verdict string, site string, pattern string, literals string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, ["page_id"], rules=rules).collect()}
    assert found == {k: expected(url) for k, url in enumerate(urls)}
    assert judge_urls(pages, ["page_id"], rules=rules.limit(0)).filter("verdict = 'allow' AND rule IS NULL").count() == len(urls)
    with pytest.raises(Exception, match="without a literal token"):
        judge_urls(pages, ["page_id"], rules=spark.createDataFrame([("block", None, "a|b", "")], rules.schema)).collect()


def test_licence_index_finds_every_match(spark):
    rng = random.Random(12)
    vocabulary = [f"w{k}" for k in range(60)]
    weights = {w: rng.random() * 5 for w in vocabulary}
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(2, 40))) for _ in range(300)]
    templates = tuple(Template(f"l{k}", t, (" ".join(t.split()[:2]),) if k % 3 else ()) for k, t in enumerate(texts))
    index, found = RareWordIndex(templates, weights), 0
    for _ in range(12):
        words = []
        for t in rng.sample(texts, 4):
            words += [w if rng.random() < 0.8 else rng.choice(vocabulary) for w in t.split()] + rng.choices(vocabulary, k=5)
        words = words[rng.randint(0, 3):]
        expected = set()
        for k, t in enumerate(templates):
            own = t.text.split()
            for start in range(1 - len(own), len(words)):
                same = sum(weights[w] for i, w in enumerate(own) if 0 <= start + i < len(words) and words[start + i] == w)
                there = " ".join(words[max(0, start):start + len(own)]) + " "
                if same >= 0.7 * sum(weights[w] for w in own) and all(f" {p} " in " " + there for p in t.phrases):
                    expected.add((k, max(0, start)))
        assert {m[:2] for m in index.matches(words)} == expected
        found += len(expected)
    assert found > 20


def test_whole_licences_from_a_table(spark):
    rng = random.Random(13)
    licences = [" ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(2000)) for _ in range(5)]
    table = spark.createDataFrame([(f"licence-{k}", t, None) for k, t in enumerate(licences)] + [(None, "a b", None), ("x", "", ["a"]), ("y", None, None)],
                                  "label string, text string, phrases array<string>")
    notices = templates_from(table)
    assert [t.label for t in notices] == [f"licence-{k}" for k in range(5)]
    texts = ["int main() {} /* " + licences[2].upper().replace(" ", "\n * ", 900) + " */ " + "code " * 200_000, licences[3][:3000]]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id int, text string, labels string, n_words int")
    assert {r["doc_id"]: r["labels"] for r in scan_licenses(docs, notices=notices).collect()} == {0: "licence-2", 1: ""}
    with pytest.raises(ValueError):
        templates_from(table, limit=100)


def test_training_sample_is_bounded(spark):
    rows = spark.range(6000).selectExpr("if(id % 3 = 0, 'said by all', concat('words ', id)) AS text", "if(id % 2 = 0, 'xx', 'yy') AS lang")
    sample = [tuple(r) for r in training_sample(rows, "text", "lang", 100).collect()]
    assert len(set(sample)) == len(sample) and 120 < len(sample) < 280
    assert training_sample(rows, "text", "lang", 10_000).count() == 4002


def test_many_languages_are_told_apart(spark):
    rng = random.Random(14)
    letters = {f"l{k:02}": rng.sample(string.ascii_lowercase, 9) for k in range(40)}
    text = lambda own: " ".join("".join(rng.choices(own, k=5)) for _ in range(40))
    rows = [(text(own), name, 0.5, "x") for name, own in letters.items() for _ in range(12)]
    docs = spark.createDataFrame(rows, "text string, lang string, score double, label string")
    model = learn_languages(docs, per_language=30, centroids=2)
    assert set(model.languages) == set(letters) and model.centroids.shape[0] <= 80
    assert sum(model.predict(text(own))[0] == name for name, own in letters.items()) >= 38


def test_languages_held_out(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = learn_languages(docs.filter("doc_id % 3 != 0"), per_language=60)
    rows = identify_languages(docs.filter("doc_id % 3 = 0"), model, ["doc_id", "lang"]).collect()
    known = [r for r in rows if re.fullmatch("[a-z]+", r["lang"] or "")]
    assert sum(r["lang"] == r["lang_pred"] for r in known) >= 0.97 * len(known)
    assert sum(r["rejected"] for r in rows) <= 0.02 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    odd = spark.createDataFrame([(None,), ("",), ("12 %%",), ("Ж",)], "text string")
    assert [r["lang_pred"] == "und" for r in identify_languages(odd, model, []).collect()] == [True, True, True, False]
    assert learn_languages(docs.limit(0)).predict("text") == ("und", 0.0, True)
