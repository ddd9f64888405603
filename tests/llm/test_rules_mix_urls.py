"""Perplexity rules, source mixing and url filters, on rows made for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from emocascade.llm import perplexity_rules
from emocascade.llm.perplexity_rules import ORDER, apply_rules, count_ngrams, kneser_ney
from emocascade.llm.source_mixing import balance, mix_sources, source_targets, take_mix
from emocascade.llm.text_arrays import text_slices
from emocascade.llm.url_filter import Rule, judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_rules(spark):
    pick = random.Random(2)
    words = [a + b for a in ("ka", "me", "no", "rü", "si", "ta") for b in ("l", "n", "rd", "st", "")]
    rows = []
    for i in range(200):
        text = " ".join(pick.choice(words) + pick.choice([" ", " ", "\n", "# "]) for _ in range(pick.randint(0, 150)))
        rows.append((i, text, pick.choice(["en", "de-AT", None])))
    noise = " ".join("".join(pick.choices("#%qxz0&9wvj", k=6)) for _ in range(90))
    rows += [(200, noise, "en"), (201, "a b c\n" * 60, "en"), (202, None, None), (203, "", "xx"), rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS low")
    got = {r.doc_id: r for r in apply_rules(docs).collect()}
    for i, text, _ in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == slow_counts(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert not got[200].base_failed and not got[200].kept
    assert all(r.kept for i, r in got.items() if i < 200 and not r.base_failed)
    assert apply_rules(docs.where("false")).count() == 0


def slow_model(counts):
    """Probabilities of any byte after any context, by the textbook."""
    levels = [counts]
    while len(levels) < ORDER:
        levels.append(Counter(gram[1:] for gram in levels[-1]))
    offs = []
    for level in levels:
        n1, n2, n3, n4 = (max(1, sum(n == k for n in level.values())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        offs.append([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [1, 2, 3])])

    def p(gram, depth=0):
        if not gram:
            return 1 / 256
        after = {g: n for g, n in levels[depth].items() if g[:-1] == gram[:-1]}
        low, total = p(gram[1:], depth + 1), sum(after.values())
        if not total:
            return low
        off = lambda n: offs[depth][min(n, 3)]
        n = after.get(gram, 0)
        return (n - off(n) + sum(map(off, after.values())) * low) / total

    return p


def test_model_is_a_distribution(spark):
    pick = random.Random(0)
    texts = ["".join(pick.choices("aab é", k=40)) for _ in range(12)]
    docs = spark.createDataFrame([(t, 5) for t in texts], "text string, language int")
    counts = Counter(t[i : i + ORDER] for t in map(str.encode, texts) for i in range(len(t) - ORDER + 1))
    model = {r.gram: r for r in kneser_ney(count_ngrams(docs)).collect()}
    p = slow_model(counts)
    assert set(model) == {5 << 8 * ORDER | int.from_bytes(g) for g in counts}
    for gram in counts:
        assert model[5 << 8 * ORDER | int.from_bytes(gram)].p == pytest.approx(p(gram))
    for context in (b"aabaa", b"zzzzz"):
        assert sum(p(context + bytes([b])) for b in range(256)) == pytest.approx(1)


def test_senseless_words_stand_out(spark):
    """Texts made up for the test: the letters of normal words, shuffled, in two scripts."""
    pick = random.Random(3)
    rows = []
    for lang, letters in (("en", "abcdefghijklmnoprstuvwy"), ("ru", "абвгдежзиклмнопрстуфхыя")):
        words = ["".join(pick.choices(letters, k=pick.randint(3, 9))) for _ in range(150)]
        for i in range(120):
            text = " ".join(pick.choices(words, k=120))
            if i == 0:
                text = " ".join("".join(pick.sample(w, len(w))) for w in text.split())
            rows.append((f"{lang}{i}", text, lang))
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string")
    got = {r.doc_id: r for r in apply_rules(docs).collect()}
    assert {i for i, r in got.items() if not r.kept and not r.base_failed} == {"en0", "ru0"}


def test_shards_add_up(spark, monkeypatch):
    """If every n-gram has a probability of 1/2, a text costs ln 2 for each, also in several shards and for repeated rows."""
    monkeypatch.setattr(perplexity_rules, "SHARD_GRAMS", 30)
    monkeypatch.setattr(perplexity_rules, "kneser_ney", lambda counts: counts.selectExpr("gram", "0.5D AS p_without"))
    rows = [(1, 5, "some words in a row, and some more of them"), (2, 6, "others are elsewhere, in another text")]
    got = perplexity_rules.text_costs(spark.createDataFrame([*rows, rows[0]], "row_key long, language int, text string"))
    want = {key: np.log(2) * (len(text) - ORDER + 1) for key, _, text in rows}
    assert {r.row_key: r.cost for r in got.collect()} == pytest.approx(want)


def test_counts_are_merged_within_tasks(spark, monkeypatch):
    monkeypatch.setattr(perplexity_rules, "MERGE_GRAMS", 20)
    monkeypatch.setattr(perplexity_rules, "SHARD_GRAMS", 60)
    monkeypatch.setattr(perplexity_rules, "text_slices", lambda column: text_slices(column, 50))
    pick = random.Random(6)
    texts = ["".join(pick.choices("abc", k=40)) for _ in range(60)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, language int").coalesce(1)
    want = Counter(t[i : i + ORDER].encode() for t in texts for i in range(len(t) - ORDER + 1))
    assert {r.gram: r.n for r in count_ngrams(docs).collect()} == {1 << 8 * ORDER | int.from_bytes(g): n for g, n in want.items()}


def test_each_language_has_its_number(spark):
    codes = ["en", "de-AT", "DE", "fil", "yue", "eng", "x", "abcd", "", None]
    docs = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "i int, lang string")
    numbers = {r.i: r.n for r in docs.select("i", perplexity_rules.language_number(docs.lang).alias("n")).collect()}
    assert numbers[1] == numbers[2] and [numbers[i] for i in (6, 7, 8, 9)] == [0] * 4
    assert len({numbers[i] for i in (0, 1, 3, 4, 5, 6)}) == 6 and max(numbers.values()) < 1 << 15


def test_marks_around_words_stand_out(spark):
    """Texts made up for the test: plain ones, and a few with marks after or between all words."""
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdefghilmnorstu", k=pick.randint(2, 8))) for _ in range(2000)]
    plain = lambda: pick.choices(words, k=pick.randint(80, 200))
    rows = [(i, " ".join(plain())) for i in range(300)]
    rows += [(300 + i, " ".join(w + "%&$#"[len(w) % 4] * 3 for w in plain())) for i in range(10)]
    rows += [(310 + i, " | ".join(plain())) for i in range(10)]
    got = apply_rules(spark.createDataFrame([(*r, "fil") for r in rows], "doc_id long, text string, lang string")).collect()
    kept = {r.doc_id for r in got if r.kept}
    assert not any(r.base_failed for r in got) and not kept & set(range(300, 320))
    assert len(kept) >= 0.98 * 300


def test_targets():
    sizes = {"b": 100, "a": 100, None: 100, "c": 1000}
    assert source_targets(sizes, (3, 1, 2), 1.5, 2) == pytest.approx({"a": 200, "b": 200, None: 200, "c": 1350})
    assert source_targets({"a": 0, None: 0}, (3, 1, 2), 1.5, 2) == {"a": 0, None: 0}


def test_balance_keeps_both_sums():
    random_ = np.random.default_rng(5)
    chance, size = np.full(3000, 0.37), random_.zipf(1.6, 3000) % 5000
    taken = balance(chance, size, random_)
    open_rows = (taken > 0) & (taken < 1)
    assert open_rows.sum() <= 2
    assert taken.sum() == pytest.approx(chance.sum()) and taken @ size == pytest.approx(chance @ size)
    means = np.mean([balance(np.full(8, 0.25), np.arange(8), random_) for _ in range(4000)], axis=0)
    assert np.allclose(means, 0.25, atol=0.03)


def test_mix(spark):
    pick = random.Random(4)
    rows = [(i, "w " * int(pick.paretovariate(1.2) * 5), pick.choice(["a", "a", "a", "b", "c", None])) for i in range(1500)]
    rows += [(1500, None, "a"), (1501, "", "b"), rows[3], rows[3], (None, "x y", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS rate")
    got = mix_sources(docs, block_rows=100).toPandas()
    assert len(got) == len(rows) and got.copies.between(0, 2).all()
    for _, own in got.groupby(got["target"]):
        assert abs((own.copies * own["size"]).sum() - own.target.iloc[0]) <= own["size"].max()
    again = mix_sources(docs, block_rows=100).toPandas()
    key = ["text_key", "copies"]
    assert got[key].sort_values(key).values.tolist() == again[key].sort_values(key).values.tolist()
    assert take_mix(docs).columns == [*docs.columns, "copies"]
    assert mix_sources(docs.where("false")).count() == 0


def test_urls(spark):
    urls = {
        "https://www.Example.NET/en/1?x=1": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.net": ("a.net", "", None, None),
        "http://a.net/": ("a.net", "/", "net/", "block"),
        "http://notexample.com/de/x#y": ("notexample.com", "/de/x", None, None),
        "http://b.org/fr/x": ("b.org", "/fr/x", "org/fr/", "allow"),
        "://x.example.com/de/?": ("x.example.com", "/de/", "example.com/de/", "block"),
        "no host": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
        "http://a?b://c.net/": ("a", "", None, None),
    }
    rows = [(i, url) for i, url in enumerate(urls)] + [(0, next(iter(urls)))]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "1 AS label", "2 AS features")
    got = judge_urls(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule, verdict = list(urls.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert {r.verdict for r in judge_urls(pages.where("url is null")).collect()} == {"allow"}
    assert judge_urls(pages.where("false")).count() == 0


def test_trees_learn_from_rules(spark):
    """Made-up urls: rules block long numbers on some hosts, so long numbers on others are blocked too."""
    rules = (Rule("net", "/9", "block"), Rule("net", "/about", "allow"))
    pick, rows = random.Random(0), []
    for i in range(900):
        path = "9" * pick.randint(8, 14) if i % 2 else "about-us"
        rows.append((i, f"http://{'x.net' if i % 3 else 'z.com'}/{path}"))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = judge_urls(pages, rules).where("rule is null").collect()
    assert np.mean([(r.verdict == "block") == bool(r.page_id % 2) for r in got]) > 0.95


def test_hosts_under_a_one_sided_suffix_are_judged_by_their_urls(spark):
    """Made-up urls: rules only ever block .com urls, and no rule names the hosts whose urls are held out."""
    rules = (Rule("bad.com", "/", "block"), Rule("good.org", "/", "allow"), Rule("mixed.net", "/9", "block"), Rule("mixed.net", "/about", "allow"))
    pick, rows = random.Random(1), []
    for i in range(1200):
        host, long = (("bad.com", True), ("good.org", False), ("mixed.net", i % 8 < 4), ("other.com", i % 8 < 4))[i % 4]
        rows.append((2 * i + long, f"http://{host}/{'9' * pick.randint(8, 14) if long else 'about-us'}"))
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert len(got) == 300 and np.mean([(r.verdict == "block") == bool(r.page_id % 2) for r in got]) > 0.95
