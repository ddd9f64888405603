"""The combined automaton against Python's regular expressions. All credentials are made up for the test."""

from __future__ import annotations

import random
import re

from emocascade.llm.secret_scan import BASE_RULES, RULES, Scanner, document_secrets, find_secrets, redact_secrets, text_secrets

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)


def by_regex(text: str) -> list[tuple]:
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, a, b) for a, _, b, kind in sorted(found)]


def test_matches_regex_on_random_text():
    pick = random.Random(9)
    parts = ["token", "Secret", "API_KEY", "apikey", "password", "passwd", "=", ":", " ", '"', "'", "==", "abc", "é", "\n"]
    parts += ["AKIA", "AKIAAKIA", "Q7" * 8, "0af" * 8, "deadbeef", "x", "-", "a1b2c3", "ſ", "K", "  "]
    for _ in range(4000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 25)))
        assert text_secrets(text, BASE_RULES) == by_regex(text), text
        assert [s for s in text_secrets(text) if s[0] in ("assign", "access", "hex")] == by_regex(text), text


def test_other_rules():
    jwt = "eyJ" + "hbGciOiJI" * 2 + ".eyJ" + "zdWIiOiIx" + ".abcdefgh12"
    for text, kind in (("ghp_" + "Zz9" * 12, "host"), ("xoxb-" + "12-ab" * 3, "chat"), (jwt, "signed")):
        assert text_secrets(f"é {text} .") == [(kind, 2, 2 + len(text))]
    assert text_secrets("-----BEGIN RSA PRIVATE KEY-----")[0] == ("key", 0, 31)


def test_whole_private_keys(spark):
    """The keys are random letters, made up for the test."""
    pick = random.Random(6)
    lines = ["".join(pick.choices("ABCxyz019+/", k=k)) for k in (64, 64, 64, 22)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C", ""]
    keys = ["\n".join([begin, *lines, end]), "\r\n".join([begin, *fields, *lines, end]), "\\n".join([begin, *lines, end])]
    keys += ["\n> ".join([begin, *lines, end]), "\n".join([begin, *lines]), "\n".join([begin, *fields, *lines]), begin]
    rows = [(i, f"é before {key}\n, after it {key}") for i, key in enumerate(keys)]
    docs = spark.createDataFrame([*rows, (99, f"{begin} starts a key")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert got.pop(99) == "[SECRET] starts a key"
    assert got == {i: "é before [SECRET]\n, after it [SECRET]" for i in range(len(keys))}, got
    assert [s for s in text_secrets(rows[0][1]) if s[0] == "key"][0] == ("key", 9, 9 + len(keys[0]))


def test_automaton_is_small():
    states, todo = {}, [Scanner(RULES).start]
    while todo:
        state = todo.pop()
        if id(state) not in states:
            states[id(state)] = state
            todo += state[:256]
    assert len(states) < 5_000


def test_odd_rows(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, 'a token = "abcdef123"'), (3, 'a token = "abcdef123"'), (None, "x" * 50_000 + " AKIA" + "A" * 16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS secrets")
    got = [[tuple(s) for s in r.secrets] for r in find_secrets(docs).orderBy("doc_id").collect()]
    assert got == [[("access", 50_001, 50_021)], [], [], [("assign", 2, 20)], [("assign", 2, 20)]]
    texts = [r.text for r in redact_secrets(docs).orderBy("doc_id").collect()]
    assert texts == ["x" * 50_000 + " [SECRET]", None, "", 'a [SECRET]"', 'a [SECRET]"']
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    row = document_secrets(spark, str(tmp_path)).where("doc_id = 3").first()
    assert (row.n_assign, row.n_hex, row.spans) == (1, 0, "assign:2:20")
    assert find_secrets(docs.where("false")).count() == 0
