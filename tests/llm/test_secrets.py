"""All credentials here are random strings made up for the tests."""
import hashlib
import random
import re

from tessera.llm import secrets

RULES = {
    "assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18), "hex": (r"([0-9a-f]+)", 16)}


def brute_spans(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, (rule, least)) in enumerate(RULES.items()) for m in re.finditer(rule, text) if len(m[1]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_pattern_spans_equal_the_plain_rules():
    rnd = random.Random(4)
    parts = ["password", "token", "Api_Key", "toKen", "ſecret", "=", ":", " ", '"', "é", "AKIA", "0123456789abcdef", "ABCDEFGH12345678", "abc.d-e", "\n", "x"]
    for _ in range(3000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 14)))
        assert [s[:3] for s in secrets.pattern_spans(text)] == brute_spans(text), repr(text)


def key(rnd):
    return "zk_" + "".join(rnd.choice("ABCDEFGHJKMNPQRS23456789") for _ in range(24))


def test_automaton_learns_a_format():
    rnd = random.Random(6)
    model = secrets.Automaton([key(rnd) for _ in range(200)])
    assert model.states < 60
    assert sum(model.accepts(key(rnd)) for _ in range(200)) > 180
    others = ["".join(rnd.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(27)) for _ in range(200)]
    assert not any(map(model.accepts, others))


def test_learned_spans_and_redaction(spark):
    rnd = random.Random(7)
    rows = [(i, f"prose é token = '{key(rnd)}' and more") for i in range(150)]
    bare = key(rnd)
    rows += [(900, f"the key {bare} alone"), (901, None), (902, ""), (902, ""), (None, "a-long-hyphenated-word-2024 http://example.com/path/to/2024/page"), (903, "f" * 100_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in secrets.secret_report(docs).collect()}
    assert got[900].spans == "learned:8:35" and got[900].n_assign == 0
    assert got[900].base_sha256 == got[901].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[None].spans == "" and got[903].n_hex == 1
    assert got[5].spans == "assign:8:44" and got[5].n_assign == 1
    clean = {r.doc_id: r.text for r in secrets.redacted(docs).collect()}
    assert clean[900] == "the key [secret] alone" and clean[5] == "prose é token = '[secret]' and more" and clean[901] is None
    assert secrets.secret_report(docs.limit(0)).count() == 0 and secrets.redacted(docs.limit(0)).columns == docs.columns


def test_long_short_and_dotted_formats_are_learned(spark):
    rnd = random.Random(8)
    some = lambda n: "".join(rnd.choice("ABCDEFGHJKMNPQRS23456789") for _ in range(n))
    for made in (lambda: "pk_" + some(260), lambda: "q7" + some(10), lambda: f"v1.{some(9)}.{some(20)}"):
        rows = [(i, f"token = '{made()}' and more") for i in range(150)]
        bare = made()
        rows += [(900, f"the key {bare} alone"), (901, f"It is {bare}."), (902, f"www.{bare}" if "." not in bare else bare)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = {r.doc_id: r.spans for r in secrets.secret_report(docs.where("doc_id < 100 OR doc_id >= 900")).collect()}
        clean = {r.doc_id: r.text for r in secrets.redacted(docs).collect()}
        assert got[900] == f"learned:8:{8 + len(bare)}" and got[901] == f"learned:6:{6 + len(bare)}" and "learned" in got[902]
        assert clean[900] == "the key [secret] alone" and clean[901] == "It is [secret]." and clean[902] in ("www.[secret]", "[secret]")
