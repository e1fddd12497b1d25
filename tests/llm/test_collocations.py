import random
import re
from collections import Counter

from tessera.llm import collocations as C
from pyspark.sql import functions as F


def brute(docs, top, least, share):
    """Counts all phrases of all lengths and compares each with all others."""
    out = []
    f = {}
    for lang, text in docs:
        count = f.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                count.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, count in f.items():
        n = sum(v for p, v in count.items() if len(p) == 1)
        rows = []
        for phrase, a in count.items():
            if len(phrase) < 2 or a < least:
                continue
            cuts = [(1000000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
            value, k = min(cuts)
            if len(phrase) == 2 and any(100 * b >= share * a and b >= least and phrase in (p[:2], p[1:]) for p, b in count.items() if len(p) == 3):
                continue
            rows.append((-value, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (value, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -value))
    return sorted(out)


def corpus(seed, rows, letters="abcdefghij"):
    """Made-up texts in which some words like to stand together."""
    rnd = random.Random(seed)
    habits = {c: rnd.choice(letters) for c in letters}
    out = []
    for _ in range(rows):
        word, text = rnd.choice(letters), []
        for _ in range(rnd.randint(0, 60)):
            text.append(word.upper() if rnd.random() < 0.1 else word)
            text.append(rnd.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", " ! ", "\x0b", "\xa0 "]))
            word = habits[word.lower()] if rnd.random() < 0.6 else rnd.choice(letters)
        out.append((rnd.choice(["en", "en", "en", "de", "é", None, "und"]), "".join(text)))
    return out


def found(spark, docs, **options):
    frame = spark.createDataFrame(docs, "lang string, text string").withColumn("a", F.lit("x")).repartition(3)
    return sorted(map(tuple, C.collocations(frame, **options).collect()))


def test_equals_a_brute_force_version(spark):
    docs = corpus(1, 300) + [("en", None), ("en", ""), ("xx", "."), ("xx", "one two"), (None, "ÀB àb " * 20)] + [("en", "new york city hall. " * 3)] * 9
    for top, least, share in ((2000, 10, 50), (5, 3, 50), (3, 10, 80), (1, 2, 10)):
        assert found(spark, docs, top=top, least=least, share=share) == brute(docs, top, least, share), (top, least, share)


def test_rounds_go_on_until_the_best_are_settled(spark):
    """Nearly all good pairs occur inside longer phrases, so the first rounds do not find enough."""
    docs = [("en", f"a{i} b{i} c{i}. ") for i in range(40) for _ in range(4)] + [("en", f"x{i % 7} y{i % 5}, z") for i in range(200)]
    assert found(spark, docs, top=45, least=3) == brute(docs, 45, 3, 50)
    assert found(spark, docs[:0]) == []


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [(3_000_000_000, 3_000_000_001, 3_000_000_007), (10, 10, 10), (10**12, 10**12, 10**12 + 1), (7, 10**15, 10**15)]
    rows = spark.createDataFrame(cases, "a long, l long, r long").select("*", C.score(F.col("a"), F.col("l"), F.col("r")).alias("s")).collect()
    assert [r.s for r in rows] == [1000000 * a * a // (l * r) for a, l, r in cases]


def test_long_texts_are_taken_in_parts(monkeypatch):
    text = b"One two. three, four five six" * 50
    whole = [w for words in C.word_runs(text) for w in words]
    monkeypatch.setattr(C, "CHUNK", 10)
    parts = list(C.word_runs(text))
    assert len(parts) > 10 and [w for words in parts for w in words] == whole
