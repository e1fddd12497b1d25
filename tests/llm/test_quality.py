import random
import re

from tessera.llm import quality



def prose(lines, seed=1):
    """Sentences of invented words, one on each line."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice(("ta", "re", "no", "li", "su", "mo")) for _ in range(rnd.randint(1, 4)))
    return "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(lines))


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines)),
            sum(any(windows.count(windows[j]) > 1 for j in range(max(0, i - 2), min(i + 1, len(windows)))) for i in range(len(words))))


def test_counts_equal_a_brute_force_version():
    rnd = random.Random(8)
    for _ in range(300):
        text = "".join(rnd.choice(["a", "b", "é", " ", " ", "\n", "#", "|", "\x0b", "\xa0", "\r\n"]) for _ in range(rnd.randint(0, 60)))
        assert quality.text_counts(text, re.findall(quality.WORD, text)) == brute_counts(text), repr(text)


def test_verdicts(spark):
    text, menu = prose(12), "Home | About | News | Shop | Contact\n"
    rows = {
        1: (text, True), 2: (menu + "Please subscribe to our letter.\n" + text, True),
        3: ("".join(f"Home | Part {i} | News {i} | Shop | Contact\n" for i in range(30)) + prose(2), False),
        4: (text.upper(), False), 5: (text[:100], False), 6: ("again and again " * 100, False), 7: (None, False), 8: ("", False),
        9: (prose(20_000), True),
    }
    docs = spark.createDataFrame([(i, t, 5) for i, (t, _) in rows.items()] + [(1, text, 5)], "doc_id long, text string, kept int")
    got = quality.line_first_quality(docs).collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id: r.kept for r in got} == {i: want for i, (_, want) in rows.items()}
    assert next(r for r in got if r.doc_id == 2).cleaned == text
    assert quality.quality_report(docs.limit(0)).count() == 0


def test_sentences_of_other_scripts_are_punctuated():
    fault = lambda line: quality.line_fault(line, line.split())
    for line in ("नदी का पानी आज बहुत ऊँचा है।", "کیا آج دریا کا پانی اونچا ہے؟", "آج دریا کا پانی بہت اونچا ہے۔", "วันนี้ น้ำ ใน แม่น้ำ สูง มาก"):
        assert fault(line) is None, line
    assert fault("नदी का पानी आज बहुत ऊँचा है") == fault("the water is high today") == "punctuation"
