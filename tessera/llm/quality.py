"""Quality rules that judge lines first and documents last.

Every line is held against rules on punctuation, navigation, boilerplate,
shouting, symbols and repetition. Failing lines are removed, and a document is
rejected only if it loses too much of its text that way: a good article with
a few menu lines is cleaned and kept, a page made of such lines goes. Counts
that describe the whole text come along, with two hard limits on length and
repetition.

All of it is one narrow step over whole texts. Null texts count as empty,
have no words, and are rejected as too short; repeated rows are judged alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .common import WORD, slices, texts

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Code points of Unicode's sentence terminals, and of the Khmer and Tibetan ones.
TERMINALS = """
    21 2E 3F 589 61D-61F 6D4 700-702 7F9 837 839 83D-83E 964-965 F0D-F0E 104A-104B 1362 1367-1368 166E 1735-1736 17D4-17D5 1803
    1809 1944-1945 1AA8-1AAB 1B5A-1B5B 1B5E-1B5F 1B7D-1B7E 1C3B-1C3C 1C7E-1C7F 203C-203D 2047-2049 2E2E 2E3C 2E53-2E54 3002 A4FF
    A60E-A60F A6F3 A6F7 A876-A877 A8CE-A8CF A92F A9C8-A9C9 AA5D-AA5F AAF0-AAF1 ABEB FE52 FE56-FE57 FF01 FF0E FF1F FF61
    10A56-10A57 10F55-10F59 10F86-10F89 11047-11048 110BE-110C1 11141-11143 111C5-111C6 111CD 111DE-111DF 11238-11239 1123B-1123C
    112A9 1144B-1144C 115C2-115C3 115C9-115D7 11641-11642 1173C-1173E 11944 11946 11A42-11A43 11A9B-11A9C 11C41-11C42 11EF7-11EF8
    16A6E-16A6F 16AF5 16B37-16B38 16B44 16E98 1BC9F 1DA88
"""
#: Characters that may end a sentence, closing quotes and brackets included.
SENTENCE_ENDS = frozenset("…:;\"'”’»)]").union(
    chr(c) for ends in (x.split("-") for x in TERMINALS.split()) for c in range(int(ends[0], 16), int(ends[-1], 16) + 1))
#: Thai, Lao, Tai Le, New Tai Lue and Tai Viet end sentences with a blank only.
UNPUNCTUATED = re.compile("[\u0e00-\u0eff\u1950-\u19df\uaa80-\uaadf]")
#: Phrases of page furniture, lower case.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "enable javascript", "forgot your password", "log in", "privacy policy",
    "read more", "share on", "sign up", "skip to content", "subscribe to", "terms of service", "terms of use",
)
SEPARATED = re.compile(r"(?:^|\s)[|›»•·>/](?:\s|$)")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of three words found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, total, covered = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def text_counts(text: str, words: list[str]) -> tuple[int, ...]:
    """The numbers named in COUNTS."""
    seen: set[str] = set()
    copies = 0
    for line in text.split("\n"):
        if line in seen:
            copies += bool(line.strip(BLANKS))
        seen.add(line)
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), copies, repeated_words(words))


def line_fault(line: str, words: list[str]) -> str | None:
    """The first rule that the line breaks, if any. ``words`` are its words."""
    n = len(words)
    if sum(map(line.count, SYMBOLS)) > 0.3 * n:
        return "navigation" if len(SEPARATED.findall(line)) > 0.2 * n else "symbols"
    if n >= 5 and (line.count("!") > 0.3 * n or line.isupper()):
        return "shouting"
    if n >= 8 and max(Counter(words).values()) > 0.4 * n:
        return "repetition"
    if n <= 30 and any(phrase in line.lower() for phrase in BOILERPLATE):
        return "boilerplate"
    if n >= 5 and not any(word[-1] in SENTENCE_ENDS for word in words) and 2 * sum(map(bool, map(UNPUNCTUATED.search, words))) <= n:
        return "punctuation"
    return None


def clean_lines(text: str) -> tuple[str, int]:
    """The lines that break no rule and differ from all before, and their words."""
    find, seen, kept, total = re.compile(WORD).findall, set(), [], 0
    for line in text.split("\n"):
        words = find(line)
        if words and (line in seen or line_fault(line, words)):
            continue
        seen.add(line)
        kept.append(line)
        total += len(words)
    return "\n".join(kept), total


def line_first_quality(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, least_kept: float = 0.5) -> DataFrame:
    """``docs`` with the counts, ``base_failed``, ``kept``, and ``cleaned``: the text without failing lines.

    A document passes if it has ``least_words`` words, at most the share
    ``most_repeated`` of them repeated, and keeps the share ``least_kept`` of
    its words when its failing lines go."""
    new = [*COUNTS, "base_failed", "kept", "cleaned"]
    old = [c for c in docs.columns if c not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(WORD).findall
        for batch in slices(batches):
            rows = []
            for text in texts(batch):
                counts = text_counts(text, find(text))
                n, repeated = counts[0], counts[-1]
                failed = n < least_words or repeated > most_repeated * n
                cleaned, left = clean_lines(text)
                rows.append((*counts, failed, not failed and left >= least_kept * n, cleaned))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in old), *columns], [*old, *new])

    kinds = [T.LongType()] * 5 + [T.BooleanType()] * 2 + [T.StringType()]
    schema = T.StructType([*(docs.schema[c] for c in old), *map(T.StructField, new, kinds)])
    return docs.select(*old).mapInArrow(run, schema)


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document the counts of its whole text and the verdicts."""
    return line_first_quality(docs.select("doc_id", "text")).select("doc_id", *COUNTS, "base_failed", "kept")
