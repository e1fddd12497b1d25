import hashlib
import os
import random

import pytest
import tiktoken

from tessera.llm import byte_bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def oracle(path):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})


ODD = ["", " ", "\n\n  a", "don't  stop", "aaaaaaaaaaaaaaaaaaaaaaaab", "naïve çêre 日本語 🙂🙂", "<|endoftext|>", "a b c\x1cd", "x" * 3000]


def test_ids_equal_the_reference_library(path, oracle):
    codec, rnd = byte_bpe.Codec(byte_bpe.read_ranks(path)), random.Random(5)
    made = ["".join(rnd.choice("abcdeth  inßé.\n!1") for _ in range(rnd.randint(1, 300))) for _ in range(300)]
    made += ["".join(rnd.choice("thein") for _ in range(900)) for _ in range(20)]
    for text in ODD + made:
        ids = codec.encode(text)
        assert ids == oracle.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_rank_queue_gives_lowest_rank_then_leftmost():
    queue, rnd = byte_bpe.RankQueue(50_000), random.Random(1)
    items = [(rnd.randrange(50_000), i) for i in range(2_000)] + [(7, 5), (7, 3)]
    for item in items:
        queue.push(*item)
    assert [queue.pop() for _ in items] == sorted(items) and not queue.top


def test_digests_of_odd_rows(spark, path, oracle):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(0, None), (None, "twice"), (None, "twice")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, ids int")
    got = sorted(map(tuple, byte_bpe.token_digests(docs, path).collect()), key=str)
    want = []
    for i, t in rows:
        ids = oracle.encode_ordinary(t or "")
        want.append((i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest()))
    assert got == sorted(want, key=str)
    assert byte_bpe.token_digests(docs.limit(0), path).count() == 0
