import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import token_files


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    rnd = random.Random(9)
    parts = ["the", "Thë", "don't", "I'M", "日本", "🙂", "<|endoftext|>", "é", "́", "12.5", "ΣΑΣ", "\x1c", "\xa0", " ", "!!", "İx"]
    return ["".join(rnd.choice(parts) + rnd.choice(["", " ", "\n", "  \t", "\r\n"]) for _ in range(rnd.randint(0, 40))) for _ in range(400)]


def test_words_are_encoded_as_whole_texts_are(path):
    oracle = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    for text in made_up_texts():
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == oracle.encode(text, add_special_tokens=False).ids, repr(text)


def test_plain_words_need_only_the_model(path):
    """Most words are new to a worker; printable ASCII ones skip the tokenizer's Unicode steps."""
    with open(path, encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    whole, asked = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, words, **options):
            asked.extend(words)
            return whole.encode_batch_fast(words, **options)

    encoder.tokenizer = Watched()
    text = "Don't they'LL say: \"12.5%\" (x_y)!! a<|endoftext|>b \x1ethe \x7f naïve 'S's ''re " + " ".join(map(chr, range(33, 127)))
    assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert sorted(asked) == sorted(["a<|endoftext|>b", "\x1ethe", "\x7f", "naïve"])


def test_files_hold_all_documents_in_order(spark, path, tmp_dir):
    oracle = Tokenizer.from_file(path)
    rows = [(i * 7 % 401, t, 0) for i, t in enumerate(made_up_texts())] + [(500, None, 0), (501, "long " * 30_000, 0), (501, "twice", 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(6)
    files = token_files.write_token_files(docs, path, os.path.join(tmp_dir, "tokens"), length=64)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _, _ in rows), key=lambda i: (i is not None, i))
    want = {}
    for i, text, _ in rows:
        ids = np.array(oracle.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want.setdefault(i, set()).add((len(ids), zlib.crc32(ids)))
    start = 0
    for r in got:
        assert r.start == start and (r.n_tokens, r.ids_crc32) in want[r.doc_id]
        start += r.n_tokens
    first = token_files.SequenceFile(files.orderBy("part").first().path + ".arrows")
    ids, mask = first.sequence(len(first) - 1)
    assert len(ids) == len(mask) == 64 and not ids.flags.owndata
    assert ids.tolist() == first.ids()[-64:].tolist()
    assert token_files.token_file_round_trip(docs.limit(0), path).count() == 0
