"""Packing: token pieces against the plain tokenizer, and the packing rules on small rows."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from keelson.llm.frames import tokenizer_file
from keelson.llm.packing import first_fit_decreasing, pack_documents
from keelson.llm.tokens import TextEncoder

# Made-up texts with odd signs: marks that combine, unusual spaces, special-token text.
ODD = [
    None, "", " ", "\n\n", "One two, three.", "don't  STOP\tnow or  never", "été Straße İstanbul ΣΟΣ 12 345",
    "<|endoftext|> a<|endoftext|>b", "a ́b ​ c d \x1c e", "\U0001f600\U0001f600 x" * 9, "word " * 50, "One two, three.",
]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


def test_ids_equal_those_of_whole_texts(plain):
    encoder = TextEncoder(tokenizer_file("word_bpe_49k.json"))
    assert encoder.by_word
    for _ in range(2):  # the second time, all words are known
        ids, bounds = encoder.encode(pa.array([x or "" for x in ODD], pa.large_string()))
        for text, a, b in zip(ODD, bounds[:-1], bounds[1:], strict=True):
            assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_tokenizer_that_keeps_spaces_gets_whole_texts():
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    assert not encoder.by_word
    ids, bounds = encoder.encode(pa.array(["a b", "", "c"], pa.large_string()))
    assert ids[: bounds[1]].tolist() == encoder.tokenizer.encode("a b").ids and bounds[1] == bounds[2]


def test_first_fit_decreasing_equals_a_plain_search():
    rng = np.random.default_rng(5)
    for n in (0, 1, 7, 300):
        lengths = rng.integers(1, 101, n).tolist()
        room, want = [], [0] * n
        for i in sorted(range(n), key=lambda i: -lengths[i]):
            at = next((k for k, r in enumerate(room) if r >= lengths[i]), len(room))
            room += [100] * (at == len(room))
            room[at] -= lengths[i]
            want[i] = at
        assert first_fit_decreasing(lengths, 100)[0] == want


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark, plain):
    docs = spark.createDataFrame([(i, x, 1, 2) for i, x in enumerate(ODD)] + [(None, "extra", 1, 2), (3, "again", 1, 2)],
                                 "doc_id long, text string, start int, length int")
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=16).collect()
    sequences, whole = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        whole[r.doc_id].append(r)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 16
    for i, text in enumerate(ODD):
        if i == 3:
            continue
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(whole[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert len(whole[None]) == 1 and sum(r.start == 0 for r in whole[3]) == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, tokenizer_file("word_bpe_49k.json")).collect() == []
