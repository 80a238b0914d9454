"""Round trips through token files and web archives."""

import hashlib
import io
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from keelson.llm import token_files, warc
from keelson.llm.frames import tokenizer_file
from keelson.session import scratch_path

WORDS = tokenizer_file("word_bpe_49k.json")


def test_token_files_give_back_every_id(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", *(" ".join(rng.choice(["red", "green", "Blue,", "été"], n)) for n in rng.integers(1, 60, 150)), "long " * 30000]
    rows = [(7 * i - 50, x, "extra") for i, x in enumerate(texts)] + [(None, "no id", "extra"), (-50, "again", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(5)
    written = token_files.write_tokens(docs, WORDS, scratch_path(spark, "tokens"))
    found = token_files.read_tokens(written).orderBy("start").collect()
    plain = Tokenizer.from_file(WORDS)
    want = {(i, tuple(plain.encode(x or "", add_special_tokens=False).ids + [1])) for i, x, _ in rows}
    at = 0
    for r in found:
        assert r.start == at
        at += r.n_tokens
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    assert {(r.doc_id, r.n_tokens, r.ids_crc32) for r in found} == {(i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in want}

    one = next(r for r in written.collect() if -43 in token_files.TokenFile(r.path, r.dictionary).index["doc_id"].to_pylist())
    assert [x.tolist() for x in token_files.TokenFile(one.path, one.dictionary).get(-43)] == [[1]]


def test_no_documents_no_files(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read_tokens(token_files.write_tokens(docs, WORDS, scratch_path(spark, "tokens"))).collect() == []


def test_pages_come_back_from_the_archives(spark):
    long, other = "<p>\r\n\r\né" * 30, "x" * 100
    pages = [(5, long, "u"), (2, long, "u\r\nv"), (9, long, None), (1, "short", "u"), (3, "short", "u"), (4, None, "u"), (6, "", "u"),
             (7, other, "u"), (8, other[:99], "u"), (10, other[:99], "u"), (7, other, "u"), (None, "y" * 200, "u"), (None, long, "u")]
    frame = spark.createDataFrame([(*x, "extra") for x in pages], "page_id long, html string, url string, digest string")
    found = warc.read_archives(warc.write_archives(warc.mark_revisits(frame), scratch_path(spark, "archives"))).collect()
    want = []
    for i, html, _ in pages:
        data = (html or "").encode()
        first = min((k for k, h, _ in pages if k is not None and h == html), default=None) if len(data) >= 100 else None
        refers = first if first is not None and first != i else None
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if refers is None else "revisit", refers))
    order = lambda x: (x[0] is not None, x[0] or 0, x[1])
    assert sorted((tuple(r)[:5] for r in found), key=order) == sorted(want, key=order)
    empty = warc.write_archives(warc.mark_revisits(frame.limit(0)), scratch_path(spark, "archives"))
    assert warc.read_archives(empty).collect() == []


def test_damaged_archives_are_refused():
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:page:1>", "WARC-Payload-Digest": "sha256:" + hashlib.sha256(b"abc").hexdigest()}
    good = warc.record(headers, warc.HTTP_HEAD + b"abc")
    assert [warc.payload(r.block) for r in warc.read_records(io.BytesIO(good * 3), 7)] == [b"abc"] * 3
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(io.BytesIO(good + good[:-9])))
    with pytest.raises(ValueError, match="payload digest"):
        list(warc.read_records(io.BytesIO(warc.record(headers, warc.HTTP_HEAD + b"abd"))))
    longer = zlib.decompress(good, 31).replace(b"abc", b"abcd")
    packer = zlib.compressobj(wbits=31)
    with pytest.raises(ValueError, match="whole WARC record"):
        list(warc.read_records(io.BytesIO(packer.compress(longer) + packer.flush())))
