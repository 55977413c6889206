"""Token counts, packing and WARC derivatives against the libraries and by exact round trips."""

from __future__ import annotations

import gzip
import json
import os
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tracelens.llm import packing, token_counts, warc
from tracelens.llm.tokens import token_counter, word_tokens

TEXTS = ["", "a  b", "  x\n\n y ", "don't WE'll 12 3,4", "<|endoftext|> a", "é é İstanbul", "日本語 text", "a\x85b​c", "x" * 3000]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("text", TEXTS)
def test_tokens_equal_the_library(text):
    for name, count in (("byte_bpe_50k.json", lambda t: token_counter(vocabulary("byte_bpe_50k.json"))(t)), ("word_bpe_49k.json", lambda t: len(word_tokens(vocabulary("word_bpe_49k.json"))(t)) // 4)):
        assert count(text) == len(Tokenizer.from_file(vocabulary(name)).encode(text, add_special_tokens=False).ids)


def test_cache_encodes_each_text_once(spark, odd_docs, no_docs, tmp_path):
    cache, path = str(tmp_path / "cache"), vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for _ in range(2):
        got = token_counts.count_tokens(odd_docs, path, cache).collect()
        assert len(got) == odd_docs.count()
        assert all(r["n_tokens"] == len(library.encode(r["text"] or "", add_special_tokens=False).ids) for r in got)
        assert spark.read.parquet(cache).count() == len({r["text"] or "" for r in got})
    assert token_counts.count_tokens(no_docs, path, cache).count() == 0


def test_packing_is_an_exact_round_trip(odd_docs, no_docs):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(odd_docs, path, window=512).collect():
        pieces[r["doc"], r["doc_tokens"]].append((r["start"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    expected = Counter()
    for r in odd_docs.collect():
        ids = np.array([*library.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        expected[r["doc_id"], len(ids)] += len(ids)
    assert {key: sum(len(ids) // 4 for _, ids in value) for key, value in pieces.items()} == dict(expected)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512 and end & (end - 1) == 0
    assert packing.pack_documents(no_docs, path).count() == 0


def test_neighbours_share_rare_terms():
    common = np.arange(50, dtype=np.uint16)
    documents = [np.concatenate([common, np.full(5, 100 + i % 3, np.uint16)]) for i in range(9)]
    rarity = np.ones(1 << 16)
    rarity[:50] = 0.01
    order = packing.Shard(documents, rarity, 55.0).neighbours(0)
    assert set(order[:3]) == {0, 3, 6}


def test_first_window_holds_only_the_best_matches():
    documents = [np.concatenate([np.arange(10), np.full(10, 100 + i % 3)]).astype(np.uint16) for i in range(120)]
    rarity = np.ones(1 << 16)
    rarity[:10] = 0.01
    first = [d for d, _, _, sequence, _ in packing.pack_shard(documents, rarity, 20.0, window=640) if sequence == 0]
    assert len(first) == 32 and {d % 3 for d in first} == {0}


def test_derived_records_refer_to_their_source(spark):
    page = b"<html><head><title>T &amp; t</title><script>no</script></head><body><p>One</p><p>Two &lt; 3</p><a href='/x'>link</a></body>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\n" + page
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", bytearray(block)), ("<urn:uuid:2>", None, None, None), ("<urn:uuid:3>", "http://b.example/", None, bytearray(b"plain"))]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary")
    got = {(r["refers_to"], r["type"]): r.asDict() for r in warc.derive_records(responses).collect()}
    assert len(got) == 6
    text, about = got["<urn:uuid:1>", "conversion"], got["<urn:uuid:1>", "metadata"]
    assert bytes(text["block"]) == b"One\nTwo < 3\nlink" and text["concurrent_to"] == about["record_id"]
    assert text["source_digest"] == warc.digest(page) and text["source_headers"]["set-cookie"] == "a, b"
    record = warc.warc_record(text)
    head, _, rest = record.partition(b"\r\n\r\n")
    assert b"WARC-Refers-To: <urn:uuid:1>" in head and rest == bytes(text["block"]) + b"\r\n\r\n"
    assert warc.derive_records(responses.limit(0)).count() == 0


def made_of(content_type, payload, more=""):
    block = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n{more}\r\n".encode() + payload
    found = {record[1]: record[-1].decode() for record in warc.derive("<urn:uuid:1>", None, None, block)}
    return found.get("conversion"), json.loads(found["metadata"])


def test_encodings_and_packed_pages():
    page = "<title>Été</title><p>Où &#x3e; là &#9999999999999;".encode()
    chunked = b"".join(b"%x;a=b\r\n%s\r\n" % (len(part), part) for part in (page[:7], page[7:])) + b"0\r\n\r\n"
    for encoding in ("utf-8", "undefined", "idna", "punycode", "base64", "none-such", "unicode_escape"):
        assert made_of(f"text/html; charset={encoding}", page)[0] == "Été\nOù > là \ufffd"
    assert made_of("text/html; charset=latin-1", "é".encode("latin-1"))[0] == "é"
    for payload, more in [
        (gzip.compress(page), "Content-Encoding: gzip\r\n"), (zlib.compress(page), "Content-Encoding: deflate\r\n"), (zlib.compress(page)[2:-4], "Content-Encoding: deflate\r\n"),
        (chunked, "Transfer-Encoding: chunked\r\n"), (page, "Content-Encoding: identity\r\n"),
    ]:
        assert made_of("text/html", payload, more)[1]["title"] == "Été"
    for payload, more in [(page, "Content-Encoding: gzip\r\n"), (page, "Content-Encoding: br\r\n"), (b"x\r\n" + page, "Transfer-Encoding: chunked\r\n")]:
        text, about = made_of("text/html", payload, more)
        assert text is None and about["status"] == "HTTP/1.1 200 OK"
    assert made_of("image/png", b"\x89PNG\r\n\x1a\n\0\0")[0] is None and made_of("", b"a\0b")[0] is None
    assert made_of("text/plain", b"a <b> c")[0] == "a <b> c"


def test_hidden_parts_and_broken_tags():
    page = "<HEAD><title>T</title><link></HEAD>a<!-- x > y -->b<script>if (a<b) '<p>'</script ><style>p</style>c<template><a href=in>z</a></template>d<a\nHREF='o&amp;k'>e</a> 1 < 2 <3<br/>f <noscript>g<!-- h"
    assert warc.read_page(page) == ("T", ["in", "o&k"], "a b c d e 1 < 2 <3\nf g<!-- h".replace("d e", "de"))
    begun = time.monotonic()
    for part in ("<a ", "<script>", "<!--", "<a href='", "<title>", "<head><p>", "</", "&#", " \n", "<a>", "&#1"):
        warc.read_page(part * (1_000_000 // len(part)))
    assert time.monotonic() - begun < 60
