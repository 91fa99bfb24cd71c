"""Token ids, packing and URL rules against direct computation."""

import os
import zlib
from fnmatch import fnmatchcase

import numpy as np

from shoplake.llm import byte_bpe, packing, url_rules
from tests.llm.texts import documents, odd_documents, prose


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_round_trip(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding = byte_bpe.load_encoding(path)
    texts = ["It's  2 o'clock…\n\n \tnow", "<|endoftext|> 日本語 🙂", " ".join(prose(1, 30_000)), ""]
    for row in byte_bpe.encode_and_decode(documents(spark, texts), path).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding.encode_ordinary(texts[row.doc_id])
        assert row.decoded.decode() == texts[row.doc_id]
    assert byte_bpe.encode_and_decode(odd_documents(spark), path).count() == 9


def test_long_white_space_is_one_piece(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding = byte_bpe.load_encoding(path)
    # Shorter runs can be compared with the tokenizer itself.
    mixes = [" " * 70_000, "\n" * 70_000, " \n\t\u3000\xa0\r" * 12_000]
    for run in mixes:
        for text in (run, f"a{run}", f"a{run}b", f"a.{run}\nb c", f"{run}'s{run}12 {run}"):
            assert byte_bpe.encode_text(encoding, text).tolist() == encoding.encode_ordinary(text)
    texts = [" " * 2_000_000, "x" + "\n" * 2_000_000 + "y", "a b" + " \n" * 1_000_000 + " z z"]
    for row in byte_bpe.encode_and_decode(documents(spark, texts), path).collect():
        assert row.decoded.decode() == texts[row.doc_id] and 0 < len(row.ids) <= 4 * len(texts[row.doc_id])


def test_long_texts_are_cut_only_where_the_tokenizer_splits():
    assert list(byte_bpe.safe_parts(" a a a a!\x1c! b", 8)) == [" a a a a!\x1c!", " b"]


def test_packing_keeps_every_token(spark):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [" ".join(prose(i, 7 * i * i % 900)) + " Don't  STOP, naïve 12" for i in range(200)] + [" ".join(prose(5, 9_000))]
    rows = packing.pack_documents(documents(spark, texts), path, max_tokens=512).orderBy("sequence_id", "offset").collect()
    ids = [packing.load_tokenizer(path).encode(text, add_special_tokens=False).ids + [1] for text in texts]
    ends = {}
    for row in rows:
        own = ids[row.doc_id][row.start: row.start + row.length]
        assert row.length == len(own) and row.start == 512 * row.piece
        assert row.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    total = sum(map(len, ids))
    assert sum(ends.values()) == total and max(ends.values()) <= 512
    assert len(ends) <= 1.05 * total / 512 + 1
    assert packing.pack_documents(odd_documents(spark), path).where("piece = 0").count() == 9
    assert packing.pack_documents(documents(spark, ["a"]).limit(0), path).count() == 0


def test_globs_match_whole_texts():
    patterns = ["*casino**", "*.example.net/en/**", "a*b", "**", "x" * 70 + "*", "*.org/*"]
    texts = [".my-casino.com/x", ".a.example.net/en/1/2", ".casin.com/casino", "ab", "a/b", "aXYb", "", "x" * 75, ".b.org/q", ".b.org/q/r"]
    found = url_rules.GlobAutomaton(patterns).matches(texts)
    for text, row in zip(texts, found):
        for pattern, hit in zip(patterns, row):
            # A single star stops at a slash: compare part by part where no double star is left.
            if "**" in pattern:
                want = fnmatchcase(text, pattern) and (pattern != "*casino**" or "casino" in text.split("/")[0])
            else:
                parts, own = pattern.split("/"), text.split("/")
                want = len(parts) == len(own) and all(map(fnmatchcase, own, parts))
            assert hit == want, (text, pattern)


def test_url_verdicts(spark):
    urls = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://other.net/": ("other.net", "/", "net/", "block"),
        "https://other.net?q": ("other.net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://m.casino-win.example.com/en/1#t": ("m.casino-win.example.com", "/en/1", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "h") for i, url in enumerate(urls)], "page_id long, url string, host string")
    rows = url_rules.judge_urls(pages).orderBy("page_id").collect()
    assert [tuple(row)[1:] for row in rows] == list(urls.values())
