"""Token files: exact round trips against the tokenizer itself, and selection in compressed sequences."""

import io
import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shoplake.llm import packing, token_files
from tests.llm.test_tokens import tokenizer_file
from tests.llm.texts import documents, odd_documents, prose


def test_selection_equals_the_sequence():
    rng = random.Random(2)
    for size, last in ((0, 0), (1, 0), (1, 2**64 - 1), (9, 3), (5_000, 10**6), (5_000, 2**63), (3_000, 40), (700, 699)):
        values = np.array(sorted(rng.randint(0, last) for _ in range(size)), np.uint64)
        coded = token_files.EliasFano.encode(values, last)
        ranks = np.array(rng.choices(range(size), k=size) if size else [], np.int64)
        assert (token_files.EliasFano(coded, size, last).select(ranks) == values[ranks]).all()
    # A thousand documents of about a thousand ids take 12 bits each, and half a bit for the directory.
    assert len(token_files.EliasFano.encode(np.arange(1, 1001) * 1000, 10**6)) < 1000 * 13.5 / 8


def test_one_file_gives_any_document():
    ids, counts = np.arange(100, dtype="<u2"), np.array([1, 60, 1, 38])
    file = token_files.TokenFile(token_files.file_content(ids, counts, pa.array([None, -2**63, 5, 2**63 - 1])) + b"\n")
    assert [file.document(i).tolist() for i in range(4)] == [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert file.doc_ids().to_pylist() == [None, -2**63, 5, 2**63 - 1]


def test_files_give_back_every_token(spark, tmp_path):
    name = tokenizer_file("byte_bpe_50k.json")
    tokenizer = packing.load_tokenizer(name)
    rng = random.Random(3)
    pieces = ["a", "It's", "'s", "12", "é", "…", "日本", "🙂", "<|endoftext|>", " ", "  ", "\n", "\t", "\r\n", "\xa0", "　", " ", "\x1c", "\x85", "\0"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(400)] + [" ".join(prose(1, 30_000)), "", None]
    docs = documents(spark, texts, first=-5).repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "t"), name, task_bytes=50_000, file_ids=2_000)
    start, rows = 0, token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(-5, len(texts) - 5))
    for row, text in zip(rows, texts, strict=True):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert np.frombuffer(row.ids, "<u4").tolist() == want, repr(text)
        assert (row.start, row.n_ids) == (start, len(want))
        start += len(want)


def test_waiting_ids_do_not_keep_the_texts():
    stored = io.BytesIO()
    batch = pa.record_batch({"id": pa.array(range(1000)), "text": pa.array(["x" * 10_000] * 1000)})
    with pa.ipc.new_stream(stored, batch.schema) as stream:
        stream.write_batch(batch)
    del batch
    before = pa.total_allocated_bytes()
    reader = pa.ipc.open_stream(io.BytesIO(stored.getvalue()))
    read = reader.read_next_batch()
    ids = token_files.own_ids(read.column("id"), 10, 900)
    del read, reader
    assert ids.to_pylist() == list(range(10, 910))
    assert pa.total_allocated_bytes() - before < 100_000


def test_odd_rows_and_an_empty_table(spark, tmp_path):
    name = tokenizer_file("byte_bpe_50k.json")
    docs = odd_documents(spark).union(documents(spark, [" " * 2_000_000 + "x"], 9))
    token_files.write_token_files(docs, str(tmp_path / "odd"), name)
    found = token_files.read_token_files(spark, str(tmp_path / "odd"))
    rows = found.orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 4, 5, 6, 7, 9] and rows[1].n_ids == rows[2].n_ids == 1
    assert found.agg(F.sum("n_ids")).first()[0] == rows[-1].start + rows[-1].n_ids
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), name)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_a_tokenizer_starts_no_threads_of_its_own():
    packing.load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"
