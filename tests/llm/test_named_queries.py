"""What the named text queries and the pipeline's stages return, by value, for a small made-up table."""

import hashlib
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoplake.llm import queries
from tests.llm.texts import edited, prose

BASE = prose(1, 200, 5_000)
PASSAGE = " ".join(prose(2, 55, 5_000))
TEXTS = {
    1: " ".join(BASE),
    2: " ".join(edited(BASE, 3, 2)),
    4: "Opening words.\n" + PASSAGE + " " + " ".join(prose(4, 30)),
    5: " ".join(prose(5, 40)) + "\n" + PASSAGE + " closing  words",
    7: "Write to ann.example@mail.test or call +44 20 7946 0958 from 10.0.0.7, née Zoë",
    8: None,
    9: "",
    11: " ".join(BASE),
}


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def by_id(frame):
    rows = frame.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows) and set(found) == set(TEXTS)
    return found


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, text, "en", "web", None if text is None else len(text)) for i, text in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_byte_level_round_trip(spark, folder):
    for i, row in by_id(queries.byte_bpe_round_trip(spark, folder)).items():
        assert row.decoded_sha256 == sha(TEXTS[i] or "")
        assert (row.n_tokens == 0) == (not TEXTS[i]) and (row.n_tokens > 0 or row.ids_sha256 == sha(""))


def test_token_files(spark, folder):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    found, start = by_id(queries.token_file_documents(spark, folder)), 0
    for i in sorted(TEXTS):
        ids = np.array([*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[i])[:4] == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_groups_and_passages(spark, folder):
    groups = by_id(queries.near_duplicates_of_documents(spark, folder))
    assert {i: r.component_id for i, r in groups.items()} == {i: 1 if i in (1, 2, 11) else i for i in TEXTS}
    assert [groups[i].n_shingles for i in (1, 7, 8, 9)] == [196, len(TEXTS[7].split()) - 4, 0, 0]
    passages = by_id(queries.repeated_passages(spark, folder))
    cut = " ".join([*prose(5, 40), "closing", "words"])
    assert tuple(passages[5])[:4] == (5, 97, 55, sha(cut))
    assert tuple(passages[11])[:4] == (11, 200, 200, sha(""))
    for i in (1, 4, 7, 8, 9):
        kept = " ".join(re.findall(r"[^\x20\x09-\x0D]+", TEXTS[i] or ""))
        assert (passages[i].n_removed, passages[i].kept_sha256) == (0, sha(kept))


def test_personal_data(spark, folder):
    found = by_id(queries.personal_data(spark, folder))
    spans = ",".join(f"{kind}:{TEXTS[7].index(x)}:{TEXTS[7].index(x) + len(x)}" for kind, x in
                     [("email", "ann.example@mail.test"), ("phone", "+44 20 7946 0958"), ("ip", "10.0.0.7")])
    row = found[7]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone, row.base_sha256) == (1, 1, 0, 1, sha(spans))
    assert all(found[i].base_sha256 == sha("") and found[i].spans == "" for i in TEXTS if i != 7)


def test_fingerprints_of_edits(spark, folder):
    found, order = by_id(queries.document_fingerprints(spark, folder)), sorted(TEXTS)
    for i, following in zip(order, order[1:] + order[:1]):
        text, other = TEXTS[i] or "", TEXTS[following] or ""
        half = len(text) // 2
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), sha(text[: len(text) - half] + other[:half]))
    assert found[1].fingerprint == found[11].fingerprint and found[11].near_next == 1.0 and found[2].near_next == 0.0


def test_pipeline_stages(spark, folder):
    docs = queries.read(spark, folder, "documents")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 7, 8, 9]
    cut = {r.doc_id: r for r in corpus_pipeline.remove_repeated_passages(spark, docs, folder).collect()}
    assert sorted(cut) == [1, 2, 4, 5, 7, 8, 9]  # nothing is left of the exact copy
    assert PASSAGE in cut[4].text and PASSAGE not in cut[5].text and cut[5].n_chars == len(cut[5].text)
    clean = {r.doc_id: r.text for r in corpus_pipeline.remove_personal_data(spark, docs, folder).collect()}
    assert not re.search(r"ann\.example|7946|10\.0\.0\.7", clean[7]) and clean[7].startswith("Write to ")
    assert {i: clean[i] for i in TEXTS if i != 7} == {i: text for i, text in TEXTS.items() if i != 7}
    packed = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == set(TEXTS) and len({r.sequence_id for r in packed}) == 1
    assert all(r.columns == docs.columns for r in (kept, corpus_pipeline.remove_personal_data(spark, docs, folder)))
