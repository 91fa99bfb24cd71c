"""Near-duplicate groups and repeated passages against brute force."""

import re

import numpy as np
import pyarrow as pa

from shoplake.llm.near_duplicates import SHINGLE_BYTES, drop_near_duplicates, near_duplicate_groups, packed, unpacked
from shoplake.llm.substring_dedup import remove_repeats
from tests.llm.texts import documents, edited, odd_documents, prose


def mixed_texts():
    texts = []
    for group in range(12):
        base = prose(group, 30 + 90 * group)
        texts += [" ".join(edited(base, 100 * group + i, i * len(base) // 60)) for i in range(7)]
    base = prose(99, 220)
    texts += [" ".join(edited(base, 5000 + i, 1 + i % 9)) for i in range(40)]  # one larger group
    passage = " ".join(prose(77, 60))
    texts += [" ".join(prose(900 + i, 100)) + "\n" + passage + " " + " ".join(prose(950 + i, 40 * i)) for i in range(12)]
    return [*texts, texts[3], texts[3].upper(), "four short words here", "Four short words here", "ab " * 130, "ab " * 130]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_groups_equal_all_pairs(spark):
    texts = mixed_texts()
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_a_set_is_sent_in_two_thirds_of_its_bytes():
    shingles = np.unique(np.random.default_rng(1).integers(0, 2**64, 2_000, np.uint64))
    high = shingles >> np.uint64(64 - 8 * SHINGLE_BYTES)
    sent = packed(np.diff(high, prepend=np.uint64(0)), SHINGLE_BYTES)
    assert (np.cumsum(unpacked(sent, SHINGLE_BYTES), dtype=np.uint64) == high).all()
    assert len(pa.compress(sent, "lz4", asbytes=True)) < shingles.nbytes * 2 / 3


def test_a_copy_apart_from_a_large_group_is_linked_by_the_original(spark):
    # Each copy changes another part of the original, the one in the other partition its end.
    base = prose(15, 300, 5_000)
    copies = [" ".join([*base[:2 * i], *prose(100 + i, 36, 5_000), *base[2 * i + 36:]]) for i in range(110)]
    apart = " ".join([*base[:-38], *prose(16, 38, 5_000)])
    sets = [shingles(text) for text in (apart, " ".join(base), *copies)]
    alike = [100 * len(sets[0] & other) / len(sets[0] | other) for other in sets]
    assert alike[1] >= 75 > max(alike[2:])
    docs = documents(spark, [" ".join(base), *copies]).coalesce(1).union(documents(spark, [apart], 200).repartition(2))
    assert docs.rdd.getNumPartitions() == 3
    assert {r.component_id for r in near_duplicate_groups(docs).collect()} == {0}


def test_texts_are_shuffled_once_when_duplicates_are_dropped(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as with more documents than can be sent to every task
    try:
        left = drop_near_duplicates(documents(spark, mixed_texts()[:9]))
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan[: plan.index("SortMergeJoin")]
    finally:
        spark.conf.set(name, before)


def test_repeats_equal_brute_force(spark):
    texts = mixed_texts()
    first, want = {}, {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone[k:k + 50] = [True] * 50
        want[i] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    found = remove_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text.split()) for r in found} == want


def test_odd_rows(spark):
    docs = odd_documents(spark)
    groups = near_duplicate_groups(docs).collect()
    assert len(groups) == 9
    assert {r.doc_id: r.n_shingles for r in groups if r.doc_id in (1, 2, 3, 4)} == {1: 0, 2: 0, 3: 0, 4: 1}
    assert drop_near_duplicates(docs).count() == 8
    kept = remove_repeats(docs, keep=("ids",)).collect()
    assert len(kept) == 9 and all(r.n_removed == 0 and r.ids == "y" for r in kept)
    empty = docs.limit(0)
    assert near_duplicate_groups(empty).count() == 0 and remove_repeats(empty).count() == 0
