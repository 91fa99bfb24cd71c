"""Quality rules, fingerprints and personal data against brute force."""

import random
import re
from collections import Counter

from shoplake.llm import fingerprints, pii, quality_rules
from tests.llm.texts import documents, odd_documents, prose


def test_statistics_equal_brute_force(spark):
    texts = ["a b c a b c d\na b\n\na b\n  \n", "# | x\x0by\x0cz!?", "one two", " ".join(prose(1, 3_000, 12)), "the " * 90]
    found = quality_rules.text_statistics(documents(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    assert quality_rules.text_statistics(odd_documents(spark)).count() == 9


def test_rules_learn_what_marks_bad_texts(spark):
    rng = random.Random(3)
    texts = [" ".join(w + "#" * (i % 5 == 0) for w in prose(i, rng.randrange(60, 200))) for i in range(400)]
    stats = quality_rules.text_statistics(documents(spark, texts)).withColumn("quality", quality_rules.F.expr("int(doc_id % 5 != 0)"))
    rules = quality_rules.learn_rules(stats)
    assert rules and "symbol_share" in str(rules[0][0])
    assert stats.where(quality_rules.keeps(rules) != (quality_rules.F.col("quality") == 1)).count() == 0
    assert quality_rules.learn_rules(stats.limit(0)) == []


def test_rules_learn_rare_bad_texts(spark):
    # One text in a hundred is bad, by its symbols alone; their number varies among the good ones too.
    marks = [60 if i % 100 == 0 else i % 50 for i in range(3_000)]
    texts = [" ".join(w + "#x"[k >= marks[i]] for k, w in enumerate(prose(i, 60))) for i in range(3_000)]
    stats = quality_rules.text_statistics(documents(spark, texts)).withColumn("quality", quality_rules.F.expr("int(doc_id % 100 != 0)"))
    rules = quality_rules.learn_rules(stats)
    dropped = {row.doc_id for row in stats.where(~quality_rules.keeps(rules)).collect()}
    assert len(dropped) >= 28 and all(i % 100 == 0 for i in dropped)


def test_fingerprints(spark):
    texts = [" ".join(prose(i, 120)) for i in range(30)] + ["short", "", " ".join(prose(0, 120))]
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        after, half = texts[(i + 1) % len(texts)], len(text) // 2
        assert rows[i].edited == text[: len(text) - half] + after[:half] and rows[i].n_chars == len(text)
    assert rows[0].fingerprint == rows[32].fingerprint and rows[32].near_next == 1.0
    assert all(rows[i].near_edited > 0.15 > rows[i].near_next for i in range(30))
    assert fingerprints.fingerprint_edits(odd_documents(spark)).count() == 9
    assert fingerprints.fingerprint_edits(documents(spark, ["a"]).limit(0)).count() == 0


def plain_entities(text):
    """The same entities by plain patterns, slow on long runs."""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) < 256 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(x) for x in m[0] if x.isdigit()][::-1]
        if 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else (2 * d - 9 * (d > 4)) for i, d in enumerate(digits)) % 10 == 0:
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= sum(x.isdigit() for x in m[0]) <= 15]
    return sorted(spans)


def test_entities_equal_plain_patterns():
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choice("a@.1+- 4(25x9@..") for _ in range(rng.randrange(40)))
        assert [tuple(x) for x in pii.find_entities(text)] == plain_entities(text), text


def test_a_name_that_discloses_an_email_goes(spark):
    # Invented person and address.
    texts = [f"{' '.join(prose(i, 9))} Zorblatt {chr(97 + i) * 3} zorb@mail.example.com {' '.join(prose(50 + i, 9))}" for i in range(5)]
    texts += ["Later Zorblatt left.", "nothing private here", "é card 4111 1111 1111 1111 é"]
    rows = pii.find_personal_data(documents(spark, texts), clean=True).orderBy("doc_id").collect()
    assert all([x.kind for x in row.spans] == ["term", "email"] for row in rows[:5])
    assert "[email]" in rows[0].clean_text and "Zorblatt" not in rows[0].clean_text
    assert [row.clean_text for row in rows[5:]] == ["Later  left.", texts[6], "é card [card] é"]
    assert pii.find_personal_data(odd_documents(spark)).count() == 9


def test_copies_do_not_hide_a_disclosing_name(spark):
    # Invented person and address.
    texts = [f"{' '.join(prose(i, 9))} Zorblatt {chr(97 + i) * 3} zorb@mail.example.com {' '.join(prose(50 + i, 9))}" for i in range(10)]
    texts += [texts[0]] * 60 + ["Later Zorblatt left."] * 60
    rows = pii.find_personal_data(documents(spark, texts), clean=True).collect()
    assert len(rows) == 130 and not any("Zorblatt" in row.clean_text for row in rows)
    # A word that is mostly elsewhere stays, however often one meeting is copied.
    letters = str.maketrans("0123456789", "abcdefghij")
    texts = [text.replace("Zorblatt", "harbour") for text in texts]
    texts += [f"{' '.join(prose(i, 9))} harbour".translate(letters) for i in range(200, 220)]
    assert all("harbour" in row.clean_text for row in pii.find_personal_data(documents(spark, texts), clean=True).collect())
