"""Quality counts against a plain version, and boilerplate lines across documents. All texts are invented."""

from __future__ import annotations

import random
import re
from collections import Counter

from corec.llm.quality import apply_rules, judge, repeated_words, text_statistics
from tests.llm.odd_rows import ODD, documents


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_the_plain_version():
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "b ", "c#", " ", "\n", "\t", "é", "<x> ", " ", "a b c\n"], k=rng.randint(0, 40)))
        assert text_statistics(text)[:5] == plain(text), text
    assert repeated_words(list(range(10)) + list(range(3))) == 6


def words(seed, count):
    return " ".join(f"w{random.Random(f'{seed}{i}').randrange(10**6)}" for i in range(count))


def test_boilerplate_goes_and_copied_documents_stay(spark):
    menu = "\n".join(words(f"menu{k}", 15) for k in range(12))
    rows = [(i, f"{menu}\n{words(i, 100)}") for i in range(40)]                         # a third of their words is their own
    rows += [(100 + i, f"{menu}\n{words(i, 9)}") for i in range(10)]                    # little but boilerplate
    rows += [(200 + i, "\n".join(words(f"copy{k}", 20) for k in range(6))) for i in range(60)]  # copies of one text
    kept = {r["doc_id"]: r["text"] for r in apply_rules(documents(spark, rows)).collect()}
    assert set(kept) == {*range(40), *range(200, 260)}
    assert kept[3] == words(3, 100) and kept[200] == rows[50][1]


def test_long_boilerplate_stays_in_one_document(spark):
    notice = words("notice", 60)
    rows = [(i, f"{notice}\n{words(i, 100)}") for i in range(30)]             # most of their words are their own
    rows += [(100 + i, f"{notice}\n{words(i + 100, 9)}") for i in range(10)]  # little but the notice
    kept = {r["doc_id"]: r["text"] for r in apply_rules(documents(spark, rows)).collect()}
    assert kept == {0: rows[0][1], **{i: words(i, 100) for i in range(1, 30)}}


def test_odd_documents(spark):
    docs = documents(spark, ODD)
    judged = judge(docs).collect()
    assert len(judged) == len(ODD)
    assert all(r["base_failed"] and not r["kept"] for r in judged)
    assert apply_rules(docs).columns == docs.columns and apply_rules(docs).count() == 0
    assert judge(documents(spark, [])).count() == 0
