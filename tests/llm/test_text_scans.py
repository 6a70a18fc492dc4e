"""Personal data and secrets against plain regular expressions, on generated texts."""

from __future__ import annotations

import random
import re
from string import ascii_letters, ascii_lowercase, digits

import numpy as np
import pytest

from corec.llm.boosting import BoostedTrees
from corec.llm.personal_data import KINDS, examples, find_personal_data, personal_spans, trained_model
from corec.llm.secret_scan import find_secrets, looks_random, secret_spans, window_entropies
from tests.llm.odd_rows import ODD, documents


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0


def plain_personal(text):
    found = [("email", *m.span(), True) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span(), True) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span(), True))
    found += [("phone", *m.span(), True) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def plain_secrets(text):
    words = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_key", "apikey"))
    found = [("assign", *m.span(), True) for m in re.finditer(rf"""({words})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [("access", *m.span(), True) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [("hex", *m.span(), True) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


# Pieces of invented addresses, numbers and credentials.
PERSONAL = ["a", "b.", "@", ".", "1", "25", "255", "256", " ", "-", "+", "(", ")", "é", "4111 1111 1111 1111", "x_", "9.9", "\n"]
SECRET = ["password", "TOKEN", "api_key", "apikey", " ", "=", ":", '"', "AKIA", "ABCD1234", "0123abcdef", "deadbeef", "é", "\n", "ſecret", "."]


@pytest.mark.parametrize(("pieces", "scan", "plain"), [
    (PERSONAL, lambda t: personal_spans(t, trained_model()), plain_personal), (SECRET, secret_spans, plain_secrets)])
def test_fixed_formats_equal_plain_patterns(pieces, scan, plain):
    rng = random.Random(3)
    for _ in range(8000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 22)))
        assert sorted(s for s in scan(text) if s[3]) == plain(text), text


def test_model_finds_unseen_personal_data_and_leaves_other_numbers():
    x, truth = examples(3000, seed=99)
    trees, limits = trained_model()
    accepted = trees.score(x) >= [limits[KINDS[int(kind)]] for kind in x[:, 0]]
    assert truth[accepted].mean() > 0.98 and accepted[truth == 1].mean() > 0.95
    added = {s[0] for s in personal_spans("ssn 123-45-6789, write to bob at mail dot com, phone: (212) 555-0100", trained_model())}
    assert added == {"identity", "spelled_email", "local_phone"}
    assert not personal_spans("isbn 978-3-16-148410-0 of 2021-03-04, pages 100-120", trained_model())


def test_trees_learn_a_rule_of_two_features():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    assert ((BoostedTrees().fit(x, y).score(x) > 0.5) == y).mean() > 0.95


def test_entropy_is_that_of_each_window():
    text = "aaaabbbbccccddddabcdabcd"
    for start, entropy in enumerate(window_entropies(text, 8)):
        shares = np.unique(list(text[start:start + 8]), return_counts=True)[1] / 8
        assert entropy == pytest.approx(-(shares * np.log2(shares)).sum())


def test_random_strings_are_added_and_harmless_ones_are_not():
    assert [s[0] for s in secret_spans("key zX9kQ2mT7vB4nR8sW1pL6dF3 end")] == ["random"]
    assert not secret_spans("123e4567-e89b-12d3-a456-426614174000 some_long_snake_case_name_1 2021-01-01-2022-02-02-1")


@pytest.mark.parametrize(("symbols", "least"), [
    (ascii_lowercase + digits, 0.97), (ascii_letters + digits, 0.97), (ascii_letters + digits + "+/", 0.96), ("0123456789ABCDEF", 0.97), (ascii_letters, 0.87)])
def test_most_random_strings_of_each_class_and_length_are_found(symbols, least):
    rng = random.Random(12)  # the keys are made up for the test
    for length in (20, 24, 32):
        keys = ["".join(rng.choices(symbols, k=length)) for _ in range(2000)]
        assert sum(map(looks_random, keys)) >= least * len(keys), length


def test_names_and_paths_are_no_secrets():
    rng = random.Random(13)
    words = ("the user account settings page shows every order with its date and total price while search results list number of items in "
             "store please read our privacy notice before you continue reading about travel garden kitchen history music science").split()
    styles = ["_".join, "-".join, "/".join, lambda w: "".join(x.title() for x in w), lambda w: "-".join(w) + f"-{rng.randrange(10000)}"]
    names = [rng.choice(styles)(rng.choices(words, k=rng.randint(5, 8))) for _ in range(3000)]
    assert sum(map(looks_random, names)) <= 0.01 * len(names)


@pytest.mark.parametrize("find", [find_personal_data, find_secrets])
def test_odd_documents(spark, find):
    got = find(documents(spark, ODD)).collect()
    assert len(got) == len(ODD) and all(row["spans"] == [] for row in got)
    assert find(documents(spark, [])).count() == 0


def test_spelled_addresses_are_marked_whole():
    # All addresses are made up.
    model = trained_model()
    for address in ("jane at cs dot uni dot edu", "jane dot doe at example dot com", "jane dot doe (at) mail [dot] example [dot] org", "jane at example dot com"):
        text = f"please write to {address}, thanks"
        assert [text[start:end] for kind, start, end, _ in personal_spans(text, model) if kind == "spelled_email"] == [address]


def test_placeholder_words_excuse_only_their_own_part():
    key = "q7Zk2VbT9xLm4RwP8sHd6NcY"  # made up
    for path in ("example", "sample", "examples/xxxxx"):
        text = f"see host/{path}/{key} there"
        assert [kind for kind, *_ in secret_spans(text)] == ["random"]
    assert secret_spans(f"see {key[:12]}EXAMPLE{key[12:]} there") == []
