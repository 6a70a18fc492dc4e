"""Find personal data in texts: fixed formats, and further spans that boosted trees accept.

E-mail addresses, IP addresses, card numbers and international phone numbers in their
usual formats are always reported. Beyond them, generators with high recall propose
overlapping spans: national phone numbers, identity and bank account numbers, and
addresses spelled out as "name at host dot com". Boosted trees score each proposal by its
format and by the words before it. A threshold for each kind, calibrated on held-out
examples, decides; where accepted spans overlap, the one with the best score is reported.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from corec.llm.boosting import BoostedTrees, threshold_for
from corec.llm.rows import map_rows
from corec.llm.spans import SPANS_SCHEMA, Taken, in_order

KINDS = ("email", "ip", "card", "phone", "spelled_email", "local_phone", "identity", "account")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: A run of digits that starts no address is taken as a whole, which keeps the scan linear.
IP = re.compile(r"[0-9]++(?:(\.[0-9]++\.[0-9]++\.[0-9]++))?+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def email_spans(text: str) -> list[tuple]:
    """Addresses, leftmost first. Each starts where the run of name characters before its @
    starts, or where the address before it ends."""
    found, free = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > free and LOCAL_PART.match(text[start - 1]):
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end(), True))
            free = m.end()
    return found


def given_spans(text: str) -> list[tuple]:
    """Spans of the four fixed formats."""
    found = email_spans(text) if "@" in text else []
    if "." in text and DIGIT.search(text):
        found += [("ip", m.start(), m.end(), True) for m in IP.finditer(text)
                  if m[1] and all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end(), True))
    if "+" in text:
        found += [("phone", m.start(), m.end(), True) for m in PHONE.finditer(text)
                  if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return found


# ---- proposals and their features ----------------------------------------------------

_DOT = r"(?: (?:dot|DOT) | ?[\[(] ?(?:dot|DOT) ?[\])] ?)"
GENERATORS = (
    ("spelled_email", re.compile(rf"\b[A-Za-z][A-Za-z0-9._-]{{0,40}}(?:{_DOT}[A-Za-z0-9_-]{{1,40}}){{0,3}} ?[\[(]? ?(?:at|AT) ?[\])]? ?[A-Za-z0-9-]{{1,40}}"
                                 rf"(?:{_DOT}[A-Za-z0-9-]{{1,40}}){{0,4}} ?[\[(]? ?(?:dot|DOT) ?[\])]? ?[A-Za-z]{{2,10}}\b")),
    ("local_phone", re.compile(r"(?<![\w.+-])[(]?[0-9]{2,5}[)]?(?:[ ./-]?[0-9]{2,5}){1,4}(?![\w-])")),
    ("local_phone", re.compile(r"(?<![0-9])0[0-9]{8,11}(?![0-9])")),
    ("identity", re.compile(r"(?<![\w-])[0-9]{3}[- ][0-9]{2}[- ][0-9]{4}(?![\w-])")),
    ("account", re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")),
)
SPELLED_HINT = re.compile(r"\bdot\b|\bDOT\b")
CONTEXTS = (
    re.compile(r"\b(?:phone|tel|telephone|call|fax|mobile|cell|ring|sms|whatsapp)\b", re.I),
    re.compile(r"\b(?:ssn|social|security|passport|identity|taxpayer)\b", re.I),
    re.compile(r"\b(?:iban|account|bank|transfer|deposit)\b", re.I),
    re.compile(r"\b(?:mail|e-mail|email|write|contact|reach|address)\b", re.I),
    re.compile(r"\b(?:order|isbn|issn|page|pages|version|item|invoice|year|years|since|between|from|room|figure|table)\b", re.I),
    re.compile(r"[$€£%#=]\s*$"),
)
DATE = re.compile(r"(?:1[6-9]|20)\d\d[-/. ](?:0?[1-9]|1[0-2])[-/. ](?:[0-2]?\d|3[01])|(?:[0-2]?\d|3[01])[-/. ](?:0?[1-9]|1[0-2])[-/. ](?:(?:1[6-9]|20)\d\d|\d\d)")
YEARS = re.compile(r"(?:1[6-9]|20)\d\d[- /](?:(?:1[6-9]|20)\d\d|\d\d)")


def account_check(text: str) -> bool:
    """Whether the two check digits of an international bank account number fit."""
    joined = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in joined[4:] + joined[:4])) % 97 == 1


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a proposed span and what stands before it."""
    span, before = text[start:end], text[max(0, start - 32):start]
    groups = [len(g) for g in re.findall(r"[0-9]+", span)]
    return [KINDS.index(kind), end - start, sum(groups), len(groups), max(groups, default=0), min(groups, default=0),
            span.count("-"), span.count(" "), span.count("."), span.count("/"), span.count("(") + span.count("["),
            span.startswith("0"), bool(DATE.fullmatch(span)), bool(YEARS.fullmatch(span)),
            kind == "account" and account_check(span), text[end:end + 1] in tuple("%$€£"),
            *(bool(context.search(before)) for context in CONTEXTS)]


def proposals(text: str) -> list[tuple]:
    """Every (kind, start, end) that a generator proposes; they may overlap."""
    found = []
    for kind, pattern in GENERATORS:
        if kind != "spelled_email" or SPELLED_HINT.search(text):
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text)]
    return found


# ---- training examples ---------------------------------------------------------------

# All names, numbers and addresses below are made up from random characters.
_OPENINGS = {
    "local_phone": ("call me on ", "phone: ", "tel ", "fax ", "mobile ", "ring us at ", "telephone number "),
    "identity": ("ssn ", "social security number ", "identity no. ", "SSN: "),
    "account": ("iban ", "bank account ", "transfer to ", "account: ", ""),
    "spelled_email": ("write to ", "mail ", "contact ", "reach me: ", ""),
}
_HARMLESS_OPENINGS = ("order ", "isbn ", "pages ", "version ", "in the years ", "item ", "see table ", "of $", "costs ", "from ", "", "and ", "the ")


def _filled(rng: random.Random, shape: str) -> str:
    """A shape with # replaced by digits, A by capitals and a by small letters."""
    pools = {"#": "0123456789", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "a": "abcdefghijklmnopqrstuvwxyz"}
    return "".join(rng.choice(pools[c]) if c in pools else c for c in shape)


def _bank_account(rng: random.Random) -> str:
    body, country = _filled(rng, "#" * rng.choice((12, 14, 18, 20))), _filled(rng, "AA")
    check = 98 - int("".join(str(int(c, 36)) for c in body + country + "00")) % 97
    joined = f"{country}{check:02d}{body}"
    return joined if rng.random() < 0.5 else " ".join(joined[i:i + 4] for i in range(0, len(joined), 4))


def examples(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and truth of ``count`` made-up sentences, half of them with personal data."""
    rng = random.Random(seed)
    phones = ("(###) ###-####", "###-###-####", "0## #### ####", "0### ######", "0#########", "###.###.####", "0##/#######", "0# ## ## ## ##")
    harmless = ("20##-0#-1#", "1#.0#.20##", "19##-20##", "###-###", "## ###", "#### ####", "###-#-##-######-#", "### ### ###", "####/##",
                "##.##.##", "#########", "AA## AAAA AAAA", "### ## ####", "## ## ##", "####-####", "#######", "##-##", "###.###.###")
    rows, truth = [], []
    while len(rows) < count:
        real = rng.random() < 0.5
        kind = rng.choice(tuple(_OPENINGS))
        if not real:
            opening, body = rng.choice(_HARMLESS_OPENINGS), _filled(rng, rng.choice(harmless))
            if kind == "spelled_email":
                body = _filled(rng, f"{'a' * rng.randint(2, 8)} at {rng.choice(('the', 'a', 'one', 'aaaa'))} dot {rng.choice(('on', 'in', 'and', 'of'))}")
        else:
            opening = rng.choice(_OPENINGS[kind])
            body = (_bank_account(rng) if kind == "account" else _filled(rng, "###-##-####") if kind == "identity"
                    else _filled(rng, rng.choice(phones)) if kind == "local_phone"
                    else _spelled_email(rng))
        text = f"{_filled(rng, 'aaa aaaa ')}{opening}{body}{rng.choice((' ', '.', ', ', '%' if not real else ' '))}{_filled(rng, 'aaaa')}"
        at = text.index(body, 9 + len(opening))
        for found, start, end in proposals(text):
            whole = start <= at and at + len(body) <= end
            rows.append(features(text, found, start, end))
            truth.append(real and found == kind and whole)
    return np.array(rows[:count], dtype=np.float64), np.array(truth[:count], dtype=np.float64)


def _spelled_email(rng: random.Random) -> str:
    """An address in words, with one or two parts before 'at' and two to four after it."""
    at, dot = rng.choice((" at ", " [at] ", " (at) ")), rng.choice((" dot ", " [dot] "))
    parts = lambda most: [_filled(rng, "a" * rng.randint(2, 9)) for _ in range(rng.choice((1, 1, most)))]
    return dot.join(parts(2)) + at + dot.join([*parts(rng.randint(2, 3)), rng.choice(("com", "org", "net", "de", "edu"))])


@lru_cache(maxsize=1)
def trained_model(count: int = 6000, precision: float = 0.995) -> tuple[BoostedTrees, dict[str, float]]:
    """The trees and the threshold of each kind, from ``count`` examples and as many held out."""
    trees = BoostedTrees().fit(*examples(count, seed=1))
    held_out, truth = examples(count, seed=2)
    scores = trees.score(held_out)
    limits = {}
    for kind in KINDS[4:]:
        own = held_out[:, 0] == KINDS.index(kind)
        limits[kind] = max(0.5, threshold_for(scores[own], truth[own], precision))
    return trees, limits


def personal_spans(text: str | None, model: tuple[BoostedTrees, dict[str, float]]) -> list[tuple]:
    """All personal data of one text as (kind, start, end, given) in code points, by start."""
    if not text or not (DIGIT.search(text) or "@" in text or SPELLED_HINT.search(text)):
        return []
    found = given_spans(text)
    taken = Taken(found)
    proposed = [p for p in proposals(text) if taken.free(p[1], p[2])]
    if proposed:
        trees, limits = model
        scores = trees.score(np.array([features(text, *p) for p in proposed], dtype=np.float64))
        accepted = sorted((-score, p) for score, p in zip(scores.tolist(), proposed, strict=True) if score >= limits[p[0]])
        end_of: dict[int, int] = {}
        for _, (kind, start, end) in accepted:  # a position belongs to the best span that holds it
            if not any(i in end_of for i in range(start, end)):
                end_of.update(dict.fromkeys(range(start, end), end))
                found.append((kind, start, end, False))
    return in_order(found, KINDS)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array that is empty where nothing is found.

    A null text counts as empty. Repeated rows give repeated results, rows without an id
    keep their null id, and other columns are ignored whatever their names.
    """
    model = trained_model()
    return map_rows(docs.select(docs[id_col].cast("long"), text_col),
                    lambda: lambda doc_id, text: (doc_id, personal_spans(text, model)),
                    f"doc_id long, spans {SPANS_SCHEMA}")
