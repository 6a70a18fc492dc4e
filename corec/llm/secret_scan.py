"""Find secrets in texts: fixed formats, and strings whose characters look random.

Three formats are always reported: an assignment to a name such as ``password`` or
``api_key``, an access key that starts with AKIA, and a long run of hex digits. Beyond
them, a window slides over every long string of key-like characters. The Shannon entropy
of the window is kept up to date by adding the character that enters and removing the one
that leaves. Each character class has its own threshold, since sixteen symbols cannot
reach the entropy of sixty-four. Names and paths reach it too, but most of their letter pairs
are those of words, so such windows are passed over, as are well-known harmless shapes.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

from pyspark.sql import DataFrame

from corec.llm.rows import map_rows
from corec.llm.spans import SPANS_SCHEMA, Taken, in_order

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
#: Least entropy in bits of a window of twenty characters, for each character class. Of random
#: strings of that length with letters and digits, 99 % reach it.
THRESHOLDS = {"hex": 2.87, "one_case": 3.38, "mixed": 3.64}
#: Letter pairs that are frequent in English, French, German or Spanish text or in program code: a first letter, then all second ones.
WORD_PAIRS = frozenset(group[0] + second for group in (
    "aabcdeilmnoprstu baelo caehiklot daeiotu eabcdefhilmnopqrstuvxz faio gae habceghiklnorstvw iaceflmnorst ja ke laefilosuy maeiop "
    "nabcdeghiklmnopqrstuvwz oacdefimnprstu paeflort qu rabceghinorstu sabcdeghijlmoqrstu taehinorstuyz uaeilnoprstx vaeio wahi xaeo yp zu"
).split() for second in group[1:])
#: A window reads like words when at least this share of its pairs of letters or digits are such pairs.
WORDLIKE = 0.5
#: Harmless shapes: UUIDs, runs of digits, and placeholders.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+"
                     r"|.*(?:example|placeholder|changeme|xxxxx).*", re.I | re.S)
#: A placeholder word that stands alone, as a part of a path does, says nothing about the parts beside it.
ALONE = re.compile(r"(?<![A-Za-z0-9])(?:examples?|placeholders?|changeme|x{5,})(?![A-Za-z0-9])", re.I)

_BITS = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def window_entropies(text: str, size: int = WINDOW):
    """The Shannon entropy in bits of each window of ``size`` characters, first to last."""
    bits = _BITS if size == WINDOW else [0.0] + [c * math.log2(c) for c in range(1, size + 1)]
    counts: Counter = Counter(text[:size])
    total = sum(bits[c] for c in counts.values())
    whole = math.log2(size)
    yield whole - total / size
    for gone, new in zip(text, text[size:]):
        if gone != new:
            c, n = counts[gone], counts[new]
            total += bits[c - 1] - bits[c] + bits[n + 1] - bits[n]
            counts[gone], counts[new] = c - 1, n + 1
        yield whole - total / size


def character_class(text: str) -> str:
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
        return "hex"
    return "mixed" if text.lower() != text and text.upper() != text else "one_case"


def reads_like_words(text: str) -> bool:
    pairs = [a + b in WORD_PAIRS for a, b in pairwise(text.lower()) if a.isalnum() and b.isalnum()]
    return sum(pairs) >= WORDLIKE * len(pairs)


def looks_random(text: str) -> bool:
    """Whether any window of a candidate string reaches the threshold of the string's class and does not read like words."""
    if ALLOWED.fullmatch(ALONE.sub("", text)):
        return False
    least = THRESHOLDS[character_class(text)]
    return any(entropy >= least and not reads_like_words(text[i:i + WINDOW]) for i, entropy in enumerate(window_entropies(text)))


def secret_spans(text: str | None) -> list[tuple]:
    """All secrets of one text as (kind, start, end, given) in code points, by start."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [("assign", m.start(), m.end(), True) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), True) for m in ACCESS.finditer(text)]
    if len(max(text.split(), key=len, default="")) >= WINDOW:
        found += [("hex", m.start(), m.end(), True) for m in HEX.finditer(text)]
        given = Taken(found)
        found += [("random", m.start(), m.end(), False) for m in CANDIDATE.finditer(text)
                  if given.free(m.start(), m.end()) and looks_random(m[0])]
    return in_order(found, KINDS)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array that is empty where nothing is found.

    A null text counts as empty. Repeated rows give repeated results, rows without an id
    keep their null id, and other columns are ignored whatever their names.
    """
    return map_rows(docs.select(docs[id_col].cast("long"), text_col), lambda: lambda doc_id, text: (doc_id, secret_spans(text)),
                    f"doc_id long, spans {SPANS_SCHEMA}")
