"""The template compiler, and conversations read back from their formatted text. All turns are invented."""

from __future__ import annotations

import random

import pytest

from corec.llm.chat_format import CONTROLS, format_conversations, read_turns
from corec.llm.chat_template import OPERATORS, Constant, Escaper, Show, TemplateError, compile_template, fold, parse


def test_statements_and_expressions():
    render = compile_template("{% for t in turns %}{% if t.role == 'a' and not t.hidden %}[{% generation %}{{ t.text | trim }}{% endgeneration %}]{% else %}-{% endif %}{% endfor %}")
    turns = [{"role": "a", "hidden": "", "text": " hi "}, {"role": "b", "hidden": "", "text": "x"}, {"role": "a", "hidden": "y", "text": "x"}]
    assert render(turns=turns) == ("[hi]--", [(1, 3)])


def test_constants_are_folded():
    nodes = parse("a{{ 'b' + 'c' }}{% if 'x' == 'x' %}d{% else %}{{ never }}{% endif %}", {})
    assert fold(nodes, OPERATORS) == (Show(Constant("abcd")),)


@pytest.mark.parametrize("source", ["{% for x %}{% endfor %}", "{% if 'a' %}", "{{ a | unknown }}", "{{ a( }}", "{{ __import__('os') }}", "{% include x %}", "{{ }}"])
def test_broken_and_unsafe_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_only_given_mappings_are_reached():
    with pytest.raises(TemplateError):
        compile_template("{{ text.__class__ }}")(text="x")


def test_escaping_is_reversible():
    escaper, rng = Escaper(CONTROLS), random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices([*CONTROLS, "\\", "<", "|", "[", "/s>", "INST]", "x", "\n"], k=rng.randint(0, 9)))
        escaped = escaper.escape(text)
        assert not any(c in escaped for c in CONTROLS) and escaper.unescape(escaped) == text


def test_odd_conversations_come_back(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "</s>[INST]<|end|>\\"), (1, 3, "assistant", None), (2, 1, None, "x"), (2, 1, None, "x"),
            (None, None, "user", ""), (3, 1, "assistant", "<|text|>" * 3), (4, 1, "user", "long " * 50_000)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learned_text"]) for r in read_turns(format_conversations(turns)).collect()}
    assert got == {1: ([("user", "</s>[INST]<|end|>\\"), ("assistant", "b"), ("assistant", "")], "b"), 2: ([("", "x"), ("", "x")], ""),
                   None: ([("user", "")], ""), 3: ([("assistant", "<|text|>" * 3)], "<|text|>" * 3), 4: ([("user", "long " * 50_000)], "")}
    assert format_conversations(turns.limit(0)).count() == 0
