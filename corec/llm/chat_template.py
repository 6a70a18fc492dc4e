"""A small template language for conversations, compiled to Python closures.

    {% for turn in turns %}<|turn|>{{ turn.role | escape }}<|text|>...{% endfor %}

A template holds text, ``{{ expressions }}``, ``{% for x in y %}``, ``{% if %}`` with
``{% else %}``, and ``{% generation %}``, which marks what a model learns to write.
Expressions know names, fields of mappings, strings, ``+ == != and or not``, parentheses
and filters. There are no calls, attributes or imports, so a template can reach nothing
but the values it is given.

Compiling parses the template into a syntax tree, folds what is constant, and turns each
node into a closure that appends to the output.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """A template that cannot be compiled, or a value that it names and is not given."""


# ---- syntax tree ---------------------------------------------------------------------

@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Field:
    """A name, then the fields to follow: ``turn.role`` is ("turn", "role")."""
    path: tuple[str, ...]


@dataclass(frozen=True)
class Apply:
    """An operator or filter over its operands."""
    name: str
    operands: tuple


@dataclass(frozen=True)
class Show:
    value: object


@dataclass(frozen=True)
class Choose:
    condition: object
    yes: tuple
    no: tuple


@dataclass(frozen=True)
class Repeat:
    name: str
    values: object
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


OPERATORS: dict[str, Callable] = {
    "+": lambda a, b: f"{a}{b}", "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a,
}
FILTERS: dict[str, Callable] = {"trim": lambda v: str(v).strip(), "upper": lambda v: str(v).upper(), "lower": lambda v: str(v).lower()}
LEVELS = (("or",), ("and",), ("==", "!="), ("+",))

TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
TOKEN = re.compile(r"""\s*("[^"]*"|'[^']*'|==|!=|[+|().]|[A-Za-z_]\w*)""")


class _Expression:
    """Reads one expression by precedence, loosest first."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.tokens, self.filters, at, source = [], filters, 0, source.strip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append(found[1])
            at = found.end()
        self.tokens.append("")

    def whole(self):
        value = self.level(0)
        if self.tokens[0]:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return value

    def level(self, depth: int):
        if depth == len(LEVELS):
            return self.single()
        left = self.level(depth + 1)
        while self.tokens[0] in LEVELS[depth]:
            left = Apply(self.tokens.pop(0), (left, self.level(depth + 1)))
        return left

    def single(self):
        token = self.tokens.pop(0)
        if token == "not":
            return Apply("not", (self.single(),))
        if token == "(":
            value = self.level(0)
            if self.tokens.pop(0) != ")":
                raise TemplateError("missing )")
        elif token[:1] in ("'", '"') and token:
            value = Constant(token[1:-1])
        elif re.fullmatch(r"[A-Za-z_]\w*", token):
            path = [token]
            while self.tokens[0] == ".":
                self.tokens.pop(0)
                path.append(self.tokens.pop(0))
            value = Field(tuple(path))
        else:
            raise TemplateError(f"unexpected {token or 'end of expression'!r}")
        while self.tokens[0] == "|":
            self.tokens.pop(0)
            name = self.tokens.pop(0)
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            value = Apply(f"|{name}", (value,))
        return value


def parse(source: str, filters: dict[str, Callable]) -> tuple:
    """The syntax tree of a template: a tuple of nodes."""
    parts = iter([p for p in TAG.split(source) if p])

    def block(ends: tuple[str, ...]) -> tuple[tuple, str]:
        nodes = []
        for part in parts:
            if part.startswith("{{"):
                nodes.append(Show(_Expression(part[2:-2], filters).whole()))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return tuple(nodes), word
                nodes.append(statement(word, rest))
            else:
                nodes.append(Show(Constant(part)))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return tuple(nodes), ""

    def statement(word: str, rest: str):
        if word == "for":
            found = re.fullmatch(r"(\w+) in (.+)", rest.strip())
            if not found:
                raise TemplateError(f"cannot read: for {rest}")
            return Repeat(found[1], _Expression(found[2], filters).whole(), block(("endfor",))[0])
        if word == "if":
            condition = _Expression(rest, filters).whole()
            yes, end = block(("else", "endif"))
            return Choose(condition, yes, block(("endif",))[0] if end == "else" else ())
        if word == "generation":
            return Generation(block(("endgeneration",))[0])
        raise TemplateError(f"unknown statement {word!r}")

    return block(())[0]


def fold(nodes: tuple, functions: dict[str, Callable]) -> tuple:
    """The same tree with constant expressions computed, decided branches chosen and
    neighbouring texts joined."""
    folded: list = []
    for node in nodes:
        match node:
            case Show(value):
                new = (Show(_fold_value(value, functions)),)
            case Choose(condition, yes, no):
                known = _fold_value(condition, functions)
                yes, no = fold(yes, functions), fold(no, functions)
                new = (yes if known.value else no) if isinstance(known, Constant) else (Choose(known, yes, no),)
            case Repeat(name, values, body):
                new = (Repeat(name, _fold_value(values, functions), fold(body, functions)),)
            case Generation(body):
                new = (Generation(fold(body, functions)),)
        for item in new:
            if folded and _is_text(folded[-1]) and _is_text(item):
                folded[-1] = Show(Constant(f"{folded[-1].value.value}{item.value.value}"))
            else:
                folded.append(item)
    return tuple(folded)


def _is_text(node) -> bool:
    return isinstance(node, Show) and isinstance(node.value, Constant)


def _fold_value(value, functions: dict[str, Callable]):
    if not isinstance(value, Apply):
        return value
    operands = tuple(_fold_value(v, functions) for v in value.operands)
    if all(isinstance(v, Constant) for v in operands):
        return Constant(functions[value.name](*(v.value for v in operands)))
    return Apply(value.name, operands)


def _evaluator(value, functions: dict[str, Callable]) -> Callable[[dict], object]:
    match value:
        case Constant(constant):
            return lambda scope: constant
        case Field(path):
            def look_up(scope):
                for name in path:
                    if not isinstance(scope, dict) or name not in scope:
                        raise TemplateError(f"{'.'.join(path)} is not given")
                    scope = scope[name]
                return "" if scope is None else scope
            return look_up
        case Apply(name, operands):
            function, parts = functions[name], [_evaluator(v, functions) for v in operands]
            return lambda scope: function(*(part(scope) for part in parts))
    raise TypeError(value)


def _writer(nodes: tuple, functions: dict[str, Callable]) -> Callable[[dict, list, list], None]:
    """A closure that appends the nodes' text to ``out`` and to ``marks`` where generated text starts and ends in it."""
    steps = []
    for node in nodes:
        match node:
            case Show(value):
                def step(scope, out, marks, get=_evaluator(value, functions)):
                    out.append(str(get(scope)))
            case Choose(condition, yes, no):
                def step(scope, out, marks, test=_evaluator(condition, functions), a=_writer(yes, functions), b=_writer(no, functions)):
                    (a if test(scope) else b)(scope, out, marks)
            case Repeat(name, values, body):
                def step(scope, out, marks, name=name, get=_evaluator(values, functions), write=_writer(body, functions)):
                    for item in get(scope):
                        write({**scope, name: item}, out, marks)
            case Generation(body):
                def step(scope, out, marks, write=_writer(body, functions)):
                    marks.append(len(out))
                    write(scope, out, marks)
                    marks.append(len(out))
        steps.append(step)

    def write_all(scope, out, marks):
        for step in steps:
            step(scope, out, marks)

    return write_all


def compile_template(source: str, filters: dict[str, Callable] | None = None) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's values that returns the text and, in code points, the
    (start, end) of each part inside ``{% generation %}``."""
    filters = {**FILTERS, **(filters or {})}
    functions = {**OPERATORS, **{f"|{name}": f for name, f in filters.items()}}
    write = _writer(fold(parse(source, filters), functions), functions)

    def render(**values) -> tuple[str, list[tuple[int, int]]]:
        out: list[str] = []
        marks: list[int] = []
        write(values, out, marks)
        lengths = [0]
        for part in out:
            lengths.append(lengths[-1] + len(part))
        return "".join(out), [(lengths[a], lengths[b]) for a, b in zip(marks[::2], marks[1::2], strict=True)]

    return render


class Escaper:
    """Keeps control strings out of texts, reversibly.

    A backslash goes after the first character of each control string in a text, and in
    front of each backslash, so no control string is left.
    """

    def __init__(self, controls: tuple[str, ...]):
        if any(len(c) < 2 or "\\" in c or set(c[1:]) & {d[0] for d in controls} for c in controls):
            raise ValueError("a control string needs two characters, no backslash, and no later character that starts one")
        self.found = re.compile("|".join([r"\\", *(re.escape(c) for c in sorted(controls, key=len, reverse=True))]))

    def escape(self, text: str) -> str:
        return self.found.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def sections(text: str, marks: tuple[str, ...]) -> Iterator[tuple[str, str]]:
    """(mark, text up to the next mark) for each mark in a text."""
    found = [*re.finditer("|".join(map(re.escape, marks)), text)]
    ends = [m.start() for m in found[1:]] + [len(text)]
    return ((m[0], text[m.end():end]) for m, end in zip(found, ends, strict=True))


