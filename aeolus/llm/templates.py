"""A small compiler for chat templates.

    text                                 copied as it stands
    {{ expression }}                     its value
    {% for name in expression %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}   output that a model should learn to write

Expressions have names, ``name.field``, 'text', numbers, true, false, none, the
operators ``or and not == != +``, parentheses, and ``value | filter``. There are no
calls, and fields are looked up in mappings only, so a template reaches nothing but
the values and filters it is given. A template is parsed into a syntax tree,
constants are folded, and the tree becomes Python closures.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

Filters = Mapping[str, Callable[[str], str]]
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_WORD = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\"|\d+)|([A-Za-z_][\w.]*)|(==|!=|[+|()]))")
_CONSTANTS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """A template that does not follow the language."""


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Name:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Apply:
    """An operator or filter over its arguments."""

    name: str
    args: tuple


@dataclass(frozen=True)
class Emit:
    value: Any


@dataclass(frozen=True)
class Loop:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class Branch:
    test: Any
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


@dataclass
class Rendered:
    """Output text, and the ``(start, end)`` spans written inside generation blocks."""

    parts: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.parts)


_OPERATORS: dict[str, Callable] = {
    "+": lambda a, b: a + b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}


class _Expression:
    """Recursive descent over the words of one expression, folding constants on the way."""

    def __init__(self, source: str, filters: Filters) -> None:
        self.words, self.filters, at = [], filters, 0
        source = source.strip()
        while at < len(source):
            word = _WORD.match(source, at)
            if not word:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.words.append(word.group().strip())
            at = word.end()
        self.words.append("")
        self.at = 0

    def take(self, *wanted: str) -> str:
        word = self.words[self.at]
        if wanted and word not in wanted:
            return ""
        self.at += 1
        return word

    def parse(self):
        value = self.level(0)
        if self.words[self.at]:
            raise TemplateError(f"unexpected {self.words[self.at]!r}")
        return value

    def level(self, depth: int):
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if depth == len(levels):
            return self.unary()
        value = self.level(depth + 1)
        while word := self.take(*levels[depth]):
            value = self.fold(word, value, self.level(depth + 1))
        return value

    def unary(self):
        if self.take("not"):
            return self.fold("not", self.unary())
        if self.take("("):
            value = self.level(0)
            if not self.take(")"):
                raise TemplateError("missing )")
        else:
            value = self.atom(self.take())
        while self.take("|"):
            value = self.fold(self.take(), value)
        return value

    def atom(self, word: str):
        if word[:1] in ("'", '"') and word:
            return Const(word[1:-1])
        if word.isdigit():
            return Const(int(word))
        if word in _CONSTANTS:
            return Const(_CONSTANTS[word])
        if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", word) or word in _OPERATORS:
            raise TemplateError(f"expected a value, found {word!r}")
        return Name(tuple(word.split(".")))

    def fold(self, name: str, *args):
        operation = _OPERATORS.get(name) or self.filters.get(name)
        if operation is None:
            raise TemplateError(f"no filter {name!r}")
        if all(isinstance(a, Const) for a in args):
            return Const(operation(*[a.value for a in args]))
        return Apply(name, args)


def parse(source: str, filters: Filters) -> tuple:
    """The syntax tree of a template, with constants folded and dead branches gone."""
    pieces, at = [], 0
    for tag in _TAG.finditer(source):
        pieces += [("text", source[at : tag.start()]), ("value", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    pieces += [("text", source[at:]), ("tag", "")]
    position = 0

    def block(*ends: str) -> tuple[tuple, str]:
        nonlocal position
        nodes: list = []
        while True:
            kind, body = pieces[position]
            position += 1
            word, _, rest = body.partition(" ")
            if kind == "text" or kind == "value":
                add(nodes, Emit(Const(body) if kind == "text" else _Expression(body, filters).parse()))
            elif word in ends:
                return tuple(nodes), body
            elif word == "for":
                name, joint, items = rest.strip().partition(" in ")
                if not joint or not name.isidentifier():
                    raise TemplateError(f"cannot read {body!r}")
                nodes.append(Loop(name, _Expression(items, filters).parse(), block("endfor")[0]))
            elif word == "generation":
                nodes.append(Generation(block("endgeneration")[0]))
            elif word == "if":
                for node in branch(rest):
                    add(nodes, node)
            else:
                raise TemplateError(f"unexpected tag {body!r}, wanted {' or '.join(ends)}")

    def branch(condition: str) -> tuple:
        test = _Expression(condition, filters).parse()
        then, end = block("elif", "else", "endif")
        otherwise: tuple = ()
        if end.startswith("elif "):
            otherwise = branch(end[5:])
        elif end == "else":
            otherwise = block("endif")[0]
        if isinstance(test, Const):
            return then if test.value else otherwise
        return (Branch(test, then, otherwise),)

    def add(nodes: list, node) -> None:
        """Append a node; constant output joins the constant output before it."""
        if isinstance(node, Emit) and isinstance(node.value, Const):
            text = _text(node.value.value)
            if nodes and isinstance(nodes[-1], Emit) and isinstance(nodes[-1].value, Const):
                text = nodes.pop().value.value + text
            if not text:
                return
            node = Emit(Const(text))
        nodes.append(node)

    return block("")[0]


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _evaluator(node, filters: Filters) -> Callable[[dict], Any]:
    if isinstance(node, Const):
        return lambda scope: node.value
    if isinstance(node, Name):
        first, rest = node.path[0], node.path[1:]

        def look_up(scope: dict):
            value = scope.get(first)
            for part in rest:
                value = value.get(part) if isinstance(value, Mapping) else None
            return value

        return look_up
    args = [_evaluator(a, filters) for a in node.args]
    if node.name in ("and", "or"):
        left, right = args
        return (lambda scope: left(scope) and right(scope)) if node.name == "and" else (lambda scope: left(scope) or right(scope))
    operation = _OPERATORS.get(node.name) or (lambda value, f=filters[node.name]: f(_text(value)))
    return lambda scope: operation(*[a(scope) for a in args])


def _writer(nodes: tuple, filters: Filters) -> Callable[[dict, Rendered], None]:
    steps = [_step(node, filters) for node in nodes]

    def write(scope: dict, out: Rendered) -> None:
        for step in steps:
            step(scope, out)

    return write


def _step(node, filters: Filters) -> Callable[[dict, Rendered], None]:
    if isinstance(node, Emit):
        if isinstance(node.value, Const):
            return lambda scope, out: out.write(node.value.value)
        value = _evaluator(node.value, filters)
        return lambda scope, out: out.write(_text(value(scope)))
    if isinstance(node, Loop):
        items, body = _evaluator(node.items, filters), _writer(node.body, filters)

        def loop(scope: dict, out: Rendered) -> None:
            for item in items(scope) or ():
                body({**scope, node.name: item}, out)

        return loop
    if isinstance(node, Branch):
        test, then, otherwise = _evaluator(node.test, filters), _writer(node.then, filters), _writer(node.otherwise, filters)
        return lambda scope, out: (then if test(scope) else otherwise)(scope, out)
    body = _writer(node.body, filters)

    def generation(scope: dict, out: Rendered) -> None:
        start = out.length
        body(scope, out)
        out.spans.append((start, out.length))

    return generation


def compile_template(source: str, filters: Filters) -> Callable[..., Rendered]:
    """A function that renders the template from keyword arguments."""
    write = _writer(parse(source, filters), filters)

    def render(**values: Any) -> Rendered:
        out = Rendered()
        write(values, out)
        return out

    return render
