"""A small sandboxed template language, compiled to Python closures.

Templates know text, ``{{ value }}``, ``{% for x in xs %}``, ``{% if %}`` with ``elif`` and
``else``, and ``{% generation %}``, which marks the output that a model has to learn.  Values
are strings, numbers, names, keys of mappings, comparisons, ``and``, ``or``, ``not``, ``+``
and filters.  Names reach only what the caller passes in, and keys only mappings and lists,
never attributes of Python objects.
"""

from __future__ import annotations

import re
from collections.abc import Callable

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[-+|.()\[\]]))""")
CONTROLS = {"\\n": "\n", "\\t": "\t"}


class TemplateError(ValueError):
    """The template breaks the language's rules."""


class Output:
    """Rendered pieces and the spans between generation marks."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


class Expression:
    """Parses one expression into nested tuples, folding parts that hold no names."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        while source[at:].strip():
            match = TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"unexpected {source[at:].strip()!r}")
            self.tokens.append((match.lastindex, match[match.lastindex]))
            at = match.end()

    def parse(self) -> tuple:
        node = self._either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def _next(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] > 2 and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def _binary(self, below: Callable[[], tuple], *operators: str) -> tuple:
        node = below()
        while operator := self._next(*operators):
            node = fold((operator, node, below()))
        return node

    def _either(self) -> tuple:
        return self._binary(self._both, "or")

    def _both(self) -> tuple:
        return self._binary(self._negation, "and")

    def _negation(self) -> tuple:
        return fold(("not", self._negation())) if self._next("not") else self._binary(self._sum, "==", "!=")

    def _sum(self) -> tuple:
        return self._binary(self._piped, "+")

    def _piped(self) -> tuple:
        node = self._value()
        while self._next("|"):
            node = ("filter", node, self._take(3))
        return node

    def _take(self, kind: int) -> str:
        if not self.tokens or self.tokens[0][0] != kind:
            raise TemplateError("the expression ends too soon")
        return self.tokens.pop(0)[1]

    def _value(self) -> tuple:
        if self._next("("):
            node = self._either()
            if not self._next(")"):
                raise TemplateError("a bracket isn't closed")
        elif self.tokens and self.tokens[0][0] == 1:
            text = self.tokens.pop(0)[1][1:-1]
            node = ("constant", re.sub(r"\\.", lambda m: CONTROLS.get(m[0], m[0][1]), text))
        elif self.tokens and self.tokens[0][0] == 2:
            node = ("constant", int(self.tokens.pop(0)[1]))
        else:
            node = ("name", self._take(3))
        while mark := self._next(".", "["):
            node = ("key", node, ("constant", self._take(3)) if mark == "." else self._either())
            if mark == "[" and not self._next("]"):
                raise TemplateError("a bracket isn't closed")
        return node


OPERATORS = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b,
             "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a}


def fold(node: tuple) -> tuple:
    """Replace an operation on constants by its result."""
    if all(part[0] == "constant" for part in node[1:]):
        return ("constant", OPERATORS[node[0]](*(part[1] for part in node[1:])))
    return node


def value_of(node: tuple, filters: dict[str, Callable]) -> Callable[[dict], object]:
    """A closure that computes an expression from the names in scope."""
    kind = node[0]
    if kind == "constant":
        return lambda scope: node[1]
    if kind == "name":
        return lambda scope: scope.get(node[1], "")
    if kind == "filter":
        if node[2] not in filters:
            raise TemplateError(f"there is no filter {node[2]!r}")
        inner, apply = value_of(node[1], filters), filters[node[2]]
        return lambda scope: apply(inner(scope))
    parts = [value_of(part, filters) for part in node[1:]]
    if kind == "key":
        def look_up(scope: dict) -> object:
            owner, key = parts[0](scope), parts[1](scope)
            if isinstance(owner, dict):
                return owner.get(key, "")
            return owner[key] if isinstance(owner, (list, tuple)) and isinstance(key, int) and key < len(owner) else ""
        return look_up
    if kind == "and":
        return lambda scope: parts[0](scope) and parts[1](scope)
    if kind == "or":
        return lambda scope: parts[0](scope) or parts[1](scope)
    return lambda scope: OPERATORS[kind](*(part(scope) for part in parts))


def parse(source: str) -> list[tuple]:
    """The template's syntax tree; neighbouring texts are joined and dead branches dropped."""
    pieces, at = [], 0
    for match in TAG.finditer(source):
        pieces += [("text", source[at:match.start()]), ("value", match[1]) if match[1] is not None else ("tag", match[2].strip())]
        at = match.end()
    pieces.append(("text", source[at:]))

    def block(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []

        def add(node: tuple) -> None:
            if node[0] == "text" and nodes and nodes[-1][0] == "text":
                nodes[-1] = ("text", nodes[-1][1] + node[1])
            elif node != ("text", ""):
                nodes.append(node)

        while pieces:
            kind, body = pieces.pop(0)
            word = body.split(None, 1)[0] if kind == "tag" and body else ""
            if kind == "text":
                add(("text", body))
            elif kind == "value":
                node = Expression(body).parse()
                add(("text", str(node[1])) if node[0] == "constant" else ("value", node))
            elif word in ends:
                return nodes, body
            elif word == "for" and (match := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", body, re.S)):
                add(("for", match[1], Expression(match[2]).parse(), block("endfor")[0]))
            elif word == "generation":
                add(("generation", block("endgeneration")[0]))
            elif word == "if":
                for node in branch(body[2:]):
                    add(node)
            else:
                raise TemplateError(f"unexpected tag {body!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return nodes, ""

    def branch(condition: str) -> list[tuple]:
        test = Expression(condition).parse()
        then, end = block("elif", "else", "endif")
        other = branch(end[4:]) if end.startswith("elif") else block("endif")[0] if end == "else" else []
        return (then if test[1] else other) if test[0] == "constant" else [("if", test, then, other)]

    return block()[0]


def compile_nodes(nodes: list[tuple], filters: dict[str, Callable]) -> Callable[[dict, Output], None]:
    """One closure that writes a list of nodes."""
    steps = [compile_node(node, filters) for node in nodes]

    def run(scope: dict, out: Output) -> None:
        for step in steps:
            step(scope, out)
    return run


def compile_node(node: tuple, filters: dict[str, Callable]) -> Callable[[dict, Output], None]:
    kind = node[0]
    if kind == "text":
        return lambda scope, out: out.write(node[1])
    if kind == "value":
        value = value_of(node[1], filters)
        return lambda scope, out: out.write(str(value(scope)))
    if kind == "if":
        test, then, other = value_of(node[1], filters), compile_nodes(node[2], filters), compile_nodes(node[3], filters)
        return lambda scope, out: (then if test(scope) else other)(scope, out)
    body = compile_nodes(node[-1], filters)
    if kind == "generation":
        def mark(scope: dict, out: Output) -> None:
            start = out.length
            body(scope, out)
            out.spans.append((start, out.length))
        return mark
    items = value_of(node[2], filters)

    def loop(scope: dict, out: Output) -> None:
        values = list(items(scope))
        for i, value in enumerate(values):
            body(scope | {node[1]: value, "loop": {"index0": i, "first": i == 0, "last": i == len(values) - 1}}, out)
    return loop


def compile_template(source: str, filters: dict[str, Callable] | None = None) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from the names in scope to the rendered text and its generation spans."""
    run = compile_nodes(parse(source), filters or {})

    def render(scope: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(scope, out)
        return "".join(out.pieces), out.spans
    return render
