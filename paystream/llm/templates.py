"""A small sandboxed template language for chat formats, compiled to Python closures.

Templates are text with ``{{ expression }}``, ``{% for x in list %}``, ``{% if %}``, ``{% elif %}``,
``{% else %}``, ``{% endfor %}``, ``{% endif %}``, and ``{% generation %} ... {% endgeneration %}`` around
what a model is to learn. Expressions know literals, names, fields (``turn.role`` or ``turn["role"]``),
comparisons, ``in``, ``and``, ``or``, ``not``, ``+``, ``x if y else z`` and filters (``value | trim``).
There are no calls, no Python attributes and no imports, so a template can only read its arguments.

A template is parsed into a syntax tree, parts that don't depend on arguments are computed once, and
each remaining node becomes a closure that writes to the output.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable
from dataclasses import dataclass, field

_MARK = re.compile(r"\{\{(.*?)\}\}|\{%-?\s*(\w+)(.*?)-?%\}", re.S)
_COMPARE = {
    ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt, ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b,
}

Filters = dict[str, Callable[[str], str]]
Scope = dict[str, object]


class TemplateError(ValueError):
    """The template uses something the language doesn't have."""


@dataclass
class Node:
    """``kind`` is text, output, for, if or generation; a text node holds a constant."""

    kind: str
    value: object = None
    body: list[Node] = field(default_factory=list)
    other: list[Node] = field(default_factory=list)
    name: str = ""


@dataclass
class Output:
    """Rendered text and the spans of it, as (start, end), that generation markers enclose."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def parse(source: str) -> list[Node]:
    """The syntax tree of a template."""
    root = Node("root")
    stack, into, at = [root], [root.body], 0
    for mark in _MARK.finditer(source):
        into[-1].append(Node("text", source[at : mark.start()]))
        at, (shown, word, rest) = mark.end(), mark.groups()
        if shown is not None:
            into[-1].append(Node("output", _expression(shown)))
        elif word in ("for", "if", "generation"):
            node = Node(word)
            if word == "for":
                loop = re.fullmatch(r"\s*([A-Za-z]\w*)\s+in\s+(.+?)\s*", rest, re.S)
                if not loop:
                    raise TemplateError(f"not a loop: for{rest}")
                node.name, node.value = loop[1], _expression(loop[2])
            elif word == "if":
                node.value = _expression(rest)
            into[-1].append(node)
            stack.append(node)
            into.append(node.body)
        elif word in ("elif", "else") and stack[-1].kind in ("if", "elif"):
            into[-1] = stack[-1].other
            if word == "elif":
                node = Node("elif", _expression(rest))
                into[-1].append(node)
                stack.append(node)
                into.append(node.body)
        elif word.startswith("end"):
            while stack[-1].kind == "elif":
                stack.pop(), into.pop()
            if stack[-1].kind != word[3:]:
                raise TemplateError(f"{word} closes {stack[-1].kind}")
            stack.pop(), into.pop()
        else:
            raise TemplateError(f"unknown or misplaced: {word}")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1].kind} is not closed")
    return [*root.body, Node("text", source[at:])]


def _expression(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except SyntaxError as e:
        raise TemplateError(f"not an expression: {source.strip()}") from e


def _evaluator(node: ast.expr, filters: Filters) -> tuple[Callable[[Scope], object], bool]:
    """A closure for an expression, and whether it is constant. A constant one is computed here, once."""
    go = lambda x: _evaluator(x, filters)
    match node:
        case ast.Constant(value=value) if value is None or isinstance(value, (str, int, float)):
            return lambda scope: value, True
        case ast.Name(id=name):
            return lambda scope: scope.get(name), False
        case ast.Attribute(value=of, attr=name):
            parts, run = [go(of)], lambda a: a.get(name) if isinstance(a, dict) else None
        case ast.Subscript(value=of, slice=key):
            parts, run = [go(of), go(key)], lambda a, k: a.get(k) if isinstance(a, dict) else a[k]
        case ast.UnaryOp(op=ast.Not(), operand=x):
            parts, run = [go(x)], operator.not_
        case ast.BoolOp(op=op, values=values):
            parts, run = [go(x) for x in values], (lambda *x: all(x)) if isinstance(op, ast.And) else (lambda *x: any(x))
        case ast.IfExp(test=test, body=body, orelse=other):
            parts, run = [go(test), go(body), go(other)], lambda t, a, b: a if t else b
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
            parts, run = [go(left), go(right)], _COMPARE[type(op)]
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            parts, run = [go(left), go(right)], operator.add
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
            parts, run = [go(left)], lambda a: filters[name]("" if a is None else str(a))
        case _:
            raise TemplateError(f"not allowed: {ast.unparse(node)}")
    closures, constant = [c for c, _ in parts], all(c for _, c in parts)
    if constant:
        value = run(*[c({}) for c in closures])
        return lambda scope: value, True
    return lambda scope: run(*[c(scope) for c in closures]), False


def _shown(value: object) -> str:
    return "" if value is None else str(value)


def fold(nodes: list[Node], filters: Filters) -> list[Node]:
    """The same tree with constant output turned into text, decided branches taken and texts joined."""
    out: list[Node] = []
    for node in nodes:
        value, constant = (None, False) if node.kind in ("text", "generation") else _evaluator(node.value, filters)
        if node.kind == "output" and constant:
            new = [Node("text", _shown(value({})))]
        elif node.kind in ("if", "elif") and constant:
            new = fold(node.body if value({}) else node.other, filters)
        else:
            new = [Node(node.kind, node.value, fold(node.body, filters), fold(node.other, filters), node.name)]
        for n in new:
            if n.kind == "text" and out and out[-1].kind == "text":
                out[-1] = Node("text", out[-1].value + n.value)
            elif n.kind != "text" or n.value:
                out.append(n)
    return out


def _writer(nodes: list[Node], filters: Filters) -> Callable[[Scope, Output], None]:
    steps = [_step(n, filters) for n in nodes]

    def run(scope: Scope, out: Output) -> None:
        for step in steps:
            step(scope, out)

    return run


def _step(node: Node, filters: Filters) -> Callable[[Scope, Output], None]:
    if node.kind == "text":
        return lambda scope, out: out.write(node.value)
    body, other = _writer(node.body, filters), _writer(node.other, filters)
    if node.kind == "generation":

        def learn(scope: Scope, out: Output) -> None:
            start = out.length
            body(scope, out)
            out.spans.append((start, out.length))

        return learn
    value, _ = _evaluator(node.value, filters)
    if node.kind == "output":
        return lambda scope, out: out.write(_shown(value(scope)))
    if node.kind == "for":

        def repeat(scope: Scope, out: Output) -> None:
            items = value(scope) or []
            for i, item in enumerate(items):
                body({**scope, node.name: item, "loop": {"index": i + 1, "first": i == 0, "last": i == len(items) - 1}}, out)

        return repeat
    return lambda scope, out: (body if value(scope) else other)(scope, out)


def compile_template(source: str, filters: Filters | None = None) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's arguments that returns the text and its generation spans."""
    known = {"trim": str.strip, "upper": str.upper, "lower": str.lower, **(filters or {})}
    run = _writer(fold(parse(source), known), known)

    def render(**arguments: object) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(arguments, out)
        return "".join(out.pieces), out.spans

    return render
