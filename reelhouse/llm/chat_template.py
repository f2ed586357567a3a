"""A small template language for conversations, compiled to Python functions.

A template is text with these marks::

    {{ expression }}                                           the value as text, null as nothing
    {% if expression %} {% elif expression %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}                 once, not inside another mark
    {% generation %} {% endgeneration %}                       what a model is to learn

Expressions know strings, numbers, ``message.role``, ``message.text``,
``loop.first``, ``loop.last``, the constants and filters (``value | filter``)
given to the template, ``+``, ``==``, ``!=``, ``in``, ``and``, ``or``, ``not``
and brackets. Anything else is an error when the template is compiled, so a
template from elsewhere cannot reach Python objects, call functions or loop
without end.

No mark carries a value from one message to the next. So any run of messages
can be rendered by itself, and the parts joined in order are the whole text.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

MARK = re.compile(r"\{%\s*(.*?)\s*%\}|\{\{\s*(.*?)\s*\}\}", re.DOTALL)
FIELDS = {("message", "role"), ("message", "text"), ("loop", "first"), ("loop", "last")}
OPERATIONS = {ast.Eq: lambda a, b: a == b, ast.NotEq: lambda a, b: a != b, ast.Add: lambda a, b: as_text(a) + as_text(b),
              ast.In: lambda a, b: a is not None and as_text(a) in as_text(b)}


class TemplateError(ValueError):
    """The template has a mark or an expression that the language doesn't know."""


@dataclass(frozen=True)
class Fixed:
    """An expression whose value is known when the template is compiled."""

    value: Any


@dataclass
class Block:
    """``kind`` is text, show, if, for or generation. ``arms`` holds the conditions of an if, each with its blocks."""

    kind: str
    value: Any = None
    arms: list[tuple[Any, list[Block]]] = field(default_factory=list)


@dataclass
class Rendered:
    """Text so far, and the spans (start, end) of it that a model is to learn."""

    parts: list[str] = field(default_factory=list)
    size: int = 0
    learn: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def as_text(value: Any) -> str:
    return "" if value is None else str(value)


def _applied(function: Callable, *parts: Any) -> Any:
    """The function's value if all parts are fixed, else a function of the scope."""
    if all(isinstance(p, Fixed) for p in parts):
        return Fixed(function(*(p.value for p in parts)))
    return lambda scope: function(*(p.value if isinstance(p, Fixed) else p(scope) for p in parts))


class ChatTemplate:
    """A compiled template; ``render`` gives the text of a run of messages and its spans to learn."""

    def __init__(self, source: str, constants: Mapping[str, Any] | None = None,
                 filters: Mapping[str, Callable[[str], str]] | None = None):
        self._constants, self._filters = constants or {}, filters or {}
        blocks = self._parse(source)
        loops = [i for i, b in enumerate(blocks) if b.kind == "for"]
        if len(loops) != 1:
            raise TemplateError("a template needs one loop over the messages, outside of other marks")
        at = loops[0]
        self._head, self._body, self._tail = map(self._compile, (blocks[:at], blocks[at].arms[0][1], blocks[at + 1:]))

    def render(self, messages: Sequence[Mapping[str, str | None]], start: int = 0,
               total: int | None = None) -> tuple[str, list[tuple[int, int]]]:
        """Renders messages number ``start`` and following of a conversation of ``total``, by default a whole one."""
        total = len(messages) if total is None else total
        out = Rendered()
        if start == 0:
            self._head(out, {})
        for i, message in enumerate(messages, start):
            self._body(out, {"message": message, "loop": {"first": i == 0, "last": i == total - 1}})
        if start + len(messages) == total:
            self._tail(out, {})
        return "".join(out.parts), out.learn

    def _parse(self, source: str) -> list[Block]:
        top: list[Block] = []
        opened: list[Block] = []
        into, at = top, 0
        for mark in MARK.finditer(source):
            if mark.start() > at:
                into.append(Block("text", source[at:mark.start()]))
            at = mark.end()
            if mark[1] is None:
                into.append(Block("show", self._expression(mark[2])))
                continue
            word, _, rest = mark[1].partition(" ")
            if word in ("if", "generation") or mark[1].split() == ["for", "message", "in", "messages"]:
                if word == "for" and opened:
                    raise TemplateError("the loop over the messages must stand outside of other marks")
                opened.append(Block(word, arms=[(self._expression(rest) if word == "if" else None, [])]))
                into.append(opened[-1])
            elif word in ("elif", "else") and opened and opened[-1].kind == "if":
                opened[-1].arms.append((self._expression(rest) if word == "elif" else Fixed(True), []))
            elif opened and mark[1] == f"end{opened[-1].kind}":
                opened.pop()
            else:
                raise TemplateError(f"unexpected mark: {mark[0]}")
            into = opened[-1].arms[-1][1] if opened else top
        if opened:
            raise TemplateError(f"no end of: {opened[-1].kind}")
        return [*top, Block("text", source[at:])]

    def _expression(self, source: str) -> Any:
        try:
            return self._value(ast.parse(source, mode="eval").body)
        except SyntaxError as e:
            raise TemplateError(f"not an expression: {source}") from e

    def _value(self, node: ast.expr) -> Any:
        match node:
            case ast.Constant(value=str() | int() as value):
                return Fixed(value)
            case ast.Name(id=name) if name in self._constants:
                return Fixed(self._constants[name])
            case ast.Attribute(value=ast.Name(id=owner), attr=name) if (owner, name) in FIELDS:
                return lambda scope: scope[owner][name]
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in self._filters:
                return _applied(lambda v: self._filters[name](as_text(v)), self._value(left))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return _applied(OPERATIONS[ast.Add], self._value(left), self._value(right))
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in OPERATIONS:
                return _applied(OPERATIONS[type(op)], self._value(left), self._value(right))
            case ast.BoolOp(op=op, values=values):
                whole = all if isinstance(op, ast.And) else any
                return _applied(lambda *v: whole(v), *map(self._value, values))
            case ast.UnaryOp(op=ast.Not(), operand=operand):
                return _applied(lambda v: not v, self._value(operand))
        raise TemplateError(f"not part of the language: {ast.unparse(node)}")

    def _compile(self, blocks: list[Block]) -> Callable[[Rendered, dict], None]:
        """One function for all blocks; fixed values become text, and arms that can't be reached go."""
        steps: list[str | Callable] = []

        def add(step: str | Callable) -> None:
            if isinstance(step, str) and steps and isinstance(steps[-1], str):
                steps[-1] += step
            elif step:
                steps.append(step)

        for block in blocks:
            if block.kind == "text":
                add(block.value)
            elif block.kind == "show" and isinstance(block.value, Fixed):
                add(as_text(block.value.value))
            elif block.kind == "show":
                add(lambda out, scope, value=block.value: out.add(as_text(value(scope))))
            elif block.kind == "generation":
                add(self._learned(self._compile(block.arms[0][1])))
            elif block.kind == "for":
                raise TemplateError("the loop over the messages must stand outside of other marks")
            else:
                add(self._chosen(block.arms))

        def run(out: Rendered, scope: dict) -> None:
            for step in steps:
                out.add(step) if isinstance(step, str) else step(out, scope)
        return run

    def _learned(self, inner: Callable) -> Callable:
        def step(out: Rendered, scope: dict) -> None:
            start = out.size
            inner(out, scope)
            out.learn.append((start, out.size))
        return step

    def _chosen(self, arms: list[tuple[Any, list[Block]]]) -> Callable:
        ways = []
        for condition, blocks in arms:
            if isinstance(condition, Fixed) and not condition.value:
                continue
            ways.append((condition, self._compile(blocks)))
            if isinstance(condition, Fixed):
                break
        if ways and isinstance(ways[0][0], Fixed):
            return ways[0][1]

        def step(out: Rendered, scope: dict) -> None:
            for condition, inner in ways:
                if isinstance(condition, Fixed) or condition(scope):
                    inner(out, scope)
                    return
        return step
