"""A small template language for chat formats, compiled to Python closures.

``{{ value }}`` writes a value; ``{% for x in list %}``, ``{% if value %}``, ``{% elif value %}``, ``{% else %}`` and
``{% generation %}`` open blocks that ``{% endfor %}``, ``{% endif %}`` and ``{% endgeneration %}`` close. What is written within a
generation block is marked as text that a model learns to write. Values are literals, names, ``name.key``,
comparisons with ``==`` and ``!=``, ``not``, ``and``, ``or``, ``+``, parentheses and filters such as ``text | escape``.

A template reaches only the values it is given and the filters here: keys are looked up in dicts, never as attributes,
and nothing can be called. Unknown names and keys are empty.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any, NamedTuple

CONTROL = re.compile(r"[\\<>]")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)

#: Filters that a template can apply. ``escape`` puts a backslash before each character that control strings need.
FILTERS: dict[str, Callable[[Any], Any]] = {
    "escape": lambda x: CONTROL.sub(r"\\\g<0>", _text(x)),
    "trim": lambda x: _text(x).strip(),
    "lower": lambda x: _text(x).lower(),
    "upper": lambda x: _text(x).upper(),
    "length": lambda x: len(x or ""),
}

Scope = dict[str, Any]
Value = Callable[[Scope], Any]
#: Pieces of output, each with whether it is generated text.
Output = list[tuple[str, bool]]


class TemplateError(ValueError):
    """A template that can't be compiled."""


class Node(NamedTuple):
    """A part of the syntax tree: its kind, a literal or name, and the parts within."""

    kind: str
    value: Any = None
    parts: tuple[Any, ...] = ()


def _text(x: Any) -> str:
    return "" if x is None else str(x)


def unescape(text: str) -> str:
    """The text that ``escape`` was applied to."""
    return ESCAPED.sub(r"\1", text)


_WORD = re.compile(r"""\s*(?:("(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[|+.()]))""")
_MARK = {"n": "\n", "t": "\t"}


class _Expression:
    """A recursive-descent parser of one expression."""

    def __init__(self, source: str) -> None:
        self.words: list[tuple[str, Any]] = []
        at = 0
        while source[at:].strip():
            found = _WORD.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            string, number, name, sign = found.groups()
            if string:
                self.words.append(("literal", re.sub(r"\\(.)", lambda m: _MARK.get(m[1], m[1]), string[1:-1])))
            else:
                self.words.append(("literal", int(number)) if number else ("name", name) if name else ("sign", sign))
            at = found.end()
        self.source = source

    def take(self, *values: str) -> str | None:
        if self.words and self.words[0][0] != "literal" and self.words[0][1] in values:
            return self.words.pop(0)[1]
        return None

    def whole(self) -> Node:
        node = self.either()
        if self.words:
            raise TemplateError(f"{self.words[0][1]!r} isn't expected in {self.source!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", None, (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", None, (node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", None, (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.joined()
        while sign := self.take("==", "!="):
            node = Node(sign, None, (node, self.joined()))
        return node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("+", None, (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.single()
        while sign := self.take(".", "|"):
            kind, name = self.words.pop(0) if self.words else ("", None)
            if kind != "name" or sign == "|" and name not in FILTERS:
                raise TemplateError(f"{name!r} can't follow {sign!r} in {self.source!r}")
            node = Node("key" if sign == "." else "filter", name, (node,))
        return node

    def single(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError(f"')' is missing in {self.source!r}")
            return node
        kind, value = self.words.pop(0) if self.words else ("", None)
        if kind not in ("literal", "name"):
            raise TemplateError(f"a value is missing in {self.source!r}")
        return Node(kind, value)


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    pieces = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.DOTALL)

    def block(*ends: str) -> tuple[Node, str, str]:
        parts: list[Node] = []
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                parts.append(Node("write", None, (_Expression(piece[2:-2]).whole(),)))
            elif not piece.startswith("{%"):
                parts.append(Node("write", None, (Node("literal", piece),)))
            else:
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in ends:
                    return Node("all", None, tuple(parts)), word, rest
                parts.append(opened(word, rest))
        if "" not in ends:
            raise TemplateError(f"{ends[0]} is missing")
        return Node("all", None, tuple(parts)), "", ""

    def opened(word: str, rest: str) -> Node:
        if word == "generation":
            return Node("generation", None, (block("endgeneration")[0],))
        if word == "for" and (found := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)):
            return Node("for", found[1], (_Expression(found[2]).whole(), block("endfor")[0]))
        if word in ("if", "elif"):
            then, end, more = block("endif", "elif", "else")
            other = opened("elif", more) if end == "elif" else block("endif")[0] if end == "else" else Node("all")
            return Node("if", None, (_Expression(rest).whole(), then, other))
        raise TemplateError(f"unknown block {word!r}")

    return block("")[0]


_OPERATIONS: dict[str, Callable[[Any, Any], Any]] = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: _text(a) + _text(b)}


def fold(node: Node) -> Node:
    """The tree with constant values computed, dead branches gone and neighbouring texts joined."""
    parts = tuple(fold(p) for p in node.parts)
    constant = bool(parts) and all(p.kind == "literal" for p in parts)
    if node.kind == "if" and parts[0].kind == "literal":
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "all":
        joined: list[Node] = []
        for part in (q for p in parts for q in (p.parts if p.kind == "all" else (p,))):
            if part.kind == "write" and part.parts[0].kind == "literal":
                text = _text(part.parts[0].value)
                if joined and joined[-1].kind == "write" and joined[-1].parts[0].kind == "literal":
                    text = joined.pop().parts[0].value + text
                if text:
                    joined.append(Node("write", None, (Node("literal", text),)))
            else:
                joined.append(part)
        return Node("all", None, tuple(joined))
    if constant and node.kind in (*_OPERATIONS, "filter", "not", "and", "or"):
        return Node("literal", _value(Node(node.kind, node.value, parts))({}))
    return Node(node.kind, node.value, parts)


def _value(node: Node) -> Value:
    kind, value = node.kind, node.value
    if kind == "literal":
        return lambda scope: value
    if kind == "name":
        return lambda scope: scope.get(value)
    inner = [_value(p) for p in node.parts]
    first, last = inner[0], inner[-1]
    if kind == "key":
        return lambda scope: found.get(value) if isinstance(found := first(scope), dict) else None
    if kind == "filter":
        applied = FILTERS[value]
        return lambda scope: applied(first(scope))
    if kind == "not":
        return lambda scope: not first(scope)
    if kind == "and":
        return lambda scope: first(scope) and last(scope)
    if kind == "or":
        return lambda scope: first(scope) or last(scope)
    operation = _OPERATIONS[kind]
    return lambda scope: operation(first(scope), last(scope))


def _writer(node: Node, generated: bool) -> Callable[[Scope, Output], None]:
    if node.kind == "write":
        value = _value(node.parts[0])
        return lambda scope, out: out.append((_text(value(scope)), generated))
    if node.kind == "generation":
        return _writer(node.parts[0], True)
    if node.kind == "if":
        test, then, other = _value(node.parts[0]), _writer(node.parts[1], generated), _writer(node.parts[2], generated)
        return lambda scope, out: then(scope, out) if test(scope) else other(scope, out)
    if node.kind == "for":
        items, body, name = _value(node.parts[0]), _writer(node.parts[1], generated), node.value

        def repeat(scope: Scope, out: Output) -> None:
            for item in items(scope) or ():
                body({**scope, name: item}, out)

        return repeat
    writers = [_writer(p, generated) for p in node.parts]

    def write_all(scope: Scope, out: Output) -> None:
        for writer in writers:
            writer(scope, out)

    return write_all


def compile_template(source: str) -> Callable[[Scope], tuple[str, list[tuple[int, int]]]]:
    """A function from values to the text and the (start, end) of each generated stretch in it."""
    write = _writer(fold(parse(source)), False)

    def render(scope: Scope) -> tuple[str, list[tuple[int, int]]]:
        out: Output = []
        write(scope, out)
        spans, at = [], 0
        for text, generated in out:
            if generated:
                spans.append((at, at + len(text)))
            at += len(text)
        return "".join(text for text, _ in out), spans

    return render
