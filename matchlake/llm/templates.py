"""A small template language, compiled to Python closures.

``{{ expression }}`` writes a value. Statements are ``{% for x in xs %}``,
``{% if %} {% elif %} {% else %}``, ``{% generation %}`` (text a model should
learn to write) and their ``{% end... %}``. Expressions have names, fields
(``message.role``), quoted strings, ``+``, ``==``, ``!=``, ``not``, ``and``,
``or``, brackets and filters (``text | escape``). In a loop, ``loop.first`` and
``loop.last`` tell where it stands.

Templates are sandboxed: they can read the given values and apply the given
filters, and have no calls, imports or attributes of Python objects. Parts
without names are computed once, when the template is compiled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|([A-Za-z_]\w*)|(==|!=|[().|+]))""")
_ESCAPES = {"n": "\n", "t": "\t"}

Values = Mapping[str, Any]
#: What a template writes: text and whether a model learns it. None ends a turn of an outermost loop.
Piece = tuple[str, bool] | None


class TemplateError(ValueError):
    """The template does not parse, or reads a name that it was not given."""


@dataclass
class Literal:
    value: Any


@dataclass
class Name:
    path: list[str]


@dataclass
class Operation:
    name: str
    inputs: list


@dataclass
class Block:
    kind: str
    value: Any = None
    body: list = field(default_factory=list)
    other: list = field(default_factory=list)


class _Expression:
    """Recursive descent over one expression, folding operations on literals."""

    def __init__(self, source: str, filters: Mapping[str, Callable[[str], str]]):
        self.tokens, self.filters, at = [], filters, 0
        source = source.strip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in expression: {source[at:at + 20]!r}")
            self.tokens.append(found)
            at = found.end()
        self.source = source

    def parse(self) -> Any:
        tree = self._either()
        if self.tokens:
            raise TemplateError(f"expression goes on after its end: {self.source!r}")
        return tree

    def _next(self, *expected: str) -> str | None:
        if self.tokens and not self.tokens[0][1] and self.tokens[0][0].strip() in expected:
            return self.tokens.pop(0)[0].strip()
        return None

    def _operation(self, name: str, *inputs: Any) -> Any:
        tree = Operation(name, list(inputs))
        if all(isinstance(x, Literal) for x in inputs):
            return Literal(_evaluator(tree, self.filters)({}))
        return tree

    def _either(self) -> Any:
        left = self._both()
        while self._next("or"):
            left = self._operation("or", left, self._both())
        return left

    def _both(self) -> Any:
        left = self._negated()
        while self._next("and"):
            left = self._operation("and", left, self._negated())
        return left

    def _negated(self) -> Any:
        if self._next("not"):
            return self._operation("not", self._negated())
        left = self._sum()
        while sign := self._next("==", "!="):
            left = self._operation(sign, left, self._sum())
        return left

    def _sum(self) -> Any:
        left = self._filtered()
        while self._next("+"):
            left = self._operation("+", left, self._filtered())
        return left

    def _filtered(self) -> Any:
        value = self._single()
        while self._next("|"):
            name = self.tokens.pop(0)[2] if self.tokens else None
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            value = self._operation(f"|{name}", value)
        return value

    def _single(self) -> Any:
        if self._next("("):
            inner = self._either()
            if not self._next(")"):
                raise TemplateError(f"missing ) in {self.source!r}")
            return inner
        if not self.tokens or self.tokens[0][3]:
            raise TemplateError(f"value expected in {self.source!r}")
        token = self.tokens.pop(0)
        if token[1]:
            return Literal(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1][1:-1], flags=re.S))
        path = [token[2]]
        while self._next("."):
            if not self.tokens or not self.tokens[0][2]:
                raise TemplateError(f"field name expected in {self.source!r}")
            path.append(self.tokens.pop(0)[2])
        return Name(path)


def _evaluator(tree: Any, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Values], Any]:
    """A closure that computes an expression from the values in scope."""
    if isinstance(tree, Literal):
        return lambda values, fixed=tree.value: fixed
    if isinstance(tree, Name):
        def read(values: Values) -> Any:
            found: Any = values
            for name in tree.path:
                if not isinstance(found, Mapping) or name not in found:
                    raise TemplateError(f"unknown name {'.'.join(tree.path)}")
                found = found[name]
            return found
        return read
    inputs = [_evaluator(x, filters) for x in tree.inputs]
    if tree.name.startswith("|"):
        apply, value = filters[tree.name[1:]], inputs[0]
        return lambda values: apply(_text(value(values)))
    if tree.name == "not":
        return lambda values: not inputs[0](values)
    left, right = inputs
    return {
        "or": lambda values: left(values) or right(values),
        "and": lambda values: left(values) and right(values),
        "==": lambda values: left(values) == right(values),
        "!=": lambda values: left(values) != right(values),
        "+": lambda values: _text(left(values)) + _text(right(values)),
    }[tree.name]


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def parse(source: str, filters: Mapping[str, Callable[[str], str]]) -> list:
    """The syntax tree: literals, expressions and blocks, with neighbouring fixed text joined."""
    root = Block("root")
    open_blocks, targets, at = [root], [root.body], 0
    for tag in _TAG.finditer(source):
        _append(targets[-1], Literal(source[at:tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            _append(targets[-1], _Expression(tag[1], filters).parse())
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word == "for":
            name, _, values = rest.strip().partition(" in ")
            if not name.strip().isidentifier() or not values:
                raise TemplateError(f"loops read: for NAME in VALUES, not {tag[2]!r}")
            block = Block("for", (name.strip(), _Expression(values, filters).parse()))
        elif word == "if":
            block = Block("if", _Expression(rest, filters).parse())
        elif word == "generation" and not rest:
            block = Block("generation")
        elif word in ("elif", "else") and open_blocks[-1].kind in ("if", "elif") and targets[-1] is open_blocks[-1].body:
            targets[-1] = open_blocks[-1].other
            if word == "else":
                continue
            block = Block("elif", _Expression(rest, filters).parse())
        elif word.startswith("end") and len(open_blocks) > 1:
            while open_blocks[-1].kind == "elif":
                _close(open_blocks, targets)
            if word != f"end{open_blocks[-1].kind}":
                raise TemplateError(f"{word} closes a {open_blocks[-1].kind} block")
            _close(open_blocks, targets)
            continue
        else:
            raise TemplateError(f"unknown or misplaced statement {tag[2].strip()!r}")
        open_blocks.append(block)
        targets.append(block.body)
    if len(open_blocks) > 1:
        raise TemplateError(f"{open_blocks[-1].kind} block is not closed")
    _append(root.body, Literal(source[at:]))
    return root.body


def _close(open_blocks: list[Block], targets: list[list]) -> None:
    block = open_blocks.pop()
    targets.pop()
    if block.kind in ("if", "elif") and isinstance(block.value, Literal):
        for node in block.body if block.value.value else block.other:
            _append(targets[-1], node)
    else:
        targets[-1].append(block)


def _append(body: list, node: Any) -> None:
    if not isinstance(node, Literal):
        body.append(node)
    elif text := _text(node.value):
        if body and isinstance(body[-1], Literal):
            body[-1] = Literal(_text(body[-1].value) + text)
        else:
            body.append(Literal(text))


Writer = Callable[[dict, bool], Iterator[Piece]]


def _writer(nodes: list, filters: Mapping[str, Callable[[str], str]], depth: int = 0) -> Writer:
    steps = [_node_writer(node, filters, depth) for node in nodes]

    def write(values: dict, learned: bool) -> Iterator[Piece]:
        for step in steps:
            yield from step(values, learned)

    return write


def _node_writer(node: Any, filters: Mapping[str, Callable[[str], str]], depth: int) -> Writer:
    if not isinstance(node, Block):
        value = _evaluator(node, filters)
        return lambda values, learned: iter([(_text(value(values)), learned)])
    body = _writer(node.body, filters, depth + (node.kind == "for"))
    if node.kind == "generation":
        return lambda values, learned: body(values, True)
    if node.kind in ("if", "elif"):
        test, other = _evaluator(node.value, filters), _writer(node.other, filters, depth)
        return lambda values, learned: (body if test(values) else other)(values, learned)
    name, items = node.value[0], _evaluator(node.value[1], filters)

    def loop(values: dict, learned: bool) -> Iterator[Piece]:
        for item, first, last in _with_place(items(values)):
            yield from body({**values, name: item, "loop": {"first": first, "last": last}}, learned)
            if depth == 0:
                yield None

    return loop


def _with_place(items: Iterable) -> Iterator[tuple[Any, bool, bool]]:
    """Each item, and whether it is the first or last; one item is read ahead."""
    rest, first = iter(items), True
    for item in rest:
        break
    else:
        return
    for after in rest:
        yield item, first, False
        item, first = after, False
    yield item, first, True


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]]) -> Callable[[dict], Iterator[Piece]]:
    """A function from named values to the pieces that the template writes, made as they are asked for."""
    write = _writer(parse(source, filters), filters)
    return lambda values: write(values, False)
