"""Chat formatting: compile a small template language to closures that render conversations.

A template is text with ``{{ expression }}`` and ``{% statement %}`` parts:

* ``{% for message in messages %} ... {% endfor %}``, with ``loop.first``,
  ``loop.last`` and ``loop.index`` (from 1) inside;
* ``{% if a %} ... {% elif b %} ... {% else %} ... {% endif %}``;
* ``{% set name = expression %}``;
* ``{% generation %} ... {% endgeneration %}`` marks what a model is trained to write.

Expressions have names, fields (``message.role``), strings, whole numbers,
``+``, ``==``, ``!=``, ``and``, ``or``, ``not``, brackets and filters
(``text | escape``).  Nothing else exists: a template cannot call functions,
reach attributes of Python objects or loop without end.  Constant parts are
computed once, when the template is compiled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

TURN = (
    "{% for message in messages %}<|im_start|>{{ message.role | line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, so that no control string is left; ``unescape`` takes it out."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """As ``escape``, for a value that must stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "line": escape_line, "trim": str.strip, "upper": str.upper, "lower": str.lower}

PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKENS = re.compile(r"\s*(?:(\d+)|('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\w+(?:\.\w+)*)|(==|!=|[+|()]))")

# A node is a constant ("const", value) or an operation; a body is a list of nodes.
Node = tuple
Scope = dict[str, Any]


class TemplateError(ValueError):
    """The template is not in the language."""


class _Expression:
    """Parses one expression, the loosest operator first, and folds constants on the way."""

    def __init__(self, source: str) -> None:
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            if not (m := TOKENS.match(source, at)):
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append((m.lastindex, m[m.lastindex]))
            at = m.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] in (3, 4) and self.tokens[self.at][1] in wanted:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def whole(self) -> Node:
        node = self.any_of()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def any_of(self) -> Node:
        return self.binary(self.all_of, "or")

    def all_of(self) -> Node:
        return self.binary(self.negated, "and")

    def negated(self) -> Node:
        return fold(("not", self.negated())) if self.take("not") else self.compared()

    def compared(self) -> Node:
        return self.binary(self.added, "==", "!=")

    def added(self) -> Node:
        return self.binary(self.filtered, "+")

    def binary(self, part: Callable[[], Node], *operators: str) -> Node:
        node = part()
        while operator := self.take(*operators):
            node = fold((operator, node, part()))
        return node

    def filtered(self) -> Node:
        node = self.value()
        while self.take("|"):
            kind, name = self.tokens[self.at] if self.at < len(self.tokens) else (0, "")
            if kind != 3 or name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            self.at += 1
            node = fold(("filter", node, ("const", name)))
        return node

    def value(self) -> Node:
        if self.take("("):
            node = self.any_of()
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
            return node
        if self.at == len(self.tokens) or self.tokens[self.at][0] == 4:
            raise TemplateError("a value is missing")
        kind, token = self.tokens[self.at]
        self.at += 1
        if kind == 1:
            return "const", int(token)
        if kind == 2:
            return "const", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), token[1:-1], flags=re.S)
        return ("const", token == "true") if token in ("true", "false") else ("name", *token.split("."))


def fold(node: Node) -> Node:
    """A constant in place of an operation on constants."""
    return ("const", evaluator(node)({})) if all(part[0] == "const" for part in node[1:]) else node


def text_of(value: Any) -> str:
    return "" if value is None else str(value)


def evaluator(node: Node) -> Callable[[Scope], Any]:
    """The closure that computes an expression."""
    kind = node[0]
    if kind == "const":
        return lambda scope, value=node[1]: value
    if kind == "name":

        def look_up(scope: Scope, first: str = node[1], fields: tuple = node[2:]) -> Any:
            value = scope.get(first)
            for field in fields:
                value = value.get(field) if isinstance(value, dict) else None
            return value

        return look_up
    if kind == "not":
        inner = evaluator(node[1])
        return lambda scope: not inner(scope)
    a, b = evaluator(node[1]), evaluator(node[2])
    if kind == "filter":
        change = FILTERS[node[2][1]]
        return lambda scope: change(text_of(a(scope)))
    return {
        "or": lambda scope: a(scope) or b(scope),
        "and": lambda scope: a(scope) and b(scope),
        "==": lambda scope: a(scope) == b(scope),
        "!=": lambda scope: a(scope) != b(scope),
        "+": lambda scope: text_of(a(scope)) + text_of(b(scope)),
    }[kind]


def parse(template: str) -> list[Node]:
    """The syntax tree of a template, with neighbouring constant texts joined."""
    at, stack = 0, [("template", [])]

    def add(node: Node) -> None:
        body = stack[-1][1]
        if node[0] == "const" and body and body[-1][0] == "const":
            node = "const", text_of(body.pop()[1]) + text_of(node[1])
        body.append(node)

    def close(kind: str) -> tuple:
        if stack[-1][0] != kind:
            raise TemplateError(f"the end of {kind} does not fit {stack[-1][0]}")
        return stack.pop()

    for part in PARTS.finditer(template):
        add(("const", template[at : part.start()]))
        at = part.end()
        if part[1] is not None:
            add(_Expression(part[1]).whole())
            continue
        word, _, rest = part[2].strip().partition(" ")
        if word == "for":
            if not (m := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest, re.S)):
                raise TemplateError(f"for needs 'name in list', not {rest!r}")
            stack.append(("for", [], m[1], _Expression(m[2]).whole()))
        elif word == "endfor":
            _, body, name, items = close("for")
            add(("for", name, items, body))
        elif word == "generation":
            stack.append(("generation", []))
        elif word == "endgeneration":
            add(("generation", close("generation")[1]))
        elif word == "if":
            stack.append(("if", [], _Expression(rest).whole(), []))
        elif word in ("elif", "else"):
            _, body, test, branches = close("if")
            branches.append((test, body))
            stack.append(("if", [], _Expression(rest).whole() if word == "elif" else ("const", True), branches))
        elif word == "endif":
            _, body, test, branches = close("if")
            add(("if", [*branches, (test, body)]))
        elif word == "set" and (m := re.fullmatch(r"\s*(\w+)\s*=(.+)", rest, re.S)):
            add(("set", m[1], _Expression(m[2]).whole()))
        else:
            raise TemplateError(f"unknown statement {part[2].strip()!r}")
    add(("const", template[at:]))
    return close("template")[1]


class _Output:
    """Rendered text, and the spans of it inside generation marks."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _renderer(body: list[Node]) -> Callable[[Scope, _Output], None]:
    """The closure that renders a list of nodes."""
    steps = [_step(node) for node in body if node != ("const", "")]

    def render(scope: Scope, out: _Output) -> None:
        for step in steps:
            step(scope, out)

    return render


def _step(node: Node) -> Callable[[Scope, _Output], None]:
    kind = node[0]
    if kind == "const":
        return lambda scope, out, text=text_of(node[1]): out.write(text)
    if kind == "set":
        value = evaluator(node[2])
        return lambda scope, out: scope.update({node[1]: value(scope)})
    if kind == "generation":
        inner = _renderer(node[1])

        def marked(scope: Scope, out: _Output) -> None:
            start = out.length
            inner(scope, out)
            out.spans.append((start, out.length))

        return marked
    if kind == "if":
        branches = [(evaluator(test), _renderer(body)) for test, body in node[1]]

        def choose(scope: Scope, out: _Output) -> None:
            for test, body in branches:
                if test(scope):
                    return body(scope, out)

        return choose
    if kind == "for":
        items, body = evaluator(node[2]), _renderer(node[3])

        def loop(scope: Scope, out: _Output) -> None:
            values = items(scope)
            values = values if isinstance(values, list) else []
            for i, value in enumerate(values, 1):
                place = {"index": i, "first": i == 1, "last": i == len(values)}
                body(scope | {node[1]: value, "loop": place}, out)

        return loop
    value = evaluator(node)
    return lambda scope, out: out.write(text_of(value(scope)))


def compile_template(template: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages to their formatted text and its generation spans."""
    render = _renderer(parse(template))

    def formatted(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        render({"messages": messages}, out)
        return "".join(out.parts), out.spans

    return formatted


def format_conversations(rows: DataFrame, template: str = TURN) -> DataFrame:
    """``(conv_id, formatted, generated)`` for each conversation of ``rows (conv_id, turn, role, text)``.

    ``generated`` lists the spans, in characters, that a model is trained on.
    Turns are in order of turn, role and text, nulls first; repeated rows are
    repeated turns.  A null role or text is empty.  Rows without a conv_id form
    one conversation.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
        done: list[tuple] = []
        for conv_id, turns in groupby(rows, key=itemgetter(0)):
            messages = [{"role": role or "", "text": text or ""} for _, role, text in turns]
            text, spans = render(messages)
            done.append((conv_id, text, [{"start": a, "end": b} for a, b in spans]))
            if len(done) == 1000:
                yield _batch(done)
                done = []
        yield _batch(done)

    columns = ["conv_id", "turn", "role", "text"]
    dealt = rows.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)
    return dealt.selectExpr("cast(conv_id as long) conv_id", "role", "text").mapInArrow(
        of_batches, "conv_id long, formatted string, generated array<struct<start: int, end: int>>"
    )


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, texts, spans = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(spans, SPANS)], ["conv_id", "formatted", "generated"]
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation formatted by the ``TURN`` template."""
    turns = re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", formatted, re.S)
    return [(unescape_line(role), unescape(text)) for role, text in turns]


def read_back(conversations: DataFrame) -> DataFrame:
    """Counts and digests of turns and of trained text, read from the output of ``format_conversations``."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conversation in batch.to_pylist():
                text = conversation["formatted"]
                turns = read_turns(text)
                trained = "".join(unescape(text[s["start"] : s["end"]]) for s in conversation["generated"])
                rows.append({
                    "conv_id": conversation["conv_id"],
                    "n_turns": len(turns),
                    "turns_sha256": _sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                    "loss_chars": len(trained),
                    "loss_sha256": _sha256(trained),
                    "formatted_chars": len(text),
                })
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return conversations.mapInArrow(
        of_batches,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
