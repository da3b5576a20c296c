"""Compile chat templates to Python closures that render conversations and mark what a model should learn to say.

A template is text with `{{ expression }}` and `{% statement %}`:

    {% for m in messages %}...{% endfor %}      loop.index0, loop.first and loop.last are known inside
    {% if a == 'x' %}...{% elif b %}...{% else %}...{% endif %}
    {% generation %}...{% endgeneration %}      marks the text rendered inside

Expressions have strings, whole numbers, names, fields (`m.role`, `m['role']`),
`+ == != and or not`, parentheses, and the filters `escape`, `oneline` and
`trim`. Nothing else can be reached from a template: names are looked up in the
given values, and fields only in dictionaries.

A template is parsed into a syntax tree, constant parts of the tree are worked
out once, and each node left becomes a closure.

Texts can contain the template's own control strings. `escape` puts a backslash
into every `<|`, and one more where backslashes stand there already, so that an
escaped text holds no control string and `unescape` restores it exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHATML = (
    "{% for m in messages %}<|im_start|>{{ m.role | oneline | escape }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text | escape }}{% endif %}"
    "<|im_end|>\n{% endfor %}"
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def oneline(text: str) -> str:
    """Line breaks and backslashes written as `\\n` and `\\\\`, for fields that end with their line."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def manyline(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "oneline": oneline, "trim": str.strip}


class TemplateError(ValueError):
    pass


class Node(NamedTuple):
    """A tree node: its kind, and per kind its values and child nodes."""

    kind: str
    args: tuple


class Output:
    """Rendered pieces, their length so far, and the marked spans."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.marks: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"\s*(?:(?P<string>'[^']*'|\"[^\"]*\")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<mark>==|!=|[-+.|()\[\]]))")


class _Expression:
    """Recursive descent over one expression's tokens, from `or` down to single values."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        at, source = 0, source.strip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tokens.append(("end", ""))

    def take(self, *wanted: str) -> str | None:
        kind, text = self.tokens[0]
        if kind != "string" and text in wanted:
            self.tokens.pop(0)
            return text
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"expected {wanted!r} before {self.tokens[0][1]!r}")

    def name(self) -> str:
        kind, text = self.tokens.pop(0)
        if kind != "name":
            raise TemplateError(f"expected a name, not {text!r}")
        return text

    def whole(self) -> Node:
        found = self.either()
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return found

    def either(self) -> Node:
        left = self.both()
        while self.take("or"):
            left = Node("or", (left, self.both()))
        return left

    def both(self) -> Node:
        left = self.inverse()
        while self.take("and"):
            left = Node("and", (left, self.inverse()))
        return left

    def inverse(self) -> Node:
        return Node("not", (self.inverse(),)) if self.take("not") else self.comparison()

    def comparison(self) -> Node:
        left = self.joined()
        sign = self.take("==", "!=")
        return Node(sign, (left, self.joined())) if sign else left

    def joined(self) -> Node:
        left = self.filtered()
        while self.take("+"):
            left = Node("+", (left, self.filtered()))
        return left

    def filtered(self) -> Node:
        found = self.value()
        while self.take("|"):
            name = self.name()
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            found = Node("filter", (name, found))
        return found

    def value(self) -> Node:
        if self.take("("):
            found = self.either()
            self.need(")")
        else:
            kind, text = self.tokens.pop(0)
            if kind not in ("string", "number", "name"):
                raise TemplateError(f"expected a value, not {text!r}")
            found = Node("name", (text,)) if kind == "name" else Node("constant", (text[1:-1] if kind == "string" else int(text),))
        while mark := self.take(".", "["):
            if mark == ".":
                found = Node("field", (found, Node("constant", (self.name(),))))
            else:
                found = Node("field", (found, self.either()))
                self.need("]")
        return found


def parse(template: str) -> Node:
    """The template's syntax tree."""
    tags: list[tuple[str, str]] = []
    at = 0
    for tag in _TAG.finditer(template):
        tags += [("text", template[at : tag.start()]), ("print", tag[1]) if tag[1] is not None else ("do", tag[2].strip())]
        at = tag.end()
    tags.append(("text", template[at:]))
    tags.reverse()

    def block(*ends: str) -> tuple[Node, str]:
        """Nodes up to a statement that begins with one of `ends`, and that statement."""
        found = []
        while tags:
            kind, source = tags.pop()
            word, _, rest = source.partition(" ")
            if kind == "text":
                found.append(Node("constant", (source,)))
            elif kind == "print":
                found.append(_Expression(source).whole())
            elif word in ends:
                return Node("block", tuple(found)), source
            elif word == "for" and (loop := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)):
                found.append(Node("for", (loop[1], _Expression(loop[2]).whole(), block("endfor")[0])))
            elif word == "if":
                found.append(condition(rest))
            elif source == "generation":
                found.append(Node("generation", (block("endgeneration")[0],)))
            else:
                raise TemplateError(f"unexpected {source!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]!r}")
        return Node("block", tuple(found)), ""

    def condition(test: str) -> Node:
        then, end = block("elif", "else", "endif")
        if end.startswith("elif"):
            return Node("if", (_Expression(test).whole(), then, condition(end[4:])))
        return Node("if", (_Expression(test).whole(), then, block("endif")[0] if end == "else" else Node("block", ())))

    return block()[0]


_JOINERS = {"+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "and": lambda a, b: a and b, "or": lambda a, b: a or b}


def fold(node: Node) -> Node:
    """The same tree with constant expressions, branches and neighbouring texts worked out."""
    args = tuple(fold(a) if isinstance(a, Node) else a for a in node.args)
    known = [a.args[0] for a in args if isinstance(a, Node) and a.kind == "constant"]
    if node.kind in _JOINERS and len(known) == 2:
        return Node("constant", (_JOINERS[node.kind](*known),))
    if node.kind == "not" and known:
        return Node("constant", (not known[0],))
    if node.kind == "filter" and known:
        return Node("constant", (FILTERS[args[0]](str(known[0])),))
    if node.kind == "if" and args[0].kind == "constant":
        return args[1] if args[0].args[0] else args[2]
    if node.kind == "block":
        merged: list[Node] = []
        for part in (p for a in args for p in (a.args if a.kind == "block" else (a,))):
            if part.kind == "constant" and merged and merged[-1].kind == "constant":
                merged[-1] = Node("constant", (_text(merged[-1].args[0]) + _text(part.args[0]),))
            elif part != Node("constant", ("",)):
                merged.append(part)
        return Node("block", tuple(merged))
    return Node(node.kind, args)


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _evaluate(node: Node) -> Callable[[dict], Any]:
    """A closure that works out an expression from the values of names."""
    if node.kind == "constant":
        return lambda names, value=node.args[0]: value
    if node.kind == "name":
        return lambda names, name=node.args[0]: names.get(name)
    if node.kind == "filter":
        change, inner = FILTERS[node.args[0]], _evaluate(node.args[1])
        return lambda names: change(_text(inner(names)))
    inner = [_evaluate(a) for a in node.args]
    if node.kind == "not":
        return lambda names: not inner[0](names)
    if node.kind == "and":
        return lambda names: inner[0](names) and inner[1](names)
    if node.kind == "or":
        return lambda names: inner[0](names) or inner[1](names)
    if node.kind == "field":

        def field(names: dict) -> Any:
            held = inner[0](names)
            return held.get(inner[1](names)) if isinstance(held, dict) else None

        return field
    join = _JOINERS[node.kind]
    return lambda names: join(inner[0](names), inner[1](names))


def _write(node: Node) -> Callable[[dict, Output], None]:
    """A closure that renders a node."""
    if node.kind == "constant":
        return lambda names, out, text=_text(node.args[0]): out.add(text)
    if node.kind == "block":
        steps = [_write(a) for a in node.args]

        def run(names: dict, out: Output) -> None:
            for step in steps:
                step(names, out)

        return run
    if node.kind == "if":
        test, then, other = _evaluate(node.args[0]), _write(node.args[1]), _write(node.args[2])
        return lambda names, out: (then if test(names) else other)(names, out)
    if node.kind == "generation":
        inside = _write(node.args[0])

        def mark(names: dict, out: Output) -> None:
            start = out.length
            inside(names, out)
            out.marks.append((start, out.length))

        return mark
    if node.kind == "for":
        name, items, body = node.args[0], _evaluate(node.args[1]), _write(node.args[2])

        def loop(names: dict, out: Output) -> None:
            held = list(items(names) or ())
            for i, item in enumerate(held):
                body({**names, name: item, "loop": {"index0": i, "first": i == 0, "last": i == len(held) - 1}}, out)

        return loop
    value = _evaluate(node)
    return lambda names, out: out.add(_text(value(names)))


def compile_template(template: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's names that returns the rendered text and its marked spans (code points)."""
    write = _write(fold(parse(template)))

    def render(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(names, out)
        return "".join(out.pieces), out.marks

    return render


def format_conversations(turns: DataFrame, template: str = CHATML, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: the id, `formatted` text, and `learn`, the spans (start, end) to learn from.

    `turns` has a row per turn: the id, turn, role and text. Turns are ordered by
    number, those without one first; rows with one number by role and text. NULL
    roles and texts count as empty. Rows with a NULL id form one conversation.
    """
    compile_template(template)  # an invalid template fails here, not in a task
    part = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(part)).alias("messages"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            done = [render(messages=m.as_py()) for m in batch.column(1)]
            spans = [[{"start": a, "end": b} for a, b in marks] for _, marks in done]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t for t, _ in done], pa.string()), pa.array(spans, kind)], ["id", "formatted", "learn"])

    kind = whole.schema["id"].dataType.simpleString()
    return whole.mapInArrow(run, f"id {kind}, formatted string, learn array<struct<start:int,end:int>>").withColumnRenamed("id", id_col)


def read_back(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a text formatted by CHATML."""
    turns = re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL)
    return [(manyline(unescape(role)), unescape(text)) for role, text in turns]


def learnt_text(formatted: str, spans: list[tuple[int, int]]) -> str:
    """The original text under the marked spans."""
    return "".join(unescape(formatted[a:b]) for a, b in spans)
