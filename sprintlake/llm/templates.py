"""A small, sandboxed template language, compiled to Python closures.

    {{ turn.text }}                                   a value, with control strings in it escaped
    {% for turn in messages %} ... {% endfor %}
    {% if turn.role == 'assistant' %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}          what a model learns to write

Expressions know text in quotes, whole numbers, names, fields of mappings, `+`, `==`, `!=`, `in`, `not`, `and`,
`or` and brackets. There are no calls and no attributes, so a template reaches nothing but the values it is
given. A source is parsed into a syntax tree; what depends on no value but the options given at compile time
is worked out once; and the rest becomes closures that write pieces of text as they go.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

# What a closure writes to: a piece of text, and whether it belongs to a generation.
Write = Callable[[str, bool], None]

_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKENS = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[+.()]))")
_OPERATIONS = {
    "==": operator.eq, "!=": operator.ne, "in": lambda a, b: a in b, "+": operator.add,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b,
}
# Loosest first.
_PRECEDENCE = (("or",), ("and",), ("==", "!=", "in"), ("+",))
_WORDS = {"or", "and", "in", "not"}


class TemplateError(ValueError):
    """A template that cannot be parsed."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Field:
    of: object
    name: str


@dataclass(frozen=True)
class Not:
    of: object


@dataclass(frozen=True)
class Operation:
    sign: str
    left: object
    right: object


@dataclass
class Text:
    text: str


@dataclass
class Value:
    of: object


@dataclass
class Loop:
    name: str
    over: object
    body: list


@dataclass
class Branch:
    condition: object
    body: list
    other: list = field(default_factory=list)


@dataclass
class Generation:
    body: list


class _Expression:
    """Parser of one expression."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found)
            at = found.end()
        self.at = 0

    def next_is(self, *texts: str) -> str | None:
        """Take the next token if it is one of `texts`."""
        if self.at < len(self.tokens) and (token := self.tokens[self.at].group().strip()) in texts:
            self.at += 1
            return token
        return None

    def whole(self) -> object:
        tree = self.binary(0)
        if self.at < len(self.tokens):
            raise TemplateError(f"cannot read all of {self.source!r}")
        return tree

    def binary(self, level: int) -> object:
        if level == len(_PRECEDENCE):
            return self.single()
        left = self.binary(level + 1)
        while sign := self.next_is(*_PRECEDENCE[level]):
            left = Operation(sign, left, self.binary(level + 1))
        return left

    def single(self) -> object:
        if self.next_is("not"):
            return Not(self.binary(2))
        if self.next_is("("):
            tree = self.binary(0)
            if not self.next_is(")"):
                raise TemplateError(f"a bracket stays open in {self.source!r}")
        else:
            quoted, number, name = self.name_or_constant()
            tree = Constant(quoted[1:-1]) if quoted else Constant(int(number)) if number else Name(name)
        while self.next_is("."):
            name = self.name_or_constant()[2]
            if not name:
                raise TemplateError(f"a field needs a name in {self.source!r}")
            tree = Field(tree, name)
        return tree

    def name_or_constant(self) -> tuple[str, str, str]:
        token = self.tokens[self.at] if self.at < len(self.tokens) else None
        if token is None or token[4] or token[3] in _WORDS:
            raise TemplateError(f"a value is missing in {self.source!r}")
        self.at += 1
        return token[1], token[2], token[3]


def parse(source: str) -> list:
    """The syntax tree of a template."""
    pieces = _TAGS.split(source)
    tree, at, end = _body(pieces, 0, ())
    if end:
        raise TemplateError(f"nothing to close for {end!r}")
    return tree


def _body(pieces: Sequence[str], at: int, ends: tuple[str, ...]) -> tuple[list, int, str]:
    """Nodes from `at` to one of the tags `ends`: (nodes, place after that tag, the tag's content)."""
    nodes: list = []
    while at < len(pieces):
        piece, at = pieces[at], at + 1
        if at % 2:
            nodes.append(Text(piece))
            continue
        content = piece[2:-2].strip()
        word, _, rest = content.partition(" ")
        if piece.startswith("{{"):
            nodes.append(Value(_Expression(content).whole()))
        elif word in ends:
            return nodes, at, content
        elif word == "for":
            name, _, over = rest.partition(" in ")
            if not name.strip().isidentifier():
                raise TemplateError(f"a loop needs a name in {content!r}")
            body, at, _ = _body(pieces, at, ("endfor",))
            nodes.append(Loop(name.strip(), _Expression(over).whole(), body))
        elif word == "if":
            branch, at = _branch(pieces, at, rest)
            nodes.append(branch)
        elif word == "generation":
            body, at, _ = _body(pieces, at, ("endgeneration",))
            nodes.append(Generation(body))
        else:
            raise TemplateError(f"unexpected tag {content!r}")
    if ends:
        raise TemplateError(f"{ends[-1]!r} is missing")
    return nodes, at, ""


def _branch(pieces: Sequence[str], at: int, condition: str) -> tuple[Branch, int]:
    body, at, end = _body(pieces, at, ("elif", "else", "endif"))
    branch = Branch(_Expression(condition).whole(), body)
    if end.startswith("elif"):
        following, at = _branch(pieces, at, end[4:])
        branch.other = [following]
    elif end == "else":
        branch.other, at, _ = _body(pieces, at, ("endif",))
    return branch, at


def fold(tree: object, options: Mapping[str, object]) -> object:
    """An expression with everything worked out that depends only on constants and `options`."""
    if isinstance(tree, Name) and tree.name in options:
        return Constant(options[tree.name])
    if isinstance(tree, Field):
        of = fold(tree.of, options)
        return Constant(_field(of.value, tree.name)) if isinstance(of, Constant) else Field(of, tree.name)
    if isinstance(tree, Not):
        of = fold(tree.of, options)
        return Constant(not of.value) if isinstance(of, Constant) else Not(of)
    if isinstance(tree, Operation):
        left, right = fold(tree.left, options), fold(tree.right, options)
        if isinstance(left, Constant) and isinstance(right, Constant):
            return Constant(_OPERATIONS[tree.sign](left.value, right.value))
        return Operation(tree.sign, left, right)
    return tree


def fold_body(nodes: list, options: Mapping[str, object]) -> list:
    """Nodes with their expressions folded, settled branches replaced by their bodies, and texts joined."""
    out: list = []
    for node in nodes:
        if isinstance(node, Branch):
            condition = fold(node.condition, options)
            body, other = fold_body(node.body, options), fold_body(node.other, options)
            settled = isinstance(condition, Constant)
            new = (body if condition.value else other) if settled else [Branch(condition, body, other)]
        elif isinstance(node, Loop):
            inner = {name: value for name, value in options.items() if name != node.name}
            new = [Loop(node.name, fold(node.over, options), fold_body(node.body, inner))]
        elif isinstance(node, Generation):
            new = [Generation(fold_body(node.body, options))]
        else:
            new = [Value(fold(node.of, options)) if isinstance(node, Value) else node]
        for one in new:
            if isinstance(one, Text) and out and isinstance(out[-1], Text):
                out[-1] = Text(out[-1].text + one.text)
            elif not isinstance(one, Text) or one.text:
                out.append(one)
    return out


def _field(value: object, name: str) -> object:
    return value.get(name) if isinstance(value, Mapping) else None


def _evaluator(tree: object) -> Callable[[dict], object]:
    if isinstance(tree, Constant):
        return lambda scope: tree.value
    if isinstance(tree, Name):
        return lambda scope: scope.get(tree.name)
    if isinstance(tree, (Field, Not)):
        of = _evaluator(tree.of)
        return (lambda scope: not of(scope)) if isinstance(tree, Not) else lambda scope: _field(of(scope), tree.name)
    left, right = _evaluator(tree.left), _evaluator(tree.right)
    if tree.sign == "and":
        return lambda scope: left(scope) and right(scope)
    if tree.sign == "or":
        return lambda scope: left(scope) or right(scope)
    apply = _OPERATIONS[tree.sign]
    return lambda scope: apply(left(scope), right(scope))


class ControlStrings:
    """Escapes control strings in texts, so that only the template can write them.

    A backslash goes behind the first character of every control string, and one more where backslashes stand
    there already, which can be undone without loss. A control string's first character may stand in no
    control string again, so that two of them never overlap.
    """

    def __init__(self, strings: Sequence[str]):
        starts = {s[:1] for s in strings}
        if "" in starts or any(c == "\\" or c in starts for s in strings for c in s[1:]) or "\\" in starts:
            raise TemplateError("control strings must not be empty, overlap or hold a backslash")
        self.split = re.compile("(" + "|".join(map(re.escape, strings)) + ")" if strings else r"(?!)").split
        plain = "|".join(rf"{re.escape(s[0])}\\*{re.escape(s[1:])}" for s in strings)
        escaped = "|".join(rf"{re.escape(s[0])}\\+{re.escape(s[1:])}" for s in strings)
        self._plain, self._escaped = re.compile(plain or r"(?!)"), re.compile(escaped or r"(?!)")

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)

    def restore(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[0][0] + m[0][2:], text)


def compile_template(source: str, controls: ControlStrings, **options: object) -> Callable[[dict, Write], None]:
    """A function that renders the template for a scope of names, writing piece by piece.

    `options` are names whose values hold for every rendering. An unknown name or field is null, which is
    written as nothing.
    """

    def sequence(nodes: list, learned: bool) -> Callable[[dict, Write], None]:
        steps = [closure(node, learned) for node in nodes]
        if len(steps) == 1:
            return steps[0]

        def run(scope: dict, write: Write) -> None:
            for step in steps:
                step(scope, write)

        return run

    def closure(node: object, learned: bool) -> Callable[[dict, Write], None]:
        if isinstance(node, Text):
            return lambda scope, write: write(node.text, learned)
        if isinstance(node, Generation):
            return sequence(node.body, True)
        if isinstance(node, Value):
            value = _evaluator(node.of)

            def put(scope: dict, write: Write) -> None:
                found = value(scope)
                if found is not None:
                    write(controls.escape(str(found)), learned)

            return put
        body = sequence(node.body, learned)
        if isinstance(node, Branch):
            condition, other = _evaluator(node.condition), sequence(node.other, learned)
            return lambda scope, write: (body if condition(scope) else other)(scope, write)
        over = _evaluator(node.over)

        def loop(scope: dict, write: Write) -> None:
            inner = dict(scope)
            for inner[node.name] in over(scope) or ():
                body(inner, write)

        return loop

    return sequence(fold_body(parse(source), options), False)
