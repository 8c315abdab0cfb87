import pytest
from hypothesis import given
from hypothesis import strategies as st

from sprintlake.llm.templates import (
    Constant, ControlStrings, Name, Operation, TemplateError, Text, compile_template, fold_body, parse,
)

CONTROLS = ControlStrings(["[A]", "[/A]", "</s>"])


def render(source, scope=None, **options):
    pieces = []
    compile_template(source, CONTROLS, **options)(scope or {}, lambda text, learned: pieces.append((text, learned)))
    return "".join(text for text, _ in pieces), "".join(text for text, learned in pieces if learned)


@pytest.mark.parametrize("source,text", [
    ("plain", "plain"),
    ("", ""),
    ("{{ a }}-{{ missing }}-{{ a.b }}", "[\\A]--"),
    ("{{ m.x + '!' }}", "1!"),
    ("{% for i in l %}{{ i }},{% endfor %}{{ i }}", "1,2,"),
    ("{% if m.x == '1' and not a == 'b' %}y{% else %}n{% endif %}", "y"),
    ("{% if a == 1 %}1{% elif m.x in 'x1' %}2{% else %}3{% endif %}", "2"),
    ("{% if not (a or m) %}1{% endif %}2", "2"),
    ("{{ 'a' + \"b\" }}{{ 3 }}", "ab3"),
])
def test_renders(source, text):
    assert render(source, {"a": "[A]", "m": {"x": "1"}, "l": [1, 2]})[0] == text


def test_marks_generations():
    source = "[A]{% generation %}{{ a }}{% if b %}!{% endif %}{% endgeneration %}</s>"
    assert render(source, {"a": "x</s>", "b": 1}) == ("[A]x<\\/s>!</s>", "x<\\/s>!")


def test_folds_what_is_known():
    tree = parse("a{% if style == 'short' %}b{% else %}{{ x }}{% endif %}c{{ 1 + 2 }}{{ x + ('a' + 'b') }}")
    folded = fold_body(tree, {"style": "short"})
    assert folded[0] == Text("abc")
    assert folded[1].of == Constant(3)
    assert folded[2].of == Operation("+", Name("x"), Constant("ab"))
    assert fold_body(parse("{% for x in l %}{{ x }}{% endfor %}"), {"x": 1})[0].body[0].of == Name("x")


@pytest.mark.parametrize("source", [
    "{% for x in l %}", "{% endif %}", "{{ }}", "{{ a b }}", "{{ a.__class__() }}", "{{ f(1) }}", "{{ a. }}", "{{ (a }}",
    "{% include 'x' %}", "{{ a[0] }}", "{% if a %}{% endfor %}", "{% for 1 in l %}{% endfor %}",
])
def test_rejects(source):
    with pytest.raises(TemplateError):
        compile_template(source, CONTROLS)


def test_reaches_no_attributes():
    assert render("{{ a.__class__ }}{{ m.keys }}", {"a": "x", "m": {}})[0] == ""


@given(st.text(alphabet="[]/<>sA\\x", max_size=30))
def test_escaping_can_be_undone(text):
    escaped = CONTROLS.escape(text)
    assert len(CONTROLS.split(escaped)) == 1
    assert CONTROLS.restore(escaped) == text


@pytest.mark.parametrize("strings", [["ab", "ba"], [""], ["a\\b"], ["aa"]])
def test_rejects_overlapping_control_strings(strings):
    with pytest.raises(TemplateError):
        ControlStrings(strings)
