import random

import pytest

from wavespark.llm import chat_template as chat

CONTROL = ["<|im_end|>", "<|im_start|>", "<|", "<\\|", "\\", "<", "|", "\n", "assistant", " ", "ok", "é😀"]


def test_statements_and_expressions():
    render = chat.compile_template(
        "{% for m in all %}{% if loop.first %}[{% elif m['n'] != 'x' and not m.skip %}, {% else %}?{% endif %}"
        "{{ (m.n + '-' + 'y') | trim }}{% generation %}{{ loop.index0 }}{% endgeneration %}{% if loop.last %}]{% endif %}{% endfor %}{{ missing }}"
    )
    text, marks = render(all=[{"n": " a"}, {"n": "b"}, {"n": "x"}])
    assert text == "[a-y0, b-y1?x-y2]"
    assert [text[a:b] for a, b in marks] == ["0", "1", "2"]


def test_constants_are_folded():
    tree = chat.fold(chat.parse("a{{ 'b' + 'c' }}{% if 1 == 2 or not 'x' %}no{% else %}d{{ ' e ' | trim }}{% endif %}"))
    assert tree == chat.Node("block", (chat.Node("constant", ("abcde",)),))


@pytest.mark.parametrize("bad", ["{% for x %}{% endfor %}", "{% if a %}", "{{ a | shell }}", "{{ a b }}", "{{ f(1) }}", "{% import os %}", "{{ 'a' + }}"])
def test_what_the_language_lacks_is_refused(bad):
    with pytest.raises(chat.TemplateError):
        chat.compile_template(bad)


def test_python_objects_are_out_of_reach():
    assert chat.compile_template("{{ a.__class__ }}{{ a['__class__'] }}{{ b.__len__ }}")(a="text", b={"x": 1})[0] == ""


def test_texts_with_control_strings_come_back_unchanged():
    """Made-up turns that contain the template's own control strings."""
    rng = random.Random(12)
    render = chat.compile_template(chat.CHATML)
    for _ in range(500):
        said = [(rng.choice(["user", "assistant", "a\\n\nb"]), "".join(rng.choices(CONTROL, k=rng.randint(0, 8)))) for _ in range(rng.randint(1, 5))]
        text, marks = render(messages=[{"role": r, "text": t} for r, t in said])
        assert text.count("<|") == 2 * len(said)
        assert chat.read_back(text) == said
        assert chat.learnt_text(text, marks) == "".join(t for r, t in said if r == "assistant")


def test_odd_rows(spark):
    """Made-up turns: out of order, repeated, and with NULLs."""
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 2, "assistant", "b"), (2, None, None, None), (2, 0, "assistant", None), (None, 5, "user", "x")]
    turns = spark.createDataFrame([(*r, "f", "l") for r in rows], "conv_id long, turn int, role string, text string, formatted string, learn string")
    found = {r.conv_id: (chat.read_back(r.formatted), chat.learnt_text(r.formatted, r.learn)) for r in chat.format_conversations(turns).collect()}
    assert found == {
        1: ([("user", "a"), ("assistant", "b"), ("assistant", "b")], "bb"),
        2: ([("", ""), ("assistant", "")], ""),
        None: ([("user", "x")], ""),
    }
    assert chat.format_conversations(turns.limit(0)).count() == 0
