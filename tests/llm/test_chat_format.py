"""Chat templates, and conversations formatted and read back. All turns here are made up for the test."""

import hashlib
import random

import pytest

from reelhouse.llm.chat_format import CONTROLS, TEMPLATE, escape, format_conversations, read_back, read_turns, unescape
from reelhouse.llm.chat_template import ChatTemplate, TemplateError

ROWS = "conv_id long, turn long, role string, text string, position string, block int"


def test_template_marks():
    source = ("{{ bos + 'x' }}{% for message in messages %}{% if loop.first and not message.role == 'user' %}!{% elif "
              "message.text in 'ab' %}?{% else %}{{ message.role | up }}{% endif %}{% generation %}{{ message.text }}"
              "{% endgeneration %}{% if 1 == 2 %}never{% endif %}{% if loop.last %}.{% endif %}{% endfor %}end")
    template = ChatTemplate(source, {"bos": "^"}, {"up": str.upper})
    turns = [{"role": "system", "text": "s"}, {"role": "user", "text": "a"}, {"role": "user", "text": None}, {"role": "user", "text": "xy"}]
    whole, learn = template.render(turns)
    assert whole == "^x!s?aUSERUSERxy.end"
    assert [whole[a:b] for a, b in learn] == ["s", "a", "", "xy"]
    assert "".join(template.render([t], i, 4)[0] for i, t in enumerate(turns)) == whole


@pytest.mark.parametrize("inner", [
    "{{ message.__class__ }}", "{{ open('x') }}", "{{ messages }}", "{{ message.text.upper() }}", "{{ (lambda: 1)() }}",
    "{{ message['role'] }}", "{{ 1 + }}", "{% if 1 %}", "{% endif %}", "{% for message in messages %}{% endfor %}", "{% set x = 1 %}",
    "{{ message.text | unknown }}"])
def test_other_marks_and_expressions_are_refused(inner):
    with pytest.raises(TemplateError):
        ChatTemplate("{% for message in messages %}" + inner + "{% endfor %}")


def test_control_strings_in_texts_come_back():
    draw = random.Random(3)
    atoms = [*CONTROLS, "\\", "<", "[", "/", "s>", "INST]", "\n", "é", *(c[0] + "\\" + c[1:] for c in CONTROLS)]
    template = ChatTemplate(TEMPLATE, filters={"escape": escape})
    for _ in range(3000):
        text = "".join(draw.choices(atoms, k=draw.randrange(8)))
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in CONTROLS)
        turns = [(draw.choice(["user", "assistant", "system", "", "tool[INST]"]), "".join(draw.choices(atoms, k=draw.randrange(5))))
                 for _ in range(draw.randrange(5))]
        assert list(read_turns(template.render([{"role": r, "text": t} for r, t in turns])[0])) == turns


def plain_report(rows):
    found = {}
    for conv, _, role, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(conv, []).append((role or "", text or ""))
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    return {c: (len(t), digest(f"{r}\n{x}\n" for r, x in t), sum(len(x) for r, x in t if r == "assistant"),
                digest(x for r, x in t if r == "assistant")) for c, t in found.items()}


def test_conversations_are_read_back(spark):
    draw = random.Random(4)
    rows = [(c, t, draw.choice(["user", "assistant", None]), draw.choice(["", None, "hi </s>", f"text {t}"]), "x", 1)
            for c in range(30) for t in range(draw.randrange(1, 9))]
    rows += [(50, t, "user" if t % 2 == 0 else "assistant", f"long {t} " * 3, "x", 1) for t in range(1500)]  # several blocks
    rows += [(51, None, "user", None, "x", 1)] * 2 + [(None, 1, "assistant", "[INST]", "x", 1), (52, 0, "assistant", "é" * 300_000, "x", 1)]
    formatted = format_conversations(spark, spark.createDataFrame(rows, ROWS).repartition(7))
    found = {r["conv_id"]: tuple(r)[1:5] for r in read_back(formatted).collect()}
    assert found == plain_report(rows)
    assert formatted.where("conv_id = 50").count() == 6


def test_no_conversations(spark):
    assert read_back(format_conversations(spark, spark.createDataFrame([], ROWS))).count() == 0
