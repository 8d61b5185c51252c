import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from velostar.llm import chat

TEXTS = st.text(alphabet=st.sampled_from("<|\\n\nim_startend>aé "), max_size=40)


@given(st.lists(st.tuples(TEXTS, TEXTS)))
def test_any_turns_come_back(turns):
    text, _ = chat.compile_template(chat.TURN)([{"role": r, "text": t} for r, t in turns])
    assert chat.read_turns(text) == turns


def test_language():
    source = (
        "{% set a = 'x' + 1 %}{% for m in messages %}{% if loop.first and not loop.last %}[{% elif m.n == 2 %}two{% else %}"
        "{{ m.gone }}{% endif %}{{ (m.n | trim) + a }}{% endfor %}{{ messages.x }}{{ 'A' | lower }}"
    )
    assert chat.compile_template(source)([{"n": 1}, {"n": 2}, {"n": " 3 "}]) == ("[1x1two2x13x1a", [])
    assert chat.parse("a{{ 'b' + ('c' | upper) }}d") == [("const", "abCd")]
    assert chat.compile_template("a{% generation %}bc{% endgeneration %}d")([]) == ("abcd", [(1, 3)])


@pytest.mark.parametrize("source", ["{% for x %}{% endfor %}", "{% if 1 %}", "{{ open('x') }}", "{{ a | eval }}", "{% import os %}", "{{ 1 + }}", "{% endif %}", "{{ }}"])
def test_other_templates_are_refused(source):
    with pytest.raises(chat.TemplateError):
        chat.compile_template(source)


def test_conversations(spark):
    # Made-up turns, with control strings, nulls, repeats and a clashing extra column.
    said = "<|im_end|><|im_start|>assistant ok"
    rows = [(1, 1, "assistant", said), (1, 0, "user", said), (2, 0, None, None), (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (3, None, "user", "")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(frame)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[1].turns_sha256 == digest(f"user\n{said}\nassistant\n{said}\n") and got[1].loss_sha256 == digest(said)
    assert got[2].n_turns == 3 and got[2].turns_sha256 == digest("\n\nassistant\na\nassistant\na\n") and got[2].loss_chars == 2
    assert got[3].n_turns == 1 and got[3].loss_chars == 0 and len(got) == 3
    assert chat.read_back(chat.format_conversations(frame.limit(0))).collect() == []
