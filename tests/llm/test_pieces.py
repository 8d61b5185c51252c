import random

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from velostar.llm import pieces

MODEL = pieces.default_model()
LIBRARY = SentencePieceProcessor(model_file=MODEL)
with open(MODEL, "rb") as file:
    OWN = pieces.PieceEncoder(file.read())

ODD = ["", " ", "   ", "\n", "\n\n a", " " * 37 + "x", "a  \t b", "▁a▁▁", "ﷺ 한국어 עברית", "<s></s><0x41><unk>", "\x00a", "🤖🤖", "éé", "aaaaaaaaaaaaaaaaaaaaaaaaa", "x" * 5000]


def test_odd_texts_equal_the_library():
    for text in ODD:
        ids = OWN.encode(text)
        assert ids.tolist() == LIBRARY.encode(text), text
        assert OWN.decode(ids) == LIBRARY.decode(LIBRARY.encode(text))


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("aeinrst  ,.\n0▁ê"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text_equals_the_library(text):
    assert OWN.encode(text).tolist() == LIBRARY.encode(text)


def test_common_words_equal_the_library():
    rng = random.Random(1)
    parts = [p.replace(pieces.SPACE, " ") for p in OWN.ids]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert OWN.encode(text).tolist() == LIBRARY.encode(text), text


def test_rows_and_nulls(spark):
    texts = [*enumerate(ODD), (90, None), (1, " ")]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in texts], "doc_id long, text string, ids string")
    got = sorted((r.doc_id, r.ids, r.decoded) for r in pieces.encode_texts(docs, MODEL).collect())
    assert got == sorted((i, LIBRARY.encode(t or ""), LIBRARY.decode(LIBRARY.encode(t or ""))) for i, t in texts)
    assert pieces.encode_texts(docs.limit(0), MODEL).collect() == []
