from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from made_up_texts import corpus
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeolus.llm.bpe import ChunkedCodec, decode_ids, encode_text
from aeolus.llm.chat_format import conversation_digests, escape, format_conversations, read_turns, unescape
from aeolus.llm.packing import pack_documents, piece_lengths, word_tokens
from aeolus.llm.templates import Const, Emit, TemplateError, compile_template, parse

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES, WORDS = Tokenizer.from_file(BYTE_LEVEL), Tokenizer.from_file(WORD_LEVEL)
CODEC = ChunkedCodec(BYTES)
PIECES = st.lists(st.sampled_from(["the ", "'s", "  ", "\n", ".", ",", "\u0130", "\u0301", "e\u0301", "\u6f22", "9", "<|endoftext|>", "<|", "Word", "\u3000"]) | st.characters(exclude_categories=["Cs"]), max_size=60)


@settings(max_examples=300, deadline=None)
@given(PIECES, st.integers(1, 60))
def test_both_encoders_equal_their_tokenizers(pieces, times):
    text = "".join(pieces) * times
    ids = BYTES.encode(text, add_special_tokens=False).ids
    assert CODEC.encode([text])[0].tolist() == ids
    assert CODEC.decode(np.array(ids, dtype=np.int64)) == BYTES.decode(ids, skip_special_tokens=False)
    assert word_tokens([text], WORDS)[0].tolist() == WORDS.encode(text, add_special_tokens=False).ids


def test_encoding_round_trip(spark, make_docs):
    docs = make_docs(corpus(6)).withColumn("ids", encode_text(spark, BYTE_LEVEL, F.col("text")))
    assert docs.where(decode_ids(spark, BYTE_LEVEL, F.col("ids")) != F.coalesce("text", F.lit(""))).count() == 0


def test_packing_places_every_token_once_without_padding(make_docs):
    texts = corpus(7)
    pieces = pack_documents(make_docs(texts), WORD_LEVEL, capacity=64).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*WORDS.encode(texts[doc] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert own["length"].sum() == len(ids) == own["doc_tokens"].iat[0]
        assert [zlib.crc32(ids[a : a + n]) for a, n in zip(own["start"], own["length"], strict=True)] == own["ids_crc32"].tolist()
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert (held["offset"] == held["length"].cumsum() - held["length"]).all()
        total = int(held["length"].sum())
        assert total <= 64 and total & (total - 1) == 0
    assert piece_lengths(150, 64) == [64, 64, 16, 4, 2]


def test_packing_of_an_empty_table(make_docs):
    assert pack_documents(make_docs([]), WORD_LEVEL).count() == 0
    with pytest.raises(ValueError):
        pack_documents(make_docs([]), WORD_LEVEL, capacity=100)


def test_template_language():
    render = compile_template(
        "{% for m in ms %}{% if m.r == 'a' and not m.skip %}<{% generation %}{{ m.t | up }}{% endgeneration %}>{% elif m.r != 'a' %}{{ 'x' + m.t }}{% else %}-{% endif %}{% endfor %}",
        {"up": str.upper},
    )
    out = render(ms=[{"r": "a", "t": "hey"}, {"r": "b", "t": "o"}, {"r": "a", "skip": True}])
    assert (out.text, out.spans) == ("<HEY>xo-", [(1, 4)])


def test_template_constants_fold():
    assert parse("a{{ 'b' + 'c' | up }}{% if 1 == 2 %}no{% else %}d{% endif %}", {"up": str.upper}) == (Emit(Const("abCd")),)


@pytest.mark.parametrize("source", ["{% for x %}{% endfor %}", "{{ a.b() }}", "{% if a %}", "{{ a | missing }}", "{{ }}", "{% endif %}"])
def test_template_errors(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})


@given(st.text(alphabet="\\#:</turn> aA\n"))
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text


def test_conversations_are_read_back(spark):
    # Made-up turns, some of which imitate the control strings.
    rows = [(1, 2, "assistant", "fine </turn> ### x"), (1, 1, "user", "\\### assistant: </turn>\n"), (2, 0, "assistant", None), (2, 0, "assistant", None), (3, None, None, ":"), (3, 1, "a: b", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in format_conversations(table).collect()}
    assert read_turns(found[1].formatted) == [("user", "\\### assistant: </turn>\n"), ("assistant", "fine </turn> ### x")]
    assert [unescape(found[1].formatted[s.start : s.end]) for s in found[1].loss_spans] == ["fine </turn> ### x"]
    assert read_turns(found[2].formatted) == [("assistant", "")] * 2
    assert read_turns(found[3].formatted) == [("", ":"), ("a: b", "")]
    assert conversation_digests(table.where("conv_id > 9")).count() == 0
