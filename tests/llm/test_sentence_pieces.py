from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from pulcro.llm.queries import piece_round_trips
from pulcro.llm.sentence_pieces import SentencePieceCodec, decode_pieces, encode_pieces
from tests.helpers import assert_rows, evaluate, write_tables
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df

ALPHABET = " \t\n 　​▁abeAE.́̈ﬁ①㍿Ｆｶﾞ¨한하😀ꙮ\x00\x7f"


def encode_field(field_number, payload):
    """Encode a length-delimited protobuf field. Appending it to a serialized model overrides the matching settings."""
    varint_bytes = bytearray()
    remaining = len(payload)
    while remaining > 0x7F:
        varint_bytes.append(remaining & 0x7F | 0x80)
        remaining >>= 7
    return bytes([field_number << 3 | 2, *varint_bytes, remaining]) + payload


def rules(name):
    return SentencePieceNormalizer(rule_name=name).serialized_normalizer_spec()


# Serialized protobuf fields for the normalizer spec, the trainer spec and a vocabulary piece.
DUMMY_SPACE = b"\x18\x01"
NO_DUMMY_SPACE = b"\x18\x00"
SQUEEZE = b"\x20\x01"
NO_SQUEEZE = b"\x20\x00"
ESCAPE = b"\x28\x01"
UNIGRAM = b"\x18\x01"
SPACE_AS_SUFFIX = b"\xc0\x01\x01"
USER_DEFINED = b"\x18\x04"
MODEL_VARIANTS = {
    "as published": lambda: b"",
    "compatibility forms, squeezed": lambda: encode_field(
        3, rules("nmt_nfkc") + DUMMY_SPACE + SQUEEZE + ESCAPE
    ),
    "case folded, no dummy space": lambda: encode_field(
        3, rules("nfkc_cf") + NO_DUMMY_SPACE + NO_SQUEEZE + ESCAPE
    ),
    "space as suffix": lambda: encode_field(2, SPACE_AS_SUFFIX)
    + encode_field(3, SQUEEZE),
    "unigram": lambda: encode_field(2, UNIGRAM),
    "protected symbol": lambda: (
        encode_field(1, encode_field(1, "ﬁ①".encode()) + USER_DEFINED)
        + encode_field(3, rules("nfkc") + DUMMY_SPACE + SQUEEZE + ESCAPE)
    ),
}


@pytest.fixture(scope="module")
def published(tokenizer_dir):
    return (tokenizer_dir / "piece_bpe_32k.model").read_bytes()


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
def test_ids_and_spans_match_sentencepiece(published, variant):
    model_proto = published + MODEL_VARIANTS[variant]()
    codec = SentencePieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)

    def assert_matches_reference(texts):
        for text, actual in zip(
            texts, codec.encode(pa.array(texts), False, False, True).to_pylist()
        ):
            pieces = reference.encode_as_proto(text).pieces
            assert list(zip(actual["ids"], actual["starts"], actual["ends"])) == [
                (p.id, p.begin, p.end) for p in pieces
            ]
            assert actual["decoded"] == reference.decode(
                [*actual["ids"], reference.eos_id()]
            )

    assert_matches_reference(
        [text[:5000] for text in EDGE_CASE_TEXTS[1:]] + ["aﬁ①b ﬁ ①"]
    )
    settings(deadline=None, max_examples=60)(
        given(st.lists(st.text(ALPHABET), min_size=1))(assert_matches_reference)
    )()


def test_round_trips_documents_and_edge_case_rows(
    spark, small_dir, documents, published, tmp_path
):
    reference = SentencePieceProcessor(model_proto=published)
    rows = [*documents, documents[0], *({"text": text} for text in EDGE_CASE_TEXTS)]

    def build_expected_row(doc):
        ids = reference.encode(doc["text"] or "", add_eos=True)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), reference.decode(ids))
        )
        return doc.get("doc_id"), len(ids), *digests, len((doc["text"] or "").encode())

    assert_rows(
        piece_round_trips(spark, write_tables(tmp_path, small_dir, documents=rows)),
        map(build_expected_row, rows),
    )


def test_byte_spans_split_source_text_into_pieces(spark):
    [actual] = evaluate(
        spark,
        lambda text: encode_pieces(text, add_start=True, add_end=True),
        ["héllo ꙮ"],
    )
    surfaces = [
        "héllo ꙮ".encode()[start:end].decode()
        for start, end in zip(actual["starts"], actual["ends"])
    ]
    assert (actual["ids"][0], actual["ids"][-1], actual["decoded"]) == (1, 2, None)
    assert (
        surfaces[0] == ""
        and surfaces[-4:] == ["", "", "ꙮ", ""]
        and "".join(surfaces) == "héllo ꙮ"
    )


def test_decode_handles_empty_null_and_invalid_ids(spark, published):
    hello_ids = SentencePieceProcessor(model_proto=published).encode(
        "hello", add_eos=True
    )
    arrays = [hello_ids, [], None, [5, None], [-1], [32_000]]
    assert evaluate(spark, decode_pieces, arrays, pa.list_(pa.int32())) == [
        "hello",
        "",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_and_missing_model(spark, monkeypatch):
    assert make_documents_df(spark, []).select(encode_pieces("text")).collect() == []
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        encode_pieces("text")
