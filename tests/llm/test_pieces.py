"""Test piece ids, spans and decoded text against the `sentencepiece` package."""

import os
import random
from hashlib import sha256
from importlib.resources import files
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyhouse.llm import queries
from tallyhouse.llm.pieces import decode_pieces, encode_pieces
from tests.llm.support import (
    make_documents_df,
    read_snapshot_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows, frame, get_physical_plan, collect_rows

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Synthetic fragments covering out-of-vocabulary characters and normalisation rules that
# expand, merge or delete characters, or produce spaces.
FRAGMENTS = [
    *"the token izer A e o . 12 <s> <unk> <0x41> ▁ ﬁ ㍿ ｶ ﾞ ¨ ½ ﷺ 日本語 𐍈 😀 �".split(),
    *[" ", " ", "   ", "\t", "\r\n", "\0", "\x01", "\xa0"],
    *map(chr, [0x200B, 0x3000, 0x0301, 0x0302, 0x0323, 0x1100, 0x1161, 0x11A8]),
]


def make_model_variant(
    output_dir, rules=None, adds_space=True, trims_spaces=False, byte_fallback=True
):
    """Write a copy of the model with different settings and return its path.

    `rules` names one of the precompiled character maps bundled with `sentencepiece`.
    """
    model = ModelProto.FromString(Path(MODEL_PATH).read_bytes())
    normalizer_spec = model.normalizer_spec
    normalizer_spec.add_dummy_prefix, normalizer_spec.remove_extra_whitespaces = (
        adds_space,
        trims_spaces,
    )
    if rules:
        charsmap_path = files("sentencepiece") / "package_data" / f"{rules}.bin"
        normalizer_spec.precompiled_charsmap = charsmap_path.read_bytes()
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    (output_dir / "edited.model").write_bytes(model.SerializeToString())
    return str(output_dir / "edited.model")


SETTINGS = [
    {},
    {"trims_spaces": True},
    {"rules": "nmt_nfkc", "trims_spaces": True},
    {"rules": "nmt_nfkc_cf"},
    {"rules": "nfkc", "adds_space": False, "byte_fallback": False},
    {"rules": "nmt_nfkc", "adds_space": False, "trims_spaces": True},
]


def assert_matches_sentencepiece(spark, model_path, texts):
    processor = SentencePieceProcessor(model_file=model_path)
    actual = collect_rows(
        decode_pieces(
            encode_pieces(make_documents_df(spark, texts), model_path), model_path
        )
    )
    assert len(actual) == len(texts)
    for _, text, pieces, decoded in actual:
        expected = processor.encode((text or "").encode(), return_type="proto").pieces
        spans = zip(
            pieces["ids"], pieces["offsets"][:-1], pieces["offsets"][1:], strict=True
        )
        assert list(spans) == [
            (piece.id, piece.begin, piece.end) for piece in expected
        ], repr(text)[:200]
        assert decoded == processor.decode(pieces["ids"])


@pytest.mark.parametrize("settings", SETTINGS, ids=str)
def test_ids_spans_and_decoded_text_match_sentencepiece(spark, tmp_path, settings):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=n % 12)) for n in range(4000)]
    assert_matches_sentencepiece(spark, make_model_variant(tmp_path, **settings), texts)


@pytest.mark.parametrize("settings", SETTINGS[:2] + SETTINGS[4:], ids=str)
def test_decoding_arbitrary_ids_matches_sentencepiece(spark, tmp_path, settings):
    model_path = make_model_variant(tmp_path, **settings)
    rng = random.Random(1)
    processor = SentencePieceProcessor(model_file=model_path)
    piece_names = "<unk> <s> </s> ▁ ▁▁ ▁the in <0x20> <0x00> <0xC3> <0xA9> <0xE2> <0x96> <0x81> <0xFF>"
    candidate_ids = processor.piece_to_id(piece_names.split())
    id_sequences = [rng.choices(candidate_ids, k=n % 7) for n in range(3000)]
    decoded_df = decode_pieces(
        frame(spark, "ids array<long>", [(ids,) for ids in id_sequences]),
        model_path,
        "ids",
    )
    assert [text for _, text in collect_rows(decoded_df)] == [
        processor.decode(ids) for ids in id_sequences
    ]


# Synthetic user-defined pieces: nested, overlapping, containing spaces, or matching a
# normalisation rule.
RESERVED_PIECES = [
    "<P>",
    "<P>>",
    "P><",
    "<M>",
    "<|ﬁll|>",
    "▁<S>",
    "a b",
    " <x",
    "\n",
    "e",
    "▁the",
    "ｶ",
]


def add_reserved_pieces(model_path):
    model = ModelProto.FromString(Path(model_path).read_bytes())
    pieces_by_text = {piece.piece: piece for piece in model.pieces}
    for text in RESERVED_PIECES:
        piece = (
            pieces_by_text[text]
            if text in pieces_by_text
            else model.pieces.add(piece=text)
        )
        piece.type = ModelProto.SentencePiece.USER_DEFINED
    Path(model_path).write_bytes(model.SerializeToString())
    return model_path


@pytest.mark.parametrize("settings", SETTINGS, ids=str)
def test_user_defined_pieces_are_not_split_and_match_sentencepiece(
    spark, tmp_path, settings
):
    rng = random.Random(2)
    fragments = [*FRAGMENTS, *RESERVED_PIECES * 2, "<", "P", ">", "<P", "<S>"]
    texts = ["".join(rng.choices(fragments, k=n % 12)) for n in range(4000)]
    model_path = add_reserved_pieces(make_model_variant(tmp_path, **settings))
    assert_matches_sentencepiece(
        spark, model_path, [*texts, None, "<P", ">", "<P>" * 20_000]
    )


def test_spans_index_original_text_before_normalisation(spark, tmp_path):
    model_path = make_model_variant(tmp_path, "nmt_nfkc", trims_spaces=True)
    text = "  ﬁve   ｃａｔｓ "
    ((_, _, pieces),) = collect_rows(
        encode_pieces(make_documents_df(spark, [text]), model_path)
    )
    spans = zip(pieces["offsets"], pieces["offsets"][1:])
    assert [text.encode()[start:end].decode() for start, end in spans] == [
        "ﬁve",
        "   ｃａｔｓ",
    ]


def test_handles_merge_ties_and_null_empty_duplicate_and_long_texts(spark):
    texts = [
        None,
        "",
        "same",
        "same",
        "a" * 200_000,
        " " * 1001,
        "long text, ünï 𐍈 " * 80_000,
    ]
    assert_matches_sentencepiece(
        spark, MODEL_PATH, texts + [" " * n + "x" for n in range(40)]
    )


def test_handles_conflicting_columns_invalid_utf8_and_invalid_ids(spark):
    invalid_utf8_df = spark.sql("SELECT CAST(x'61ff' AS STRING) AS text")
    input_df = add_conflicting_columns(invalid_utf8_df, "pieces", "decoded", "ids")
    result_df = decode_pieces(encode_pieces(input_df, MODEL_PATH), MODEL_PATH)
    assert_rows(result_df.select("decoded", "ids"), [("a�", "clutter")])
    ids_df = frame(
        spark,
        "ids array<int>",
        [(None,), ([264, None],), ([32000],), ([-1],), ([264],)],
    )
    decoded_df = decode_pieces(ids_df.coalesce(1), MODEL_PATH, "ids").select("decoded")
    assert collect_rows(decoded_df) == [("",), (None,), (None,), (None,), ("a",)]


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    result_df = decode_pieces(
        encode_pieces(make_documents_df(spark, []), MODEL_PATH), MODEL_PATH
    )
    assert collect_rows(result_df) == [] and "Exchange" not in get_physical_plan(
        result_df
    )


def test_rejects_non_bpe_model(spark, tmp_path):
    model = ModelProto.FromString(Path(MODEL_PATH).read_bytes())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="not a byte-pair model"):
        encode_pieces(make_documents_df(spark, []), str(tmp_path / "other.model"))


def test_snapshot_document_digests_match_sentencepiece(spark, snapshot):
    processor = SentencePieceProcessor(model_file=MODEL_PATH)
    expected = []
    for row in read_snapshot_rows(snapshot, "documents"):
        text = row["text"] or ""
        ids = processor.encode(text)
        hash_inputs = (",".join(map(str, ids)), processor.decode(ids))
        digests = (sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((row["doc_id"], len(ids), *digests, len(text.encode())))
    assert_rows(queries.piece_digests(spark, snapshot), expected)
