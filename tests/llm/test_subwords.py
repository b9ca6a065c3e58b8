"""Merge encoding against the sentencepiece library, and exact round trips with dropout."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece

from snapledger.llm.subwords import MODEL_FILE, PieceCodec, encode_documents, read_pieces
from tests.llm.rows import frame, odd_rows, with_clashing_columns

TEXTS = [r[1] for r in odd_rows() if r[1]] + ["▁ literal  blanks   here \n\n x", "  \t", "<s>"]


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def test_without_dropout_it_equals_the_library(model_path):
    codec = PieceCodec(read_pieces(model_path))
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for text in TEXTS:
        if "▁" not in text:  # the library can't tell this character from a blank
            assert list(codec.encode(text)) == library.encode(text), text[:80]


def test_dropout_varies_with_the_seed_and_decodes_to_the_text(model_path):
    pieces = read_pieces(model_path)
    codecs = [PieceCodec(pieces, 0.3, seed) for seed in (1, 1, 2)]
    for text in TEXTS:
        a, b, c = (codec.encode(text, 5) for codec in codecs)
        assert a == b and all(codec.decode(x) == text for codec, x in zip(codecs, (a, b, c)))
        assert len(set(text.split())) < 40 or a != c


def test_both_ways_to_merge_agree(model_path):
    codec = PieceCodec(read_pieces(model_path), 0.3, 7)
    for part in {" " + word for text in TEXTS for word in text[:5000].split()}:
        for key in range(3):
            bits = codec.skipped(key, np.array([5]), 3 * len(part[:200]))[0]
            skips = sum(1 << i for i, bit in enumerate(bits) if bit)
            assert codec.merge_short(part[:200], skips)[0] == codec.merge_long(
                part[:200], bits.tobytes())


def test_words_merged_side_by_side_equal_words_merged_alone(model_path):
    codec = PieceCodec(read_pieces(model_path), 0.3, 7)
    words = sorted({word[:60] for text in TEXTS for word in text[:5000].split()})
    words += [f"{word}{i}/{word}-long-word"[:60] for i, word in enumerate(words * 9)][:500]
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    starts = np.cumsum([0, *map(len, words)])
    keys, places = np.arange(len(words)).astype(np.uint64) % 3, np.arange(len(words))
    found = codec.merge_parts(codes, starts, keys, places)
    for i, word in enumerate(words):
        alone = codec.merge_long(word, codec.skipped(
            keys[i], places[i:i + 1], 3 * len(word))[0].tobytes())
        begins = np.flatnonzero(found[starts[i]:starts[i + 1]] != codec.table.gone).tolist()
        assert [word[a:b] for a, b in zip(begins, begins[1:] + [None])] == alone


def test_new_words_are_not_merged_one_by_one(model_path, monkeypatch):
    codec, alone = PieceCodec(read_pieces(model_path), 0.1, 7), []
    for name in ("merge_short", "merge_long"):
        merge = getattr(codec, name)
        monkeypatch.setattr(codec, name, lambda part, skips, merge=merge: (
            alone.append(part), merge(part, skips))[1])
    text = " ".join(f"word{i:x}ing" for i in range(20_000)) + " " + "long" * 10 + " " + "long" * 20
    assert codec.decode(codec.encode(text)) == text
    assert alone == [" " + "long" * 10, " " + "long" * 20]


def test_texts_encoded_together_equal_texts_encoded_alone(model_path):
    codec = PieceCodec(read_pieces(model_path), 0.3, 7)
    texts = ["", *TEXTS, "", "\n", "a", ""]
    ids, ends = codec.encode_all(texts, range(len(texts)))
    for key, (text, found) in enumerate(zip(texts, np.split(ids, ends))):
        assert found.tolist() == codec.encode(text, key).tolist()
        assert codec.decode(found.tolist()) == text
    assert len(codec.encode_all(["", ""], [0, 1])[0]) == 0 and not codec.encode("")


def test_remembered_words_are_split_like_new_ones(model_path):
    pieces = read_pieces(model_path)
    used = PieceCodec(pieces, 0.3, 7)
    for key in range(30):
        for text in TEXTS[3:8]:
            assert used.encode(text[:300], key) == PieceCodec(pieces, 0.3, 7).encode(
                text[:300], key)


def test_a_word_is_split_in_many_ways(spark, model_path):
    codec = PieceCodec(read_pieces(model_path), 0.1, 7)
    word = " internationalization"
    ways = {tuple(codec.encode(word[1:], key)) for key in range(300)}
    assert len(ways) > 20
    once = len(codec.encode(word[1:] + word * 99, 1))
    plain = len(PieceCodec(read_pieces(model_path)).encode(word[1:] + word * 99))
    assert once > plain and once % 100  # the places of one text differ
    text = "the same sentence stands in every one of these repeated rows " * 5
    rows = encode_documents(frame(spark, [(1, text, None, None, None)] * 40), model_path).collect()
    assert len({tuple(r["pieces"]) for r in rows}) == 40


def test_partitions_do_not_change_the_pieces(spark, model_path):
    docs = frame(spark).unionByName(frame(spark)).unionByName(frame(spark).where("doc_id = 7"))
    one, many = (sorted((str(r["doc_id"]), tuple(r["pieces"])) for r in encode_documents(
        docs.repartition(n), model_path).collect()) for n in (1, 5))
    assert one == many and len(one) == docs.count()


def test_every_row_is_encoded(spark, model_path):
    docs = with_clashing_columns(frame(spark))
    rows = encode_documents(docs, model_path).collect()
    assert len(rows) == docs.count() and all(r["restored"] for r in rows)
    assert all(r["n_pieces"] == len(r["pieces"]) for r in rows)
    assert encode_documents(frame(spark, []), model_path).count() == 0
