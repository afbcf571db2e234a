"""Token files and packing: exact round trips against the tokenizer itself."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadwatch.llm.encoding import encoder
from roadwatch.llm.packing import pack_documents, piece_checksums, plan
from roadwatch.llm.token_files import read_token_files, token_checksums, write_token_files
from roadwatch.session import scratch_path

ODD = [None, "", "a  b", "a \n b", " x", "\t a b  ", "a b", "I'm it 's  't", "é x ̈a ﬁ ΟΔΟΣ", "<|endoftext|> a", "z" * 5000, "a  b", "b., c.. ²., é, ., a_. ½. a's. 's.", "x a\x03 \x03 \x03b.\x03 c",
       "x İstanbul İ abc", "BELEDİYESİ. x BELEDİYESİ. İ, ŞTİ.,", "a <|endoftext|> b<|endoftext|>. <|startoftext|>", " <|endoftext|>  x", "한글 한 ª ʰ", "ĠA Ġ Ġa"]


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def documents(spark, data_root):
    real = [r["text"] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    return dict(enumerate(ODD + real))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 7) for i, t in reversed(texts.items())], "doc_id long, text string, tokens int")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_whole_texts_do(name, spark, data_root):
    texts = [t or "" for t in documents(spark, data_root).values()]
    whole = tokenizer(name)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    for text, ids in zip(texts, encoder(path).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_random_characters_encode_as_whole_texts_do(name):
    draw, whole = random.Random(9), tokenizer(name)
    signs = [*"  ..,,aBcİıßéǅʰª²½٣'’-_\n\t\x03\u0301\u0307\u200d\ufeffก한あΣς", "<|endoftext|>", "'s"]
    texts = ["".join(draw.choice(signs) if draw.random() < 0.9 else chr(draw.randrange(32, 0xD7FF)) for _ in range(60)) for _ in range(3000)]
    encode = encoder(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode
    wrong = [t for t, ids in zip(texts, encode(texts), strict=True) if np.frombuffer(ids, "<u4").tolist() != whole.encode(t, add_special_tokens=False).ids]
    assert not wrong, (len(wrong), min(wrong, key=len))


def test_token_files_round_trip(spark, data_root):
    texts, path = documents(spark, data_root), scratch_path(spark, "token-test")
    name = "byte_bpe_50k.json"
    write_token_files(frame(spark, texts), path, os.path.join(os.environ["TOKENIZER_DIR"], name), 2)
    whole, start, expected = tokenizer(name), 0, []
    for i, text in texts.items():
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_checksums(spark, path).collect())) == expected
    first = read_token_files(spark, path).where("doc_id = 2").first()
    assert first["tokens"] == [*whole.encode("a  b", add_special_tokens=False).ids, 2]


def test_empty_token_files(spark):
    path = scratch_path(spark, "token-test")
    write_token_files(frame(spark, {0: "a"}).limit(0), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    assert token_checksums(spark, path).count() == 0


def test_packing_places_every_token_once(spark, data_root):
    texts, name = documents(spark, data_root), "word_bpe_49k.json"
    whole = tokenizer(name)
    ids = {i: np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in texts.items()}
    packed = pack_documents(frame(spark, texts), os.path.join(os.environ["TOKENIZER_DIR"], name), 2, window=512)
    pieces = packed.collect()
    sums = {(p["sequence_id"], p["offset"]): p["ids_crc32"] for p in piece_checksums(packed).collect()}
    assert len(sums) == len(pieces)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        part = ids[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        assert p["ids"] == part.tolist() and zlib.crc32(part.tobytes()) == sums[p["sequence_id"], p["offset"]]
        assert p["doc_tokens"] == len(ids[p["doc_id"]])
        by_doc[p["doc_id"]].append((p["start"], p["length"]))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for spans, full in [*((s, len(ids[i])) for i, s in by_doc.items()), *((s, None) for s in by_sequence.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at and length > 0
            at += length
        assert at == full if full else at == 512 or at.bit_count() == 1
    assert set(by_doc) == set(texts)


def test_plan_fills_sequences_with_whole_documents():
    sequences = plan([30, 70] * 50 + [20, 30, 50] * 40, 100)
    assert len(sequences) == 90
    assert all(sum(n for _, _, n in s) == 100 for s in sequences)
    assert sum(map(len, sequences)) <= 220 + 5
    assert plan([], 100) == []
