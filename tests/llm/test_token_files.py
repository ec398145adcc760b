"""Token files: an exact round trip through the library's own encoding."""

from __future__ import annotations

import glob
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchline.llm import token_files
from touchline.sources.tables import read_table

CASES = [("word_bpe_49k.json", 49_408, 1, True), ("word_bpe_49k.json", 49_408, 49_407, True), ("byte_bpe_50k.json", 50_257, 50_256, False)]


def check(spark, docs, out, name, vocabulary, end_id, apart):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    token_files.write_tokens(docs, out, file, vocabulary, end_id, apart)
    tokenizer, start, expected = Tokenizer.from_file(file), 0, []
    for r in sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [end_id], "<u4")
        expected.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = sorted(map(tuple, token_files.read_index(spark, out).collect()), key=lambda r: r[1])
    assert found == expected
    mapped = [token_files.parse_file(np.memmap(f, np.uint8, "r")) for f in glob.glob(f"{out}/part-*") if os.path.getsize(f)]
    assert sum(len(ids) for ids, _, _ in mapped) == start
    return found


@pytest.mark.parametrize("case", CASES)
def test_made_up_texts(spark, tmp_path, case, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TEXT_BYTES", 4000)
    texts = [
        None, "", " ", "Hello,  World's\tend\n\n", "a\x1cb\x85c\u3000d e\u0301 É ΟΔΟΣ", "<|endoftext|> x<|startoftext|>y <|", '"', "日本 語 😀 \x00", "word " * 30000,
        "İstanbul ﬁ", "\r\n",
    ]
    rows = [(i * 7 - 20, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    check(spark, spark.createDataFrame(rows, "doc_id long, text string, value string"), str(tmp_path / "t"), *case)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert check(spark, docs, str(tmp_path / "t"), *CASES[0]) == []


def test_whole_table(spark, odd_root, tmp_path):
    check(spark, read_table(spark, odd_root, "documents"), str(tmp_path / "t"), *CASES[0])


def test_words_that_come_again_are_encoded_once(monkeypatch):
    monkeypatch.setattr(token_files, "WORDS_CACHED", 8)
    encoder = token_files.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2, True)
    encoded, together = [], encoder._together
    monkeypatch.setattr(encoder, "_together", lambda words: encoded.extend(words) or together(words))
    texts = ["alpha beta", "gamma delta epsilon zeta eta theta iota", "Alpha beta, alpha"]
    found = [encoder.encode([text])[0] for text in texts]
    assert found == encoder._alone(texts)
    assert sorted(encoded) == sorted(set(" ".join(texts[:2]).split()))
