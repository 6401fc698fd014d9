import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadflow.llm.bpe import decode_ids, encode_and_decode, encode_texts, prefix_text_encoder
from leadflow.llm.token_files import id_checksums, read_token_ids, write_token_ids
from leadflow.session import new_work_path


@pytest.fixture(scope="module")
def library(word_bpe):
    return Tokenizer.from_str(word_bpe)


def _texts():
    rng = random.Random(2)
    letters = "aeiou tnshrdl 'sém\x1c\x85\xa0 ·²_-!!12 日本İΣσǰ́Ж😀\n\t"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(400)]
    return [None, "", " ", "<|endoftext|>x<|startoftext|>", "It's </w> I'LL", "aaaaaaaaaaaaaaab" * 9, "the cat " * 20_000, *texts]


def test_ids_and_text_equal_the_library(spark, library, word_bpe):
    texts = _texts()
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = {r.id: r for r in encode_and_decode(df, word_bpe).collect()}
    encoded = encode_texts(df, word_bpe)
    assert {r.id: r.ids for r in encoded.collect()} == {i: r.ids for i, r in rows.items()}
    assert {r.id: r.decoded for r in decode_ids(encoded, word_bpe).collect()} == {i: r.decoded for i, r in rows.items()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids, repr(text)
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(df.limit(0), word_bpe).collect() == []


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=40))
def test_any_text_equals_the_library(library, word_bpe, text):
    ids = np.frombuffer(prefix_text_encoder(word_bpe)(text), "<u4").tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, library, word_bpe):
    texts = _texts()
    ids = [None, *random.Random(4).sample(range(1000), len(texts) - 2), 5_000]
    rows = [(i, t, "x") for i, t in zip(ids, texts)] + [(5_000, "a repeated id", "y")] * 2
    path = new_work_path(spark, "token-files-test")
    write_token_ids(spark.createDataFrame(rows, "doc_id long, text string, ids string"), word_bpe, path, end_id=1)
    got = read_token_ids(spark, path).orderBy("start").collect()
    want = sorted((i if i is not None else -1, library.encode(t or "", add_special_tokens=False).ids + [1]) for i, t, _ in rows)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.ids) for r in got) == want
    assert [r.doc_id or -1 for r in got] == [i if i > 0 else -1 for i, _ in want]
    assert [r.start for r in got] == [0, *np.cumsum([len(r.ids) for r in got]).tolist()[:-1]]
    sums = {(r.start, r.n_tokens, r.ids_crc32) for r in id_checksums(read_token_ids(spark, path)).collect()}
    assert sums == {(r.start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4"))) for r in got}
    one = read_token_ids(spark, path).where("doc_id = 5000")
    assert one.count() == 3


def test_empty_token_files(spark, word_bpe):
    path = new_work_path(spark, "token-files-test")
    write_token_ids(spark.createDataFrame([], "doc_id long, text string"), word_bpe, path, end_id=1)
    assert read_token_ids(spark, path).collect() == []


def test_long_pieces_are_not_kept(word_bpe):
    encoder = prefix_text_encoder(word_bpe)
    before = len(encoder.piece_ids), len(encoder.word_ids)
    for i in range(50):
        encoder("x" * 10_000 + chr(97 + i % 26) * i)
    assert (len(encoder.piece_ids), len(encoder.word_ids)) == before
