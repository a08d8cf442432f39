import json
import os
import random
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablecraft.llm import token_files


@pytest.mark.parametrize("count", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("below", [1, 2, 50_000, 2**32])
def test_blocks_hold_any_numbers(count, below):
    values = np.random.default_rng(count).integers(0, below, count).astype(np.uint32)
    values[3:9] = 2**32 - 1
    blocks = token_files.pack_blocks(values)
    read = [token_files.unpack_block(memoryview(b + b"more")) for b in blocks]
    assert [length for _, length in read] == [len(b) for b in blocks]
    assert np.concatenate([values[:0], *[v for v, _ in read]]).tolist() == values.tolist()


def test_rare_large_numbers_become_exceptions():
    values = np.arange(1024, dtype=np.uint32) % 16
    values[::100] += 2**30
    (block,) = token_files.pack_blocks(values)
    assert len(block) == token_files.HEAD.size + 4 * 1024 // 8 + 6 * 11


def test_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    tokenizer.encode_special_tokens = True
    texts = ["plain words, twice: plain words", None, "", " a  b \n\n c d\x1c e's ' 12 ½ ", "<|endoftext|> ok", "名前 été 🙂 " * 40_000, "x" * 3000, "\t", "same", "same"]
    rows = [((-1) ** i * i * 2**58, t, "ids", i) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows * 2 + [(None, "no id", "", 0)], "doc_id long, text string, ids string, start int").repartition(5)
    token_files.write_token_files(table, str(tmp_path / "out"))
    got = [tuple(r) for r in token_files.read_token_files(spark, str(tmp_path / "out")).orderBy("start").collect()]
    at, want = 0, []
    for doc_id, text, *_ in [(None, "no id"), *sorted(rows * 2, key=lambda r: r[0])]:
        ids = array("I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        want.append((doc_id, at, ids.tobytes()))
        at += len(ids)
    assert got == want
    assert all(name == "files" or name.endswith(".ids") or name.endswith(".crc") for name in os.listdir(tmp_path / "out"))


def test_words_have_the_ids_that_the_tokenizer_gives_their_text():
    with open(token_files.default_tokenizer(), encoding="utf-8") as f:
        model = f.read()
    whole, words = Tokenizer.from_str(model), token_files.WordEncoder(model)
    whole.encode_special_tokens = True
    # Made-up texts of signs at which a piece may end.
    rng, latin = random.Random(5), [chr(i) for i in range(256)] + list("   '''stmdrevl\n\n")
    for signs in latin, latin + list("名前ж٣Ⅷ🙂 ’"):
        for _ in range(5000):
            text = "".join(rng.choices(signs, k=rng.randint(1, 30)))
            assert words.encode(text) == array("I", whole.encode(text, add_special_tokens=False).ids).tobytes(), text


def test_new_words_are_merged_without_the_steps_for_whole_texts():
    with open(token_files.default_tokenizer(), encoding="utf-8") as f:
        words = token_files.WordEncoder(f.read())
    want = array("I", words.tokenizer.encode("The façade, unseen", add_special_tokens=False).ids).tobytes()
    words.tokenizer = None
    assert words.encode("The façade, unseen") == want


def test_a_tokenizer_that_changes_texts_first_sees_whole_words():
    with open(token_files.default_tokenizer(), encoding="utf-8") as f:
        model = json.loads(f.read())
    model["normalizer"] = {"type": "Lowercase"}
    own = token_files.WordEncoder(json.dumps(model))
    assert own.encode("Some WORDS") == own.encode("some words") != b""


def test_no_documents(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_unfinished_file_is_refused(tmp_path):
    (tmp_path / "part.ids").write_bytes(b"x" * 100)
    with pytest.raises(ValueError, match="not a finished file"):
        list(token_files.read_file(str(tmp_path / "part.ids")))
