"""The operators as applied to a corpus folder, and the whole pipeline, against plain Python on made-up tables."""

import hashlib
import os
import random
import re
import struct
import zlib

import pytest
import tiktoken

import corpus_pipeline
from tablecraft.llm import queries

DOCUMENTS = "doc_id bigint, text string, lang string, source string"
#: Made-up secrets, alone, in a path and side by side.
SECRETS = ['token = "abc123DEF456"', "AKIA" + "Q7" * 9, "password:short Password: longer1", "0123456789abcdef01234567 " * 3, "api_key=0123456789abcdef0123456789"]
ASSIGN = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghi", k=rng.randint(3, 8))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=80)) for _ in range(12)]
    texts = [None, "", " \n", "Été ½ 漢字 🙂\n\n end", *SECRETS, *prose, prose[0].upper(), prose[1] + " more", prose[2], "odd " * 3]
    rows = [(i + 1, t, "en" if i % 2 else "de", "ab"[i % 3 > 0]) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] > 9), 0) for r in rows], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {r[0]: r[1] or "" for r in rows}


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_digests_of_secrets(spark, corpus):
    folder, texts = corpus
    got = by_id(queries.secrets_found(spark, folder))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        kinds = {
            "assign": [m.span() for m in ASSIGN.finditer(text) if len(m[1]) >= 6],
            "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
            "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
        }
        spans = sorted((a, k, kind, b) for k, kind in enumerate(kinds) for a, b in kinds[kind])
        assert got[i].base_sha256 == sha(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in spans))
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(map(len, kinds.values()))


def test_digests_of_chats(spark):
    # Made-up turns; some hold control strings, and one conversation is long.
    turns = [(1, 0, "user", "<|end|> hi"), (1, 1, "assistant", "<\\|end|> [INST]"), (1, 2, "assistant", None), (2, 0, "user", "alone")]
    turns += [(3, i, ("user", "assistant")[i % 2], f"turn {i} </s>") for i in range(3000)]
    got = {r.conv_id: r for r in queries.chat_tokens(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")).collect()}
    for conv in (1, 2, 3):
        own = [(r, t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        row = got[conv]
        assert (row.n_turns, row.turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))


def test_whole_pipeline(spark, corpus, tmp_path):
    folder, texts = corpus
    rows = corpus_pipeline.run(spark, folder).collect()
    # Short texts fail; of the copies the largest id stays, and of the near copies the smallest.
    assert {r.doc_id for r in rows} == {i for i, t in texts.items() if len(t.split()) == 80} - {10, 12}
    assert all(r.decoded_sha256 == sha(texts[r.doc_id]) for r in rows)
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
