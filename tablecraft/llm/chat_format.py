"""Chat formatting: conversations as token ids with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.byte_bpe import default_ranks_path, read_ranks

#: The template's control strings, which take the ids after the vocabulary's:
#: a role follows the first, its text the second, and the third ends the turn.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")
#: Strings that this or other common chat templates treat as control strings. A
#: text that holds one gets a backslash after the string's first character, and
#: one more for each that stands there already.
MARKED = re.compile(r"([<\[])(\\*)(?=\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)")
ESCAPED = re.compile(r"([<\[])(\\*)\\(?=\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)")


def escape(text: str) -> str:
    """``text`` without any control string; :func:`unescape` undoes it."""
    return MARKED.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def _tokenizer(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    first = max(ranks.values()) + 1
    return tiktoken.Encoding("chat", pat_str=split, mergeable_ranks=ranks, special_tokens={c: first + i for i, c in enumerate(CONTROLS)})


def format_chats(turns: DataFrame, ranks_path: str | None = None, learn: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``n_turns``, ``ids`` (little-endian unsigned 32-bit
    token ids) and ``spans``: pairs of positions in ``ids`` between which a text
    of the role ``learn`` lies, for :func:`loss_mask`. Each role and text is
    encoded by itself, and the control ids are set between them, so no text can
    produce one. Turns are encoded row by row; only their ids meet by
    conversation. They stand in the order of ``turn``, then role, then text;
    repeated rows stay. A null role or text is empty, and so is a missing one
    when read back; a null ``conv_id`` is a conversation.
    """
    ranks = turns.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = _tokenizer(ranks.value).encode_ordinary
        for texts in batches:
            yield pd.Series([np.array(encode(escape(t)), "<u4").tobytes() for t in texts], dtype=object)

    first = max(ranks.value.values()) + 1
    turn, text, end = (F.lit(int(first + i).to_bytes(4, "little")) for i in range(len(CONTROLS)))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select(
        "conv_id", "turn", "role", F.sha2("text", 256).alias("order"),
        F.concat(turn, encoded("role"), text).alias("head"), encoded("text").alias("body"),
    )
    parts = F.array_sort(F.collect_list(F.struct("turn", "role", "order", F.concat("head", "body", end).alias("ids"),
        (F.octet_length("head") / 4).cast("int").alias("before"), (F.octet_length("body") / 4).cast("int").alias("length"))))
    whole = rows.groupBy("conv_id").agg(parts.alias("turns"))

    @F.pandas_udf("struct<ids:binary,spans:array<int>>")
    def joined(turns: pd.Series) -> pd.DataFrame:
        """The ids of all turns, and where the texts to learn from lie: each turn starts at the sum of the lengths before it."""
        out = []
        for parts in turns:
            ends = np.cumsum([len(x["ids"]) // 4 for x in parts])
            texts = [(e - len(x["ids"]) // 4 + x["before"], x["length"]) for e, x in zip(ends.tolist(), parts) if x["role"] == learn]
            out.append((b"".join(x["ids"] for x in parts), [at for a, n in texts for at in (a, a + n)]))
        return pd.DataFrame(out, columns=["ids", "spans"])

    done = whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"), joined("turns").alias("chat"))
    return done.select("conv_id", "n_turns", "chat.ids", "chat.spans")


def loss_mask(n: int, spans: np.ndarray) -> np.ndarray:
    """True for the tokens to learn from: the prefix sums of +1 where a span
    opens and -1 where it closes."""
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, spans[::2], 1)
    np.add.at(steps, spans[1::2], -1)
    return np.cumsum(steps)[:n] > 0


def read_chats(chats: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Reads the conversations back from the output of :func:`format_chats`.

    Returns ``conv_id``, ``formatted`` (the whole as text, control strings
    included), ``turns`` (an array of ``role`` and ``text``) and ``learned`` (the
    text under the loss mask), texts unescaped.
    """
    ranks = chats.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))
    opens, divides, closes = map(re.escape, CONTROLS)
    one = re.compile(f"{opens}(.*?){divides}(.*?){closes}", re.DOTALL)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(ranks.value)
        for batch in batches:
            rows = []
            for conv_id, ids, spans in zip(batch["conv_id"], batch["ids"], batch["spans"]):
                ids = np.frombuffer(ids, "<u4")
                mask = loss_mask(len(ids), np.asarray(spans, np.int64))
                cuts = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
                learned = [unescape(tokenizer.decode(ids[a:b].tolist())) for a, b in zip(cuts[::2], cuts[1::2])]
                formatted = tokenizer.decode(ids.tolist())
                turns = [{"role": unescape(r), "text": unescape(t)} for r, t in one.findall(formatted)]
                rows.append((conv_id, formatted, turns, "".join(learned)))
            yield pd.DataFrame(rows, columns=["conv_id", "formatted", "turns", "learned"]).astype({"conv_id": batch["conv_id"].dtype})

    return chats.select("conv_id", "ids", "spans").mapInPandas(read, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned string")
