"""Language identification by compression with per-language dictionaries."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.words import id_text

UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")


def distinct_words(text: str) -> str:
    """The words of letters in ``text``, in lower case, each where it occurs first.

    Repeated words would compress alike in every language and hide the others.
    """
    return " ".join(dict.fromkeys(LETTERS.findall(text.lower())))


def learn_dictionaries(docs: DataFrame, per_language: int = 400) -> dict[str, bytes]:
    """Raw text to compress with for each non-null ``lang`` of ``docs(doc_id, text, lang)``.

    A sample bounded by rows: the whole texts of ``per_language`` documents, those
    whose ids hash lowest. Ids are chosen first, so texts are read for the sample
    only; where rows share an id, no more than ``per_language`` of them are taken.
    Only the distinct words of each text leave the executors. Of a language's words
    the compressor reaches the last megabyte; longer samples add nothing.
    """
    by_id = (F.xxhash64("doc_id"), F.col("doc_id"))
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    place = lambda *more: F.row_number().over(Window.partitionBy("lang").orderBy(*by_id, *more))
    chosen = known.select("doc_id", "lang").withColumn("place", place()).where(F.col("place") <= per_language)
    chosen = chosen.select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang")).distinct()
    texts = known.join(F.broadcast(chosen), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("lang") == F.col("_lang")), "left_semi")
    sample = texts.withColumn("place", place("text")).where(F.col("place") <= per_language)

    @F.pandas_udf("string")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(distinct_words)

    by_language: dict[str, list[str]] = {}
    for r in sorted(sample.select("lang", "place", words("text").alias("words")).collect()):
        by_language.setdefault(r["lang"], []).append(r["words"])
    return {lang: "\n".join(parts).encode() for lang, parts in by_language.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], block: int = 4000, margin: float = 0.02, level: int = 3) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``reliable`` to ``docs(doc_id, text)``.

    All distinct words of each text are compressed, in blocks of ``block``
    characters, with every language's dictionary; the language that gives the fewest bytes wins, the
    first by name of equals. ``score`` is the part of the next one's bytes that
    it saves, 0 to 1, and ``reliable`` tells whether that is ``margin`` or more.
    A null text, one without letters, or an empty ``dictionaries`` gives ``und``,
    0 and false. Other columns of ``docs`` are dropped.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressors = []
        for lang, data in sorted(dictionaries.items()):
            own = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(level=level)
            compressors.append((lang, zstandard.ZstdCompressor(level=level, dict_data=own, write_content_size=False, write_dict_id=False)))

        def best(text: str | None) -> tuple[str, float, bool]:
            text = distinct_words(text or "")
            if not text or not compressors:
                return UNKNOWN, 0.0, False
            parts = [text[i : i + block].encode() for i in range(0, len(text), block)]
            sizes = sorted((sum(len(c.compress(p)) for p in parts), lang) for lang, c in compressors)
            saved = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            return sizes[0][1], saved, saved >= margin

        for batch in batches:
            found = pd.DataFrame([best(t) for t in batch["text"]], columns=["lang_pred", "score", "reliable"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    found = docs.select(id_text(), "text").mapInPandas(predict, "doc_id string, lang_pred string, score double, reliable boolean")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
