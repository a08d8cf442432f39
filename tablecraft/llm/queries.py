"""The operators applied to the tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm import byte_bpe, chat_format, exact_dedup, filter_audit, hard_negatives, language_id, mixing, ngram_join, quality_ranking, quality_rules, repeated_lines, secret_scan, token_files
from tablecraft.session import work_dir
from tablecraft.sources.tables import read_table


def _fold(parts: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents linked by 75% of their five-word shingles."""
    return ngram_join.near_duplicates(read_table(spark, sf_dir, "documents"), width=5, percent=75)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned on four fifths of the labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    ranking = quality_ranking.learn_ranking(docs.where(~held_out), read_table(spark, sf_dir, "labels"), cutoff=0.3)
    return quality_ranking.ranked(docs, ranking).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes."""
    return mixing.mix(read_table(spark, sf_dir, "documents"), weights=(3, 1, 2), budget=1.5, most=2.0)


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts and places."""
    found = secret_scan.find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda x: x["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in secret_scan.BASE_KINDS],
        F.sha2(secret_scan.listed(known), 256).alias("base_sha256"), secret_scan.listed(F.col("secrets")).alias("spans"), count("random").alias("n_random"),
    )


def chat_tokens(turns: DataFrame) -> DataFrame:
    """Format conversations as tokens and read them back, with digests of what was read."""
    formatted = chat_format.format_chats(turns)
    read = chat_format.read_chats(formatted)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of its copies."""
    return exact_dedup.exact_copies(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines and sentences that an earlier document holds already."""
    return repeated_lines.repeated_units(read_table(spark, sf_dir, "documents"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned on three quarters of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    found = language_id.identify(docs, language_id.learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether quality rules keep it."""
    judged = quality_rules.judged(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule")


def token_digests(docs: DataFrame, *more: str) -> DataFrame:
    """Encode ``docs(doc_id, text)`` by byte-level BPE, decode again, and digest both.

    ``more`` names columns to return besides, such as ``ids``.
    """
    return byte_bpe.encode_and_decode(docs.select("doc_id", "text")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), *more
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they give."""
    return token_digests(read_table(spark, sf_dir, "documents"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five text filters removes, in every order of them and for every language."""
    failures = filter_audit.failed_filters(read_table(spark, sf_dir, "documents"))
    return filter_audit.filter_orders(filter_audit.combinations(failures, read_table(spark, sf_dir, "labels")))


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of every document to binary files, and list what they hold."""
    folder = work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), folder)
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def anchor_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, compared as whole 256ths.

    Every seventh embedding gets the next label first, as noise among the labels.
    """
    given = read_table(spark, sf_dir, "embeddings")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = given.where(finite).select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"),
    )
    return hard_negatives.hard_negatives(rows, rows.where("vec_id % 100 = 0"))
