"""Short-message text analytics: word counts, tokenizers, stop words, n-grams,
hashed and vocabulary term counts, tf-idf, per-class frequencies, a lemma
lookup, corpus size, word vectors, and spam classifiers.

Messages are (message_id, raw_label, body). The label is ``raw_label`` trimmed
and lower-cased; only 'ham' and 'spam' rows with a body train a classifier,
and every feature stage is fitted on training rows only.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    CountVectorizerModel,
    IndexToString,
    VectorAssembler,
    VectorSlicer,
    Word2Vec,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import text as tx
from tablecraft.operators import metrics, models, relational as rel
from tablecraft.session import checkpointed, work_dir
from tablecraft.sources.tables import read_table

SPAM_SEED = 12345
COUNT_SEED = 4242
VOCAB_SIZE = 262144


def _messages(spark, base_dir):
    return read_table(spark, base_dir, "messages")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-sensitive count of space-separated words over all bodies."""
    m = _messages(spark, base_dir)
    words = m.select(F.explode(tx.space_words(F.col("body"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


_SPACE_WORDS_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(body, ' +')) AS word FROM messages
           WHERE body IS NOT NULL)
"""
WORD_COUNT_SQL = _SPACE_WORDS_SQL + "SELECT word, COUNT(*) AS n FROM w WHERE word <> '' GROUP BY word"


def vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct space-separated words."""
    m = _messages(spark, base_dir)
    words = m.select(F.explode(tx.space_words(F.col("body"))).alias("word"))
    return words.agg(F.count_distinct("word").alias("n_words"))


VOCABULARY_SIZE_SQL = _SPACE_WORDS_SQL + "SELECT COUNT(DISTINCT word) AS n_words FROM w WHERE word <> ''"


def tokenize_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case each body and split it at every whitespace character."""
    m = _messages(spark, base_dir)
    return m.select("message_id", tx.whitespace_tokens(F.col("body")).alias("tokens"))


TOKENIZE_MESSAGES_SQL = r"""
WITH s AS (SELECT message_id, body, regexp_replace(lower(body), '[ \t\n\r\f\v]+\z', '') AS st
           FROM messages)
SELECT message_id, CASE WHEN body IS NULL THEN NULL WHEN st = '' AND body <> '' THEN []::VARCHAR[]
                        ELSE regexp_split_to_array(st, '[ \t\n\r\f\v]') END AS tokens
FROM s
"""


def message_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """(message_id, raw_label, body, tokens) with word tokens of each body."""
    m = _messages(spark, base_dir)
    return m.withColumn("tokens", tx.word_tokens(F.col("body")))


def regex_tokenize_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case each body and split it at runs of non-word characters."""
    return message_tokens(spark, base_dir).select("message_id", "tokens")


_WORD_TOKENS_SQL = """
WITH t AS (SELECT message_id, raw_label, body,
                  list_filter(regexp_split_to_array(lower(body), '[^A-Za-z0-9_]+'), lambda x: x <> '')
                    AS tokens FROM messages)
"""
REGEX_TOKENIZE_MESSAGES_SQL = _WORD_TOKENS_SQL + "SELECT message_id, tokens FROM t"


def with_content_tokens(messages: DataFrame) -> DataFrame:
    """``messages(..., body)`` with the word tokens of each body that are no English stop words."""
    return messages.withColumn("tokens", tx.remove_stop_words(tx.word_tokens(F.col("body"))))


def content_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word tokens without English stop words, per message."""
    return with_content_tokens(_messages(spark, base_dir))


def remove_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word tokens of each message without English stop words."""
    return content_tokens(spark, base_dir).select("message_id", "tokens")


_STOP_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in tx.ENGLISH_STOP_WORDS) + "]"
_CONTENT_SQL = _WORD_TOKENS_SQL + f""",
c AS (SELECT message_id, raw_label, body,
             list_filter(tokens, lambda x: NOT list_contains({_STOP_LIST_SQL}, lower(x))) AS tokens
      FROM t)
"""
REMOVE_STOP_WORDS_SQL = _CONTENT_SQL + "SELECT message_id, tokens FROM c"


def message_bigrams(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Space-joined pairs of consecutive word tokens per message."""
    t = message_tokens(spark, base_dir)
    return t.select("message_id", tx.ngrams(F.col("tokens"), n).alias("bigrams"))


MESSAGE_BIGRAMS_SQL = _WORD_TOKENS_SQL + """
SELECT message_id, CASE WHEN tokens IS NULL THEN NULL WHEN len(tokens) < 2 THEN []::VARCHAR[]
  ELSE list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]) END AS bigrams
FROM t
"""


def hashed_term_frequencies(spark: SparkSession, base_dir: str, buckets: int = 100) -> DataFrame:
    """Content-token counts folded into ``buckets`` hashed buckets.

    ``HashingTF`` hashes each term with MurmurHash3 (x86, 32-bit, seed 42) of
    its UTF-8 bytes and takes the non-negative remainder.
    """
    c = content_tokens(spark, base_dir).filter(F.size("tokens") > 0)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=buckets).transform(c)
    cells = tf.select("message_id", F.posexplode(vector_to_array("tf")).alias("bucket", "n"))
    return cells.filter(F.col("n") > 0).select("message_id", F.col("bucket").cast("int"), "n")


def learn_vocabulary(
    tokens: DataFrame, vocab_size: int | None = VOCAB_SIZE, min_df: int = 1, id_col: str = "message_id"
) -> DataFrame:
    """Terms ranked by total occurrences (ties by term), at most ``vocab_size``,
    or all if that is None.

    Returns (term, term_index). The sort-with-limit is a distributed top-k;
    only the kept vocabulary is numbered.
    """
    per_doc = tokens.select(id_col, F.explode("tokens").alias("term")).groupBy(
        id_col, "term"
    ).agg(F.count(F.lit(1)).alias("n"))
    stats = per_doc.groupBy("term").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("df"))
    top = stats.filter(F.col("df") >= min_df)
    if vocab_size is not None:
        top = top.orderBy(F.col("total").desc(), F.col("term").asc()).limit(vocab_size)
    w = Window.orderBy(F.col("total").desc(), F.col("term").asc())
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("term_index"))


def term_counts(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """(message_id, term, term_index, n) for vocabulary terms in each message.

    The vocabulary has at most ``VOCAB_SIZE`` rows, so it is broadcast.
    """
    per_doc = tokens.select("message_id", F.explode("tokens").alias("term")).groupBy(
        "message_id", "term"
    ).agg(F.count(F.lit(1)).cast("double").alias("n"))
    return per_doc.join(F.broadcast(vocab), "term").select("message_id", "term", "term_index", "n")


def term_count_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vocabulary term counts per message over all messages' content tokens."""
    c = content_tokens(spark, base_dir)
    return term_counts(c, learn_vocabulary(c))


_TERM_COUNTS_SQL = _CONTENT_SQL + """,
pd AS (SELECT message_id, term, COUNT(*) AS n FROM (SELECT message_id, unnest(tokens) AS term FROM c)
       GROUP BY message_id, term),
v AS (SELECT term, (ROW_NUMBER() OVER (ORDER BY SUM(n) DESC, term ASC) - 1)::INTEGER AS term_index
      FROM pd GROUP BY term),
tc AS (SELECT pd.message_id, pd.term, v.term_index, pd.n::DOUBLE AS n FROM pd JOIN v USING (term)
       WHERE v.term_index < 262144)
"""
TERM_COUNT_VECTORS_SQL = _TERM_COUNTS_SQL + "SELECT * FROM tc"


def tf_idf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts weighted by ln((N + 1) / (df + 1)) over messages with a body."""
    c = content_tokens(spark, base_dir)
    counts = term_counts(c, learn_vocabulary(c))
    n_docs = c.agg(F.count("body").alias("n_docs"))
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    j = counts.join(df, "term").crossJoin(F.broadcast(n_docs))
    weight = F.col("n") * F.log((F.col("n_docs") + 1) / (F.col("df") + 1))
    return j.select("message_id", "term", weight.alias("weight"))


TF_IDF_WEIGHTS_SQL = _TERM_COUNTS_SQL + """,
d AS (SELECT term, COUNT(*) AS df FROM tc GROUP BY term),
nn AS (SELECT COUNT(body) AS N FROM messages)
SELECT tc.message_id, tc.term, tc.n * LN((nn.N + 1) / (d.df + 1)) AS weight
FROM tc JOIN d USING (term), nn
"""


def labelled_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages labelled 'ham' or 'spam' with a body, with content tokens and
    a 0/1 ``label`` (1 for spam)."""
    c = content_tokens(spark, base_dir)
    lab = F.lower(F.trim(F.col("raw_label")))
    c = c.withColumn("class", lab).filter(F.col("class").isin("ham", "spam") & F.col("body").isNotNull())
    return c.withColumn("label", (F.col("class") == "spam").cast("double"))


def class_term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each content token longer than one character per class."""
    m = labelled_messages(spark, base_dir)
    toks = m.select(F.col("class").alias("label"), F.explode("tokens").alias("token"))
    toks = toks.filter(F.length("token") > 1)
    return toks.groupBy("label", "token").agg(F.count(F.lit(1)).alias("n"))


CLASS_TERM_FREQUENCY_SQL = _CONTENT_SQL + """
SELECT label, token, COUNT(*) AS n FROM (
  SELECT lower(trim(raw_label)) AS label, unnest(tokens) AS token FROM c
  WHERE lower(trim(raw_label)) IN ('ham', 'spam') AND body IS NOT NULL)
WHERE length(token) > 1 GROUP BY label, token
"""


def lemma_table(tokens: DataFrame) -> DataFrame:
    """(form, lemma) for plural-looking tokens: a token longer than three
    characters ending in 's' whose form without that 's' also occurs."""
    distinct = tokens.select(F.explode("tokens").alias("t")).distinct()
    plural = distinct.filter((F.length("t") > 3) & F.col("t").endswith("s")).select(
        F.col("t").alias("form"), F.expr("substring(t, 1, length(t) - 1)").alias("lemma")
    )
    return plural.join(distinct.select(F.col("t").alias("lemma")), "lemma", "left_semi")


def lemmatize_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace word tokens by lemmas from a table built from the corpus, strip
    digits and underscores, and keep lemmas longer than three characters."""
    t = message_tokens(spark, base_dir).select("message_id", "tokens")
    table = lemma_table(t)
    exploded = t.select("message_id", F.posexplode("tokens").alias("pos", "form"))
    mapped = exploded.join(table, "form", "left").select(
        "message_id",
        "pos",
        F.regexp_replace(F.coalesce("lemma", "form"), "[0-9_]", "").alias("lemma"),
    )
    kept = mapped.filter(F.length("lemma") > 3)
    regrouped = kept.groupBy("message_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "lemma"))).alias("_l")
    )
    out = t.join(regrouped, "message_id", "left").select(
        "message_id",
        F.when(F.col("tokens").isNull(), F.lit(None).cast("array<string>"))
        .otherwise(F.coalesce(F.transform("_l", lambda s: s["lemma"]), F.array().cast("array<string>")))
        .alias("lemmas"),
    )
    return out


LEMMATIZE_MESSAGES_SQL = _WORD_TOKENS_SQL + """,
d AS (SELECT DISTINCT unnest(tokens) AS t FROM t),
l AS (SELECT d.t AS form, substr(d.t, 1, length(d.t) - 1) AS lemma FROM d
      WHERE length(d.t) > 3 AND suffix(d.t, 's') AND substr(d.t, 1, length(d.t) - 1) IN (SELECT t FROM d)),
e AS (SELECT message_id, u.pos, u.form FROM t,
      LATERAL (SELECT unnest(tokens) AS form, generate_subscripts(tokens, 1) AS pos) u),
m AS (SELECT e.message_id, e.pos, regexp_replace(COALESCE(l.lemma, e.form), '[0-9_]', '', 'g') AS lemma
      FROM e LEFT JOIN l ON l.form = e.form),
g AS (SELECT message_id, list(lemma ORDER BY pos) AS lemmas FROM m WHERE length(lemma) > 3
      GROUP BY message_id)
SELECT t.message_id, CASE WHEN t.tokens IS NULL THEN NULL ELSE COALESCE(g.lemmas, []::VARCHAR[]) END
  AS lemmas
FROM t LEFT JOIN g USING (message_id)
"""


def corpus_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents, vocabulary, tokens and per-document distinct terms after
    stop-word removal."""
    c = content_tokens(spark, base_dir).select("message_id", "tokens")
    per_doc = c.agg(
        F.count_if(F.size("tokens") > 0).alias("n_documents"),
        F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.sum(F.size(F.array_distinct("tokens"))), F.lit(0)).cast("bigint").alias(
            "n_doc_terms"
        ),
    )
    vocab = c.select(F.explode("tokens").alias("t")).agg(F.count_distinct("t").alias("vocabulary_size"))
    return per_doc.crossJoin(vocab).select("n_documents", "vocabulary_size", "n_tokens", "n_doc_terms")


CORPUS_SUMMARY_SQL = _CONTENT_SQL + """
SELECT (SELECT COUNT(*) FROM c WHERE len(tokens) > 0) AS n_documents,
       (SELECT COUNT(DISTINCT x) FROM (SELECT unnest(tokens) AS x FROM c)) AS vocabulary_size,
       (SELECT COALESCE(SUM(len(tokens)), 0) FROM c)::BIGINT AS n_tokens,
       (SELECT COALESCE(SUM(len(list_distinct(tokens))), 0) FROM c)::BIGINT AS n_doc_terms
"""


def word_vectors(spark: SparkSession, base_dir: str, size: int = 3, seed: int = 42,
                 partitions: int = 8) -> DataFrame:
    """Three-dimensional word vectors learned from message tokens; each
    message is the mean of its words' vectors. ``partitions`` parts of the
    messages are trained side by side; the vectors depend on it."""
    t = message_tokens(spark, base_dir).select("message_id", "tokens").filter(
        F.col("tokens").isNotNull()
    )
    w2v = Word2Vec(vectorSize=size, minCount=0, inputCol="tokens", outputCol="v", seed=seed,
                   numPartitions=partitions)
    model = w2v.fit(t)
    return model.transform(t).select("message_id", vector_to_array("v").alias("vector"))


def fit_spam_filter(train: DataFrame, iterations: int = 200) -> PipelineModel:
    """Fit hashed term counts, their tf-idf weights and a logistic regression on both.

    Hash slots that no training message uses can't get a weight, so the
    regression is fitted without them. That leaves a few thousand of the
    524,288 slots in a small corpus and a gradient of that length.
    """
    features = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=VOCAB_SIZE),
        IDF(inputCol="tf", outputCol="tfidf"),
        VectorAssembler(inputCols=["tf", "tfidf"], outputCol="slots"),
    ]).fit(train)
    used = np.flatnonzero(features.stages[1].docFreq).tolist() or [0]
    slicer = VectorSlicer(inputCol="slots", outputCol="features", indices=used + [VOCAB_SIZE + i for i in used])
    rows = slicer.transform(features.transform(train)).select("label", "features").transform(checkpointed)
    classifier = LogisticRegression(maxIter=iterations, regParam=1e-4, elasticNetParam=1e-4).fit(rows)
    return PipelineModel(stages=[*features.stages, slicer, classifier])


def _spam_split(spark: SparkSession, base_dir: str, seed: int) -> DataFrame:
    return rel.hash_split(labelled_messages(spark, base_dir), ["message_id", "raw_label", "body"], seed, 0.25, "_fold")


def save_spam_filter(spark: SparkSession, base_dir: str, path: str, seed: int = SPAM_SEED, iterations: int = 200) -> None:
    """Fit the features and the model of :func:`spam_workflow` on its training rows and save them to ``path``."""
    train = _spam_split(spark, base_dir, seed).where("_fold = 'train'").transform(checkpointed)
    fit_spam_filter(train, iterations).write().save(path)


def spam_workflow(
    spark: SparkSession, base_dir: str, seed: int = SPAM_SEED, out_dir: str | None = None
) -> DataFrame:
    """Spam classifier on hashed term counts concatenated with tf-idf weights.

    Rows are split 75/25 by a seeded hash before anything is fitted; the
    document frequencies and the model see training rows only. Test
    predictions are written to ``out_dir``.
    """
    m = _spam_split(spark, base_dir, seed).transform(checkpointed)
    train, test = m.filter(F.col("_fold") == "train"), m.filter(F.col("_fold") == "test")
    model = fit_spam_filter(train)
    p = models.positive_probability()
    scored = model.transform(test).select(
        "message_id", "class", "label", F.col("prediction"), p.alias("p")
    )
    # Predictions are written with their class name decoded from the index.
    scored = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=["ham", "spam"]
    ).transform(scored).transform(checkpointed)
    scored.write.mode("errorifexists").parquet(out_dir or work_dir(spark, "spam-predictions"))
    return _outcomes(scored, with_pr=False)


def _outcomes(scored: DataFrame, with_pr: bool) -> DataFrame:
    lab, pre = F.col("label").cast("int"), F.col("prediction").cast("int")
    counts = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if((lab == 1) & (pre == 1)).alias("tp"),
        F.count_if((lab == 0) & (pre == 1)).alias("fp"),
        F.count_if((lab == 0) & (pre == 0)).alias("tn"),
        F.count_if((lab == 1) & (pre == 0)).alias("fn"),
    )
    roc = metrics.roc_curve(scored, F.col("label"), F.col("p")).agg(F.first("auc").alias("roc_auc"))
    out = counts.crossJoin(roc)
    if with_pr:
        pr = metrics.pr_curve(scored, F.col("label"), F.col("p")).agg(F.first("auc").alias("pr_auc"))
        return out.crossJoin(pr)
    return out.select(
        "n_test", "tp", "fp", "tn", "fn",
        ((F.col("tp") + F.col("tn")) / F.col("n_test")).alias("accuracy"), "roc_auc",
    )


def _count_vectors(data: DataFrame, vocab: DataFrame) -> CountVectorizerModel:
    # The vocabulary is bounded by VOCAB_SIZE; its order fixes the vector slots.
    terms = [r["term"] for r in vocab.orderBy("term_index").collect()]
    return CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="features")


def message_count_classifier(spark: SparkSession, base_dir: str, seed: int = COUNT_SEED) -> DataFrame:
    """Logistic regression on vocabulary counts learned from training rows;
    outcome counts, ROC and PR areas on test rows."""
    m = labelled_messages(spark, base_dir)
    m = rel.hash_split(m, ["message_id", "raw_label", "body"], seed, 0.2, "_fold").transform(checkpointed)
    train, test = m.filter(F.col("_fold") == "train"), m.filter(F.col("_fold") == "test")
    cv = _count_vectors(train, learn_vocabulary(train))
    lr = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.01)
    model = lr.fit(cv.transform(train))
    p = models.positive_probability()
    scored = model.transform(cv.transform(test)).select("label", "prediction", p.alias("p"))
    return _outcomes(scored, with_pr=True).select(
        "n_test", "tp", "fp", "tn", "fn", "roc_auc", "pr_auc"
    )


def spam_naive_bayes(spark: SparkSession, base_dir: str, smoothing: float = 1e-5) -> DataFrame:
    """Multinomial naive Bayes log-priors and log-likelihoods, in closed form.

    prior: ln(d_c + a) - ln(D + 2a); term: ln(n_ct + a) - ln(n_c + V a), for
    every class and vocabulary term, computed with joins and aggregates.
    """
    m = labelled_messages(spark, base_dir)
    vocab = learn_vocabulary(m)
    counts = term_counts(m, vocab).join(m.select("message_id", "class"), "message_id")
    a = float(smoothing)
    docs = m.groupBy("class").agg(F.count(F.lit(1)).alias("class_docs"))
    total_docs = m.agg(F.count(F.lit(1)).alias("all_docs"))
    n_classes = 2
    priors = docs.crossJoin(F.broadcast(total_docs)).select(
        F.col("class").alias("label"),
        F.lit(None).cast("string").alias("term"),
        (F.log(F.col("class_docs") + a) - F.log(F.col("all_docs") + n_classes * a)).alias("log_prob"),
    )
    nct = counts.groupBy("class", "term").agg(F.sum("n").alias("nct"))
    nc = counts.groupBy("class").agg(F.sum("n").alias("nc"))
    v = vocab.agg(F.count(F.lit(1)).alias("vocab_terms"))
    grid = docs.select("class").crossJoin(vocab.select("term"))
    terms = (
        grid.join(nct, ["class", "term"], "left")
        .join(nc, "class", "left")
        .crossJoin(F.broadcast(v))
        .select(
            F.col("class").alias("label"),
            "term",
            (F.log(F.coalesce("nct", F.lit(0.0)) + a)
             - F.log(F.coalesce("nc", F.lit(0.0)) + F.col("vocab_terms") * a)).alias("log_prob"),
        )
    )
    return priors.unionByName(terms)


SPAM_NAIVE_BAYES_SQL = _CONTENT_SQL + """,
k AS (SELECT message_id, lower(trim(raw_label)) AS cls, tokens FROM c
      WHERE lower(trim(raw_label)) IN ('ham', 'spam') AND body IS NOT NULL),
pd AS (SELECT message_id, cls, term, COUNT(*) AS n FROM (SELECT message_id, cls, unnest(tokens) AS term FROM k)
       GROUP BY message_id, cls, term),
v AS (SELECT term FROM pd GROUP BY term ORDER BY SUM(n) DESC, term LIMIT 262144),
vn AS (SELECT COUNT(*) AS V FROM v),
docs AS (SELECT cls, COUNT(*) AS d FROM k GROUP BY cls),
nct AS (SELECT cls, term, SUM(n) AS nct FROM pd WHERE term IN (SELECT term FROM v) GROUP BY cls, term),
nc AS (SELECT cls, SUM(nct) AS nc FROM nct GROUP BY cls)
SELECT cls AS label, NULL::VARCHAR AS term,
       LN(d + 0.00001) - LN((SELECT SUM(d) FROM docs) + 2 * 0.00001) AS log_prob FROM docs
UNION ALL
SELECT docs.cls, v.term, LN(COALESCE(nct.nct, 0) + 0.00001) - LN(COALESCE(nc.nc, 0) + vn.V * 0.00001)
FROM docs CROSS JOIN v CROSS JOIN vn LEFT JOIN nct ON nct.cls = docs.cls AND nct.term = v.term
LEFT JOIN nc ON nc.cls = docs.cls
"""


def naive_bayes_smoothing_search(
    spark: SparkSession, base_dir: str, seed: int = SPAM_SEED, smoothings=(0.001, 0.0001)
) -> DataFrame:
    """Ten-fold cross-validated ROC area of naive Bayes for each smoothing."""
    m = labelled_messages(spark, base_dir)
    cv_model = _count_vectors(m, learn_vocabulary(m))
    data = models.with_folds(cv_model.transform(m), ["message_id", "raw_label", "body"], seed, 10)
    data = data.select("label", "features", "fold_id").transform(checkpointed)
    nb = NaiveBayes(modelType="multinomial")
    grid = ParamGridBuilder().addGrid(nb.smoothing, list(smoothings)).build()
    cv = CrossValidator(
        estimator=nb,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(
            rawPredictionCol="probability", metricName="areaUnderROC", numBins=0
        ),
        foldCol="fold_id",
        numFolds=10,
    )
    fitted = cv.fit(data)
    rows = [(float(p[nb.smoothing]), float(mv)) for p, mv in zip(grid, fitted.avgMetrics)]
    best = max(rows, key=lambda r: (r[1], r[0]))
    return spark.createDataFrame(
        [(s, mv, (s, mv) == best) for s, mv in rows],
        "smoothing DOUBLE, mean_roc_auc DOUBLE, chosen BOOLEAN",
    )
