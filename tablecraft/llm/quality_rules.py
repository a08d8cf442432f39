"""Quality rules: repetition and symbol statistics, and decision lists learned from labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.words import bound, word_list
from tablecraft.session import checkpointed

#: Words in a window whose repetition counts.
WINDOW = 5
#: Bits that a window's position gets beside its hash; longer texts keep the two apart.
PLACE_BITS = 24
SYMBOLS = "#*$%&|<>"


def _repeated_words(words: Column) -> Column:
    """Words of ``words`` that lie in a window of five found twice or more.

    Hashes tell most texts to have no repeated window. In the others, sorted
    hashes point out the windows that may repeat; those are compared whole, and
    the words that the repeated ones cover are added up.
    """
    windows = F.slice(words, 1, F.size(words) - (WINDOW - 1))
    hashes = F.transform(windows, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))

    def beside(order: Column, key) -> Column:
        """The items of a sorted array that share ``key`` with a neighbour."""
        return F.filter(order, lambda x, i: key(x).eqNullSafe(key(F.get(order, i - 1))) | key(x).eqNullSafe(key(F.get(order, i + 1))))

    def likely(h: Column) -> Column:
        """Positions whose hash, without its upper bits, occurs again."""
        placed = F.sort_array(F.transform(h, lambda x, i: F.shiftleft(x, PLACE_BITS).bitwiseOR(i.cast("long"))))
        short = F.transform(bound(placed, lambda o: beside(o, lambda x: F.shiftright(x, PLACE_BITS))), lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int"))
        paired = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        long = F.transform(bound(paired, lambda o: beside(o, lambda x: x["hash"])), lambda x: x["at"])
        return F.when(F.size(h) <= 1 << PLACE_BITS, short).otherwise(long)

    def repeated(at: Column) -> Column:
        whole = F.transform(at, lambda p: F.struct(F.concat_ws(" ", F.slice(words, p + 1, WINDOW)).alias("w"), p.alias("at")))
        return F.sort_array(F.transform(bound(F.sort_array(whole), lambda o: beside(o, lambda x: x["w"])), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    count = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), bound(bound(likely(h), repeated), covered)).otherwise(0)
    return F.when(F.size(words) <= WINDOW, 0).otherwise(bound(hashes, count))


def text_statistics(docs: DataFrame, *more: str) -> DataFrame:
    """Counts of every whole text of ``docs(doc_id, text)``; a null text is empty.

    ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier one),
    ``n_repeat_words`` (words in five-word windows found twice or more),
    ``n_distinct_words`` and ``n_capitals``, all long. ``more`` names columns to
    return besides.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(F.array_distinct(words)).alias("n_distinct_words"),
        )

    rows = docs.select(
        "doc_id",
        bound(word_list(F.col("text")), counts).alias("w"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).alias("n_symbols"),
        bound(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("l"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("n_capitals"),
        *more,
    )
    long = lambda c, name: F.col(c).cast("long").alias(name)
    return rows.select(
        "doc_id", long("w.n_words", "n_words"), long("w.word_chars", "word_chars"), long("n_symbols", "n_symbols"),
        long("l.n", "n_lines"), long("l.dup", "n_dup_lines"), long("w.n_repeat_words", "n_repeat_words"),
        long("w.n_distinct_words", "n_distinct_words"), long("n_capitals", "n_capitals"), *more,
    )


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def features() -> dict[str, Column]:
    """What learned rules compare with thresholds, from :func:`text_statistics`."""
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)).cast("double")
    return {
        "words": F.col("n_words").cast("double"),
        "letters_per_word": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "distinct_word_share": share("n_distinct_words", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction that marks a text as low quality."""

    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        out = F.lit(True)
        for c in self.conditions:
            out = out & c.column()
        return out

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def _counts(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[str, list[tuple[int, int]]]:
    """Low and high quality rows in each interval between a feature's thresholds."""
    names = list(cuts)
    slot = lambda n: F.size(F.filter(F.array(*map(F.lit, cuts[n])), lambda t: F.col(n) > t))
    long = rows.select("low", F.posexplode(F.array(*[slot(n) for n in names])).alias("feature", "slot"))
    got = long.groupBy("feature", "slot").agg(F.sum("low").alias("low"), F.count(F.lit(1)).alias("n")).collect()
    out = {n: [(0, 0)] * (len(cuts[n]) + 1) for n in names}
    for r in got:
        out[names[r["feature"]]][r["slot"]] = (r["low"], r["n"] - r["low"])
    return out


def _best(counts: dict[str, list[tuple[int, int]]], cuts: dict[str, list[float]], least: int, barred: set[tuple[str, bool]] = frozenset()) -> tuple[float, Condition, int, int] | None:
    """The condition with the purest rows, weighted towards covering many.

    ``barred`` names features and sides (above or not) that it may not use.
    """
    best = None
    for name, slots in counts.items():
        low, high = sum(x for x, _ in slots), sum(y for _, y in slots)
        under = [0, 0]
        for threshold, (a, b) in zip(cuts[name], slots):
            under = [under[0] + a, under[1] + b]
            for above, p, n in ((False, *under), (True, low - under[0], high - under[1])):
                if p >= least and (name, above) not in barred:
                    # m-estimate of the purity, times the root of the share of low texts that stay.
                    worth = (p + 1) / (p + n + 4) * (p / max(low, 1)) ** 0.25
                    if best is None or worth > best[0]:
                        best = (worth, Condition(name, above, threshold), p, n)
    return best


def learn_rules(
    stats: DataFrame, labels: DataFrame, purity: float = 0.9, most_rules: int = 10, most_conditions: int = 3, least: int = 5, thresholds: int = 24
) -> list[Rule]:
    """An ordered decision list that finds texts labelled ``quality = 0``.

    Sequential covering: a rule grows by the condition that leaves the purest
    rows, loses again the conditions that don't help on rows held back for
    pruning, and enters the list if at least ``purity`` of the held-back rows it
    covers are of low quality; then the rows it covers are set aside. A rule that
    fails there bars its first condition's feature and side from starting another. Spark
    counts over all labelled rows; the driver sees sums by feature and threshold
    only. Without labels of both kinds the list is empty.
    """
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    named = features()
    rows = stats.join(marks, "doc_id").select(
        (F.col("quality") == 0).cast("int").alias("low"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prune"),
        *[c for c in stats.columns if c != "doc_id"], *[c.alias(n) for n, c in named.items()],
    ).transform(checkpointed)
    # Thresholds come from the low-quality rows, which the rules describe, and from all.
    steps = [(i + 0.5) / thresholds for i in range(thresholds)]
    asked = [F.percentile_approx(F.when(when, F.col(n)), steps, 1000) for n in named for when in (F.col("low") == 1, F.lit(True))]
    got = rows.agg(*asked).first()
    seen = {n: sorted({*(got[2 * i] or []), *(got[2 * i + 1] or [])}) for i, n in enumerate(named)}
    # Half-way between two values, so that neither lies on the threshold.
    cuts = {n: [(a + b) / 2 for a, b in zip(values, values[1:])] or values for n, values in seen.items()}
    rules: list[Rule] = []
    if not all(cuts.values()):
        return rules
    left, barred = rows, set()
    while len(rules) < most_rules:
        covered, conditions = left.where(~F.col("prune")), []
        while len(conditions) < most_conditions:
            found = _best(_counts(covered, cuts), cuts, least, set() if conditions else barred)
            if not found or found[1] in conditions:
                break
            conditions.append(found[1])
            covered = covered.where(found[1].column())
            if found[3] == 0:
                break
        if not conditions:
            break
        ends = [Rule(tuple(conditions[: k + 1])) for k in range(len(conditions))]
        held = left.where("prune").agg(*[F.sum(F.when(r.column(), x).otherwise(0)) for r in ends for x in (F.col("low"), 1 - F.col("low"))]).first()
        scored = [((held[2 * k] or 0) + 1, (held[2 * k + 1] or 0)) for k in range(len(ends))]
        k = max(range(len(ends)), key=lambda k: ((scored[k][0] - scored[k][1]) / sum(scored[k]), -k))
        if scored[k][0] < 2 or (scored[k][0] - 1) < purity * (sum(scored[k]) - 1):
            barred.add((conditions[0].feature, conditions[0].above))
            continue
        rules.append(ends[k])
        left = left.where(~ends[k].column())
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The first rule that holds for a row of :func:`text_statistics`, or null."""
    out = F.when(F.lit(False), "")
    for rule in rules:
        out = out.when(rule.column(), str(rule))
    return out


def judged(docs: DataFrame, labels: DataFrame, *more: str) -> DataFrame:
    """Statistics and verdict for each row of ``docs(doc_id, text)``.

    Adds ``base_failed``, ``failed_rule`` (the learned rule that rejects the
    text, or null) and ``kept`` to :func:`text_statistics`. ``labels`` needs
    ``doc_id`` and ``quality`` (0 low, 1 high); repeated labels count as the
    lowest. A null, empty or blank text has no words and fails; an empty table
    gives an empty result; other columns are ignored, but for those that ``more``
    names, which are returned besides.
    """
    stats = text_statistics(docs, *more).transform(checkpointed)
    rule = verdict(learn_rules(stats, labels))
    return stats.withColumn("base_failed", base_failed()).withColumn("failed_rule", rule).withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
