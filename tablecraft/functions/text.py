"""Text column expressions: splitters, tokenizers, stop-word filtering and
n-grams. All run as built-in Spark SQL expressions (no Python per row).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's default English stop-word list, the one StopWordsRemover loads by default.
ENGLISH_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
her hers herself it its itself they them their theirs themselves what which who whom this that
these those am is are was were be been being have has had having do does did doing a an the and
but if or because as until while of at by for with about against between into through during
before after above below to from up down in out on off over under again further then once here
there when where why how all any both each few more most other some such no nor not only own same
so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd
he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've they've isn't
aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't
mustn't can't couldn't cannot could here's how's let's ought that's there's what's when's where's
who's why's would
""".split()

#: Java regular-expression class of the whitespace characters that separate tokens.
WHITESPACE = r"[ \t\n\r\f\x0B]"


def space_words(text: Column) -> Column:
    """Maximal runs of characters other than U+0020; null or all-space text
    gives an empty array (null stays null)."""
    return F.filter(F.split(text, " +", -1), lambda t: t != "")


def blank_words(text: Column) -> Column:
    """Maximal runs of characters other than space, tab, newline and carriage
    return; punctuation, case and emoji stay in the word."""
    return F.filter(F.split(text, r"[ \t\n\r]+", -1), lambda t: t != "")


def whitespace_tokens(text: Column) -> Column:
    """Lower-case, then split at every single whitespace character.

    Leading and inner empty tokens are kept and trailing ones dropped, as
    Java's ``String.split`` does; an empty text gives one empty token.
    """
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, WHITESPACE + r"+\z", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when((stripped == "") & (text != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, WHITESPACE, -1))
    )


def word_tokens(text: Column) -> Column:
    """Lower-case, split at runs of characters outside ASCII letters, digits
    and underscore, and drop empty tokens; 'café' gives 'caf'."""
    return F.filter(F.split(F.lower(text), "[^A-Za-z0-9_]+", -1), lambda t: t != "")


def remove_stop_words(tokens: Column, extra: Iterable[str] = ()) -> Column:
    """Drop tokens equal to a stop word, ignoring case; order and repeats kept."""
    words = sorted({w.lower() for w in (*ENGLISH_STOP_WORDS, *extra)})
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, F.lower(t)))


def ngrams(tokens: Column, n: int = 2) -> Column:
    """Space-joined runs of ``n`` consecutive tokens; fewer than ``n`` tokens
    give an empty array and null stays null."""
    starts = F.sequence(F.lit(0), F.size(tokens) - n)
    grams = F.transform(
        starts, lambda i: F.array_join(F.slice(tokens, i + 1, n), " ")
    )
    return F.when(tokens.isNull(), F.lit(None).cast("array<string>")).when(
        F.size(tokens) < n, F.array().cast("array<string>")
    ).otherwise(grams)
