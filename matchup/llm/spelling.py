"""Spelling variants: words that differ by one letter, grouped under the far more frequent one.

Comparing all words with each other is out of the question, and listing all
strings one edit away from each word would take tens of strings per letter. So
the letters are first hashed to a few symbols. The one-edit neighbourhood of a
word written in these symbols is small, and it holds the reduced form of every
word one edit away. Joining the neighbourhoods with the reduced words therefore
proposes every true pair, and the original strings decide.

The work grows with the number of different words, never with their occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchup.session import materialize

#: A word has so many letters at least, and so many occurrences.
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A variant's form is so many times as frequent, at least.
TIMES = 5
LEAST_SYMBOLS = 8
#: Words whose neighbourhoods one task generates, about.
TASK_WORDS = 50_000


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): how often each word occurs in all texts together.

    Words are runs of letters from A to Z and of the characters from U+00C0 to
    U+00FF. Only A to Z are made lower case. Null and empty texts have none.
    """
    run = F.lit(f"[A-Za-zÀ-ÿ]{{{least_letters},}}")
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text), run, F.lit(0))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    capitals = "".join(map(chr, range(65, 91)))
    return (found.groupBy(F.translate("word", capitals, capitals.lower()).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def _reduced(word: str, symbols: int) -> Column:
    """The word with each character as one of ``symbols`` letters from "a" on."""
    return F.array_join(F.transform(F.regexp_extract_all(word, F.lit("(?s)."), F.lit(0)), lambda c: F.char(97 + F.ascii(c) % symbols)), "")


def _neighbourhood(reduced: str, symbols: int) -> Column:
    """Reduced words that this one proposes: itself, one symbol less, or a later symbol in place of one.

    The other half of all edits, one symbol more or an earlier one in place, is
    in the neighbourhoods of the words at the other end.
    """
    word = F.col(reduced)

    def changed(i: Column, symbol: Column) -> Column:
        return F.concat(F.substring(word, 1, i - 1), symbol, F.substring(word, i + 1, F.length(word)))

    places = F.sequence(F.lit(1), F.length(word))
    alphabet = F.array(*(F.lit(chr(97 + s)) for s in range(symbols)))
    shorter = F.transform(places, lambda i: changed(i, F.lit("")))
    replaced = F.transform(places, lambda i: F.transform(F.filter(alphabet, lambda s: s > F.substring(word, i, F.lit(1))), lambda s: changed(i, s)))
    return F.array_distinct(F.concat(F.array(word), shorter, F.flatten(replaced)))


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """(word, n, near, near_n): all pairs of ``words`` (word, n) one inserted, deleted or replaced character apart, both ways round.

    ``symbols`` changes the time only: fewer make smaller neighbourhoods, more make fewer false proposals.
    """
    reduced = materialize(words.where(F.length("word") > 0).select("word", "n", _reduced("word", symbols).alias("reduced")), "words")
    # A neighbourhood is tens of times as large as its word, so few and small files still make many tasks.
    dealt = reduced.repartition(reduced.count() // TASK_WORDS + 1)
    asking = dealt.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("reduced").alias("a_reduced"),
                            F.explode(_neighbourhood("reduced", symbols)).alias("reduced"))
    held = reduced.select(F.col("word").alias("b"), F.col("n").alias("b_n"), "reduced")
    once = (F.col("reduced") != F.col("a_reduced")) | (F.col("a") < F.col("b"))
    pairs = asking.join(held, "reduced").where(once & (F.levenshtein("a", "b", 1) == 1))
    both = F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(both))


def spelling_variants(words: DataFrame, times: float = TIMES, symbols: int | None = None) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of ``words`` (word, n), one row per word.

    ``form`` is the most frequent word one edit away, ties to the smallest in
    code-point order, if it occurs ``times`` as often at least; otherwise it and
    its count ``form_n`` are null. ``root`` is where following the forms ends,
    the word itself if it has none. ``n_near`` counts the words one edit away.
    The number of ``symbols`` follows from the number of words unless given.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variant")
    if symbols is None:
        # So many that a word of six letters has no more namesakes in a larger vocabulary.
        symbols = max(LEAST_SYMBOLS, min(26, round(words.count() ** (1 / 6))))
    best = F.min(F.struct((-F.col("near_n")).alias("rareness"), F.col("near").alias("near")))
    nearest = near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(nearest, "word", "left")
    form_n = -F.col("best.rareness")
    known = materialize(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form_n >= times * F.col("n"), F.struct(
        F.col("best.near").alias("form"), form_n.alias("form_n"))).alias("best")), "variants")

    # Each step doubles how far a root looks ahead, and counts grow fivefold along a chain.
    roots = known.where("best is not null").select("word", F.col("best.form").alias("root"))
    moved = True
    while moved:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots, moved = step.select("word", "root"), not step.where("moved").isEmpty()
    return known.join(roots, "word", "left").select("word", "best.form", F.coalesce("root", "word").alias("root"), "n", "n_near", "best.form_n")
