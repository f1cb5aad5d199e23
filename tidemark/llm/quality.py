"""Quality rules: how far a text's letters and common words stray from its language.

Two histograms describe a text: its characters by class, and its words by the common words
of four languages, with one bin for all others. Each language's reference histograms are
sums over all of its documents that pass the basic rules and lie near such a first sum, so
that junk does not shape them; languages without a word list share one reference. A text is
rejected when its Jensen-Shannon distance to the reference exceeds a limit. Texts of fewer than
``SHORT_WORDS`` words have noisy histograms: their characters may stray further, unless their
words stray too. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.base import GAP, let, saved, text_of

#: The commonest words of the languages that have a reference of their own.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not at are this from or an have",
    "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es",
    "fr": "le la les et des en un une du dans que qui est pour pas au sur par plus il elle on ou",
    "es": "el los las y del se una por con no su para lo como más pero sus al o este sí porque",
}
VOCABULARY = sorted({word for words in COMMON_WORDS.values() for word in words.split()})
CHARACTER_BINS = 6
SYMBOL = r"[#*$%&|<>]"

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_CHARACTER_DISTANCE = 0.165
MOST_WORD_DISTANCE = 0.45
SHORT_WORDS = 120
MOST_SHORT_CHARACTER_DISTANCE = 0.24
STRAYING_SHORT_WORD_DISTANCE = 0.32


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window of three that occurs twice or more."""
    window = lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return let(placed, covered_places)

    def covered_places(windows: Column) -> Column:
        same = lambda w, i: F.coalesce(F.get(windows, i)["h"] == w["h"], F.lit(False))
        repeats = F.filter(windows, lambda w, i: same(w, i - 1) | same(w, i + 1))
        places = F.transform(repeats, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))
        return F.size(F.array_distinct(F.flatten(places)))

    hashes = F.slice(F.transform(words, window), 1, F.size(words) - 2)
    repeats = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    return F.when(F.size(words) > 3, let(hashes, repeats)).otherwise(0).cast("long")


def character_histogram(text: Column, word_chars: Column) -> Column:
    """Counts of lower-case letters, capitals, digits, blanks, punctuation and the rest."""
    lower = F.length(text) - F.length(F.regexp_replace(text, r"\p{Ll}+", ""))
    known = [
        lower,
        F.regexp_count(text, F.lit(r"\p{Lu}")),
        F.regexp_count(text, F.lit(r"\p{Nd}")),
        F.length(text) - word_chars,
        F.regexp_count(text, F.lit(r"[.,;:'\"?!()-]")),
    ]
    return let(
        F.array(*[c.cast("long") for c in known]),
        lambda h: F.concat(h, F.array(F.length(text) - F.aggregate(h, F.lit(0).cast("long"), lambda a, x: a + x))),
    )


def word_histogram(words: Column, n_words: Column) -> Column:
    """Counts of each common word of the text's language, and of all other words."""
    spellings = VOCABULARY + [w.capitalize() for w in VOCABULARY] + [w.upper() for w in VOCABULARY]
    common = F.filter(words, lambda w: w.isin(sorted(set(spellings))))
    in_blanks = F.concat(F.lit(" "), F.lower(F.array_join(common, "  ")), F.lit(" "))
    count = lambda text, word: (
        (F.length(text) - F.length(F.replace(text, word))) / F.length(word)
    ).cast("long")
    listed = lambda vocabulary: F.transform(
        F.split(F.lit(",".join(vocabulary)), ","), lambda w: F.concat(F.lit(" "), w, F.lit(" "))
    )
    wanted = listed(VOCABULARY)
    for name, vocabulary in COMMON_WORDS.items():
        wanted = F.when(F.col("lang") == name, listed(vocabulary.split())).otherwise(wanted)
    counts = let(in_blanks, lambda text: F.transform(wanted, lambda word: count(text, word)))
    total = lambda h: F.aggregate(h, F.lit(0).cast("long"), lambda a, x: a + x)
    return let(counts, lambda h: F.concat(F.array(n_words - total(h)), h))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the basic measures and both histograms of every document."""
    blanks = F.lit(" \t\n\x0b\f\r")
    split = F.split(F.btrim("text", blanks), GAP)
    has_word = lambda line: F.btrim(line, blanks) != ""
    lines = F.filter(F.split("text", "\n"), has_word)
    return (
        docs.select("doc_id", "lang", text_of().alias("text"))
        .select(
            "*",
            F.when(F.btrim("text", blanks) == "", F.array().cast("array<string>"))
            .otherwise(split)
            .alias("words"),
            F.length(F.regexp_replace("text", GAP, "")).cast("long").alias("word_chars"),
        )
        .select(
            "doc_id",
            "lang",
            F.size("words").cast("long").alias("n_words"),
            "word_chars",
            F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a)))
            .cast("long")
            .alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
            character_histogram(F.col("text"), F.col("word_chars")).alias("characters"),
            word_histogram(F.col("words"), F.size("words").cast("long")).alias("common"),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        )
    )


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram of counts and a distribution."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    terms = lambda n: F.zip_with(
        counts,
        reference,
        lambda c, q: let(
            F.struct((c / n).alias("p"), ((c / n + q) / 2).alias("m")),
            lambda x: (part(x["p"], x["m"]) + part(q, x["m"])) / 2,
        ),
    )
    summed = let(F.greatest(total, F.lit(1.0)), lambda n: F.aggregate(terms(n), F.lit(0.0), lambda a, x: a + x))
    return F.sqrt(F.greatest(summed, F.lit(0.0)))


def language(lang: str = "lang") -> Column:
    return F.when(F.col(lang).isin(list(COMMON_WORDS)), F.col(lang)).otherwise("")


def references(measured: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Character and word distributions of each listed language, and of all others ("")."""
    bins = [("characters", i) for i in range(CHARACTER_BINS)]
    bins += [("common", i) for i in range(len(VOCABULARY) + 1)]
    sums = measured.groupBy(language().alias("language")).agg(
        *[F.sum(F.get(name, F.lit(i))).alias(f"{name}{i}") for name, i in bins]
    )
    found = {}
    for row in sums.collect():
        counts = [n for n in list(row)[1:] if n is not None]
        parts = counts[:CHARACTER_BINS], counts[CHARACTER_BINS:]
        found[row["language"]] = tuple([n / max(1, sum(part)) for n in part] for part in parts)
    return found


def with_distances(measured: DataFrame, typical: DataFrame) -> DataFrame:
    """Add both distances from the references that the documents of ``typical`` make."""
    distances = {"characters": F.lit(0.0), "common": F.lit(0.0)}
    for name, distributions in references(typical).items():
        for column, distribution in zip(distances, distributions):
            known = F.split(F.lit(" ".join(map(repr, distribution))), " ").cast("array<double>")
            distances[column] = F.when(
                language() == name, divergence(F.col(column), known)
            ).otherwise(distances[column])
    return measured.withColumn("character_distance", distances["characters"]).withColumn(
        "word_distance", distances["common"]
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the basic measures, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the basic rules. A null or unlisted ``lang``
    is compared with all such documents. Rows are judged one by one, repeated ids included.
    """
    measured = saved(measure(docs), "quality-measures")
    near = (F.col("character_distance") <= MOST_CHARACTER_DISTANCE) & (
        F.col("word_distance") <= MOST_WORD_DISTANCE
    )
    near_for_short = (
        (F.col("character_distance") <= MOST_SHORT_CHARACTER_DISTANCE)
        & (F.col("word_distance") <= STRAYING_SHORT_WORD_DISTANCE)
    )
    passing = measured.where("not base_failed")
    typical = with_distances(passing, passing).where(near)
    return (
        with_distances(measured, typical)
        .withColumn("kept", ~F.col("base_failed") & (near | ((F.col("n_words") < SHORT_WORDS) & near_for_short)))
        .drop("lang", "characters", "common")
    )


def high_quality_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with their columns."""
    row = F.struct(*docs.columns).alias("doc_id")
    named = docs.select(row, "lang", "text")
    return judge_quality(named).where("kept").select("doc_id.*")
