"""Remove lines that are nearly the same as an earlier line of the corpus.

A line is the set of its words. Two lines match when the Jaccard similarity of their sets is
at least ``SIMILARITY``. Words are ordered by rarity. Two matching lines have so many words in
common that somewhere among the first of each (the prefix) two common words are neighbours in
both. Lines meet by such pairs of neighbours, which few lines share by chance, however large
the corpus. Lengths, the places of shared words and a 128-bit parity of the set rule out most
of those that meet; the rest are verified on the words themselves, for each line the most
promising one first, since one match is enough.
Lines of equal sets are joined first and stand for each other. Everything runs on built-in
functions.

Only the prefixes are stored and shuffled. The words of a line are read again from the
documents when a pair that has it is verified.

Rarity is counted in ``BUCKETS`` hash buckets over all words of the corpus, so its table has
a fixed size. Any fixed order gives the same matches; rarity only makes them fast to find.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.base import BUCKETS, among, number_table, one_bit, saved, text_of

SIMILARITY = 0.8
_HASH_BITS = 44
_BLANKS = "\t\x0b\f\r"


def words_of(text: Column) -> Column:
    """The words of a text, with line ends taken as blanks."""
    for blank in _BLANKS + "\n":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def word_rarity(docs: DataFrame) -> Column:
    """An array by hash bucket: the bits of its number of words, from rare to frequent."""
    bucket = F.pmod(F.xxhash64("word"), F.lit(BUCKETS))
    counts = (
        docs.select(F.explode(words_of(F.col("text"))).alias("word"))
        .groupBy(bucket.cast("int").alias("bucket"))
        .count()
    )
    classes = [0] * BUCKETS
    for row in counts.collect():
        bits = row["count"].bit_length()
        classes[row["bucket"]] = 8 * bits + (row["count"] * 8 >> bits) % 8
    return number_table(classes)


def word_set(line: Column, rarity: Column) -> Column:
    """The distinct words as sorted numbers: rarity first, then the word's hash."""
    number = lambda h: F.shiftleft(F.get(rarity, F.pmod(h, F.lit(BUCKETS)).cast("int")), _HASH_BITS) + F.pmod(
        F.shiftrightunsigned(h, 14), F.lit(1 << _HASH_BITS)
    )
    hashes = F.transform(words_of(line), lambda w: F.xxhash64(w))
    return F.sort_array(F.transform(F.array_distinct(hashes), number))


def _lines(keyed: DataFrame) -> DataFrame:
    """All lines that have words, with ``spot``, a number for their place in the corpus."""
    return (
        keyed.select("doc_id", "key", F.posexplode(F.split("text", "\n")).alias("at", "text"))
        .where(F.btrim("text", F.lit(" " + _BLANKS)) != "")
        .withColumn("spot", F.xxhash64("doc_id", "key", "at"))
    )


def prefix_length(n: Column) -> Column:
    """How many of its ``n`` words, in order of rarity, a line shows to lines that may match.

    Take a line with x words of its own and a match with y. Each of these x + y words
    separates two common words at most, so among the first x + y + 2 common ones two are
    neighbours in both lines. The line's own x words may come before them, and 2x + y is at
    most 2 (1 - SIMILARITY) n.
    """
    return F.floor(2 * (1 - SIMILARITY) * n + 1e-9).cast("int") + 2


def _neighbours(words: str) -> Column:
    """Every two neighbouring words of an array as one number."""
    both = lambda one, next_: F.shiftleft(one.cast("bigint"), 32) + next_
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), both)


def _number(word: Column) -> Column:
    return F.pmod(word, F.lit(1 << 31)).cast("int")


def _parity(words: Column) -> Column:
    flip = lambda all_, word: all_.bitwiseXOR(one_bit(word))
    return F.aggregate(words, F.lit(0).cast("bigint"), flip)


def _bits_apart(one: Callable[[str], Column], two: Callable[[str], Column]) -> Column:
    """In how many of 128 bits the parities of two sets differ.

    Every word has one bit: ``parity`` folds both halves together, ``upper`` is one of them.
    """
    folded = one("parity").bitwiseXOR(two("parity"))
    upper = one("upper").bitwiseXOR(two("upper"))
    return F.bit_count(upper) + F.bit_count(upper.bitwiseXOR(folded))


def _may_match(one: Callable[[str], Column], two: Callable[[str], Column]) -> Column:
    """Whether two sets that share a word can be similar, by sizes, places and parity.

    Sets that differ in d words differ in at most d bits of parity.
    """
    n, m = F.abs(one("n")), F.abs(two("n"))
    least = F.ceil(SIMILARITY / (1 + SIMILARITY) * (n + m) - 1e-9)
    most = F.least(one("nth"), two("nth")) + F.least(n - one("nth"), m - two("nth"))
    return (F.least(n, m) >= least) & (most >= least) & (_bits_apart(one, two) <= n + m - 2 * least)


_a, _b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))


def meetings(tokens: DataFrame) -> DataFrame:
    """Rows of ``tokens`` joined as ``a`` and a later ``b`` where their lines share a pair and may match.

    Near copies share most of their pairs. They don't meet again at a pair when the one
    before it in both lines is the same, as they have met there.
    """
    before = F.lag("pair").over(Window.partitionBy("spot").orderBy("nth"))
    tokens = tokens.withColumn("before", before)
    place = lambda side: F.struct(side("doc_id"), side("at"), side("spot"))
    later = F.when(_b("n") > 0, place(_a) < place(_b))
    met = F.coalesce(_a("before") == _b("before"), F.lit(False))
    same_pair = _a("pair") == _b("pair")
    return tokens.alias("a").join(tokens.alias("b"), same_pair).where(later & ~met & _may_match(_a, _b))


def _texts(pairs: DataFrame, keyed: DataFrame) -> DataFrame:
    """``spot`` and ``text`` of the lines in ``pairs``, and of few others."""
    wanted = among(pairs.select(F.explode(F.array("earlier", "later")).alias("spot")))
    return _lines(keyed).where(wanted(F.col("spot"))).select("spot", "text")


def _matches(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``later`` spots of those pairs whose lines are similar enough."""
    one = texts.select(F.col("spot").alias("earlier"), F.col("text").alias("a"))
    two = texts.select(F.col("spot").alias("later"), F.col("text").alias("b"))
    a, b = words_of(F.col("a")), words_of(F.col("b"))
    similar = F.size(F.array_intersect(a, b)) >= SIMILARITY * F.size(F.array_union(a, b)) - 1e-9
    return pairs.join(one, "earlier").join(two, "later").where(similar).select("later").distinct()


def repeated_lines(keyed: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` and ``at`` of every line that matches an earlier one.

    ``keyed`` has ``doc_id``, ``key`` (of the text) and ``text``. Lines are ordered by
    document id and place in the text. Lines without words match nothing.
    """
    rarity = word_rarity(keyed)
    n = F.size("words")
    prefix = F.slice("words", 1, F.when(n > 3, prefix_length(n)).otherwise(0))
    lines = saved(
        _lines(keyed)
        .select("doc_id", "key", "at", "spot", word_set(F.col("text"), rarity).alias("words"))
        .select(
            "doc_id",
            "key",
            "at",
            "spot",
            F.xxhash64("words").alias("line"),
            n.alias("n"),
            _parity(F.col("words")).alias("parity"),
            _parity(F.filter("words", lambda w: w.bitwiseAND(64) != 0)).alias("upper"),
            F.transform(prefix, _number).alias("prefix"),
        ),
        "line-sets",
    )
    first = F.min(F.struct("doc_id", "at", "spot", "n", "parity", "upper", "prefix")).alias("first")
    firsts = saved(lines.groupBy("line").agg(first).select("line", "first.*"), "first-lines")

    # Most pairs of neighbours are in one line only, and go before anything else is joined.
    meeting = F.count("*").over(Window.partitionBy("pair"))
    shared = (
        firsts.select("spot", F.posexplode(_neighbours("prefix")).alias("nth", "pair"))
        .withColumn("n_lines", meeting)
        .where("n_lines > 1")
    )
    shared = saved(shared, "shared-pairs")
    facts = firsts.select("doc_id", "at", "spot", "n", "parity", "upper")

    # Edited copies of a line are mostly near the earliest line that has one of their pairs, or
    # near the one before them. They then look no further, so large groups stay cheap.
    in_order = Window.partitionBy("pair").orderBy("doc_id", "at", "spot")
    facts_of = F.struct("spot", "n", "parity", "upper", "nth")
    heads = F.array(F.first(facts_of).over(in_order), F.lag(facts_of).over(in_order))
    near_head = (
        shared.join(facts, "spot")
        .withColumn("heads", heads)
        .withColumn("head", F.explode("heads"))
        .where((F.col("head.spot") != F.col("spot")) & _may_match(F.col, lambda c: F.col(f"head.{c}")))
        .select(F.col("head.spot").alias("earlier"), F.col("spot").alias("later"))
    )
    near_head = saved(near_head.distinct(), "head-pairs")
    near_head = saved(_matches(near_head, _texts(near_head, keyed)), "lines-near-heads")

    # A negative size marks lines that look no further. Both sides of the join are the same
    # rows, so that Spark shuffles them once. Where two lines meet, one was the other's head.
    settled = near_head.select(F.col("later").alias("spot"), F.lit(-1).alias("sign"))
    signed = facts.join(settled, "spot", "left").withColumn("n", F.col("n") * F.coalesce("sign", F.lit(1)))
    tokens = shared.where("n_lines > 2").drop("n_lines").join(signed.drop("sign"), "spot")
    apart = _bits_apart(_a, _b) / (F.abs(_a("n")) + _b("n"))
    pairs = (
        meetings(tokens)
        .groupBy(F.col("a.spot").alias("earlier"), F.col("b.spot").alias("later"))
        .agg(F.first(apart).alias("apart"))
    )
    pairs = saved(pairs, "line-pairs")
    texts = saved(_texts(pairs, keyed), "line-texts")
    nearest = pairs.groupBy("later").agg(F.min(F.struct("apart", "earlier")).alias("nearest"))
    near = saved(_matches(nearest.select("nearest.earlier", "later"), texts), "near-lines")
    others = _matches(pairs.select("earlier", "later").join(near, "later", "left_anti"), texts)
    similar = near_head.unionByName(near).unionByName(others).select(
        F.col("later").alias("first"), F.lit(True).alias("similar")
    )
    judged = firsts.select("line", F.col("spot").alias("first")).join(similar, "first", "left")
    return (
        lines.select("doc_id", "key", "at", "spot", "line")
        .join(judged, "line")
        .where(F.coalesce("similar", F.lit(False)) | (F.col("spot") != F.col("first")))
        .select("doc_id", "key", "at")
    )


def remove_similar_lines(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row, ``text`` without repeated lines, ``n_lines``, ``n_removed``.

    Null texts count as empty. Blank lines stay. Rows that share both id and text are one
    document: they do not repeat each other.
    """
    keyed = docs.select(
        F.struct(*keep).alias("row"), "doc_id", text_of().alias("text")
    ).withColumn("key", F.xxhash64("text"))
    removed = (
        repeated_lines(keyed.select("doc_id", "key", "text"))
        .groupBy(F.xxhash64("doc_id", "key").alias("of"))
        .agg(F.collect_set("at").alias("gone"))
    )
    removed = saved(removed, "removed-lines")
    touched = among(removed.select("of"))
    keyed = keyed.withColumn("of", F.xxhash64("doc_id", "key"))
    others = keyed.where(~touched(F.col("of"))).withColumn("gone", F.lit(None).cast("array<int>"))
    keyed = keyed.where(touched(F.col("of"))).join(removed, "of", "left").unionByName(others)

    lines = F.split("text", "\n")
    gone = F.coalesce("gone", F.array().cast("array<int>"))
    kept = F.when(F.size(gone) == 0, F.col("text")).otherwise(
        F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(gone, i)), "\n")
    )
    return keyed.select(
        "row.*",
        kept.alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_removed"),
    )


def without_similar_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed; documents that lose all their words go.

    ``n_chars`` counts the characters that are left.
    """
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    cleaned = remove_similar_lines(docs, others)
    has_words = F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]"))
    return (
        cleaned.where((F.col("n_removed") == 0) | has_words)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(docs.columns)
    )
