"""Quality rules for documents: base counts, then divergence from what a language usually looks like.

Two histograms describe a text: its characters by class, and how often the common words
of each language occur in it.  Each is compared with references taken from the whole
corpus by the Jensen-Shannon distance.  Everything runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

# The most common function words of each language.
COMMON_WORDS = {
    "de": "der die das und in den von zu mit sich ist nicht ein auf".split(),
    "en": "the of and to in a is that for it was on with as".split(),
    "es": "de la que el en y a los se del las un por con".split(),
    "fr": "de la le et les des en un une du que est pour dans".split(),
}
WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})
PUNCTUATION = ".,;:!?'\"()[]{}*_-–—…«»„“”‚‘’¿¡"  # may stand around a word

# Character classes as regular expressions; what is left forms a last class.
CLASSES = {
    "lower": r"\p{Ll}+",
    "space": SPACES,
    "upper": r"\p{Lu}+",
    "marks": r"[.,;:'\"?()-]+",
    "digits": r"[0-9]+",
    "symbols": SYMBOLS,
}

MIN_WORDS = 50  # a shorter text fails
MIN_LETTERS = 100  # with fewer letters the character histogram says too little
MIN_COMPARED_WORDS = 50  # with fewer words the common-word histogram says too little
MAX_CLASS_DISTANCE = 0.25

# A text without any common word is about 0.35 from the references.  The fewer words a text
# has, the further it strays by chance, so a short one fails only close to that.
LONG_WORDS = 100
MAX_WORD_DISTANCE = 0.25  # from LONG_WORDS words on
MAX_SHORT_WORD_DISTANCE = 0.33


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACES), "")


def repeated_window_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur at least twice.

    Windows are compared by a 64-bit hash of their words.  Only texts in which some hash
    recurs are sorted to find out where.
    """
    hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def starts(s: Column) -> Column:  # equal windows are neighbours once sorted
        same = lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])
        return F.transform(F.filter(s, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"])

    def covered(at: Column) -> Column:
        second, third = F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2)
        return F.size(F.array_union(F.array_union(at, second), third))

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(let(placed, starts), covered))

    return let(hashes, count)


def duplicate_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    again = lambda x: F.size(x) - F.size(F.array_distinct(x))
    with_word = lambda x: F.filter(x, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.split(text, "\n"), lambda x: F.when(again(x) == 0, 0).otherwise(let(with_word(x), again)))


def class_histogram(text: Column) -> Column:
    """Characters of the text by class, as an array of counts."""

    def peel(rest: Column, left: tuple[str, ...], counts: list[Column]) -> Column:
        if not left:
            return F.array(*counts, F.char_length(rest).cast("double"))
        return let(
            F.regexp_replace(rest, left[0], ""),
            lambda fewer: peel(fewer, left[1:], [*counts, (F.char_length(rest) - F.char_length(fewer)).cast("double")]),
        )

    return peel(text, tuple(CLASSES.values()), [])


def word_histogram(words: Column) -> Column:
    """Occurrences of each of WORDS, in lower case and without punctuation, then of all other words."""

    def counts(common: Column) -> Column:
        spaced = F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" "))
        return let(
            spaced,
            lambda s: F.array(
                *(
                    ((F.octet_length(s) - F.octet_length(F.replace(s, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2))
                    for w in WORDS
                ),
                (F.size(words) - F.size(common)).cast("double"),
            ),
        )

    bare = F.transform(words, lambda w: F.btrim(F.lower(w), F.lit(PUNCTUATION)))
    return let(F.filter(bare, lambda w: w.isin(WORDS)), counts)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def js_distance(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) between counts and a reference distribution."""
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def divergence(n: Column) -> Column:
        parts = F.zip_with(
            counts,
            F.array(*map(F.lit, reference)),
            lambda c, q: let(c / n, lambda p: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2),
        )
        return F.sqrt(F.greatest(total(parts), F.lit(0.0)))

    return let(total(counts), lambda n: F.when(n > 0, divergence(n)).otherwise(1.0))


def describe(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what the verdict rests on: ``_text`` (word counts and the word histogram),
    ``_lines`` (repeated lines) and ``_classes`` (the character histogram).

    NULL counts as an empty text.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    counts = lambda words: F.struct(
        F.size(words).alias("n_words"),
        repeated_window_words(words).alias("n_repeat_words"),
        word_histogram(words).alias("words"),
    )
    found = F.struct(
        let(text_words(body), counts).alias("_text"),
        duplicate_lines(body).alias("_lines"),
        class_histogram(body).alias("_classes"),
    )
    # A generator keeps later filters from repeating these expressions below it.
    return docs.select("*", F.explode(F.array(found)).alias("_found")).select(*docs.columns, "_found.*")


def language_references(described: DataFrame, lang: str = "lang") -> dict[str, dict[str, list[float]]]:
    """Mean histograms of each language of COMMON_WORDS over all its described documents.

    One aggregation over the whole table; only two short arrays a language reach the
    driver.  A language without text has no reference.
    """
    known = F.col(f"`{lang}`")
    sizes = {"_classes": len(CLASSES) + 1, "_text.words": len(WORDS) + 1}
    sums = [F.sum(F.col(name)[i]).alias(f"{name[-5:]}_{i}") for name, n in sizes.items() for i in range(n)]
    out = {}
    for row in described.where(known.isin(list(COMMON_WORDS))).groupBy(known.alias("_of")).agg(*sums).collect():
        parts = {name: [row[f"{name[-5:]}_{i}"] or 0.0 for i in range(n)] for name, n in sizes.items()}
        if all(sum(p) > 0 for p in parts.values()):
            out[row["_of"]] = {name: [x / sum(p) for x in p] for name, p in parts.items()}
    return out


def judge_quality(described: DataFrame, references: dict[str, dict[str, list[float]]], lang: str = "lang") -> DataFrame:
    """Turn the columns of :func:`describe` into counts, distances, ``base_failed`` and ``kept``.

    ``class_distance`` and ``word_distance`` are those to the nearest reference, NULL
    where the text is too short to compare or no reference exists; a NULL distance never
    rejects.  Common words are compared only in documents labelled with a language that has a
    reference: good prose in any other language has none of these words.  A text fails the base rules with fewer than MIN_WORDS words or more than
    half of its words in repeated windows, so NULL and empty texts fail.  Repeated rows
    are judged alike; input columns named like a result are replaced.
    """

    def nearest(name: str, amount: Column, least: int) -> Column:
        if not references:
            return F.lit(None).cast("double")
        distances = F.array_min(F.array(*(js_distance(F.col(name), r[name]) for r in references.values())))
        return F.when(amount >= least, distances)

    covered = F.coalesce(F.col(f"`{lang}`").isin(list(references)), F.lit(False))
    of_class = {name: F.col("_classes")[i] for i, name in enumerate(CLASSES)}
    letters = of_class["lower"] + of_class["upper"]
    rows = described.withColumns(
        {
            "class_distance": nearest("_classes", letters, MIN_LETTERS),
            "word_distance": F.when(covered, nearest("_text.words", F.col("_text.n_words"), MIN_COMPARED_WORDS)),
        }
    )
    most = F.when(F.col("_text.n_words") >= LONG_WORDS, MAX_WORD_DISTANCE).otherwise(MAX_SHORT_WORD_DISTANCE)
    usual = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= most
    )
    counts = {
        "n_words": F.col("_text.n_words"),
        "word_chars": total(F.col("_classes")) - of_class["space"],
        "n_symbols": of_class["symbols"],
        "n_dup_lines": F.col("_lines"),
        "n_repeat_words": F.col("_text.n_repeat_words"),
    }
    rows = rows.withColumns({name: value.cast("long") for name, value in counts.items()})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & usual)
    return rows.drop("_text", "_lines", "_classes")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; each text is read once."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    described = materialize(describe(docs).drop("text"), "document_quality")
    return judge_quality(described, language_references(described)).drop("lang")
