"""Jobs over the table ``documents`` (doc_id, text, lang): tags for browsing and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import equi_join
from quarry.session import materialize
from quarry.sources.tables import read_table

# Words are runs of letters and marks.
LETTER = r"[\p{L}\p{M}]"

# So many of the most common words are joined to their weight by broadcast, about 10 MB.
COMMON_WORDS = 100_000

# Bytes of text, or of stored word counts, that one task takes; it sorts and counts them in memory.
TASK_BYTES = 16 << 20
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def keywords(docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that best set each document apart from the others in its language.

    A word is a run of letters and marks in lower case.  It scores its count in the document
    times ``ln(N / df)``: of the language's N documents with words, df hold it.  Returns
    ``doc_id``, ``pos``, ``word``, ``n`` and ``score``; equal scores (to 6 decimals) go by word.
    A NULL language is one language, and documents without words give no rows.
    """
    found = F.regexp_extract_all(F.lower("text"), F.lit(rf"{LETTER}+"), F.lit(0))
    # One pass over the texts tells their size and how many documents of each language have words.
    with_words = F.when(F.lower("text").rlike(LETTER), F.struct("doc_id"))  # a NULL id counts too
    sizes = docs.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size"), F.count_distinct(with_words).alias("n_docs"))
    sizes = materialize(sizes, "document_languages")
    # Texts take less room in a shuffle than their words, and a document's words stay together.
    spark = docs.sparkSession
    size = sizes.agg(F.sum("size")).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    whole = docs.select("doc_id", "lang", "text").repartition(parts, "doc_id")
    said = whole.select("doc_id", "lang", F.explode(found).alias("word"))
    counts = materialize(said.groupBy("lang", "doc_id", "word").agg(F.count(F.lit(1)).alias("n")), "document_words")

    spread = counts.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("df"))
    weight = F.log(F.col("n_docs") / F.col("df")).alias("weight")
    weights = materialize(equi_join(spread, sizes.select("lang", "n_docs"), ["lang"], null_safe=True).select("lang", "word", "df", weight), "word_weights")

    # Common words are hot join keys and most of the rows, so only the others are shuffled to their weight.
    next_word = weights.select("df").orderBy(F.desc("df")).offset(COMMON_WORDS).limit(1).first()
    common = F.col("df") > (next_word.df if next_word else 0)
    known = F.broadcast(weights.where(common).drop("df"))
    marked = equi_join(counts, known, ["lang", "word"], "left", null_safe=True)
    rest = marked.where("weight is null").drop("weight")
    others = equi_join(rest, weights.where(~common).drop("df"), ["lang", "word"], null_safe=True)
    scored = marked.where("weight is not null").unionByName(others).select("doc_id", "word", "n", (F.col("n") * F.col("weight")).alias("score"))

    order = Window.partitionBy("doc_id").orderBy(F.round("score", 6).desc(), "word")
    first = scored.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= k).select("doc_id", "pos", "word", "n", "score")
    before = spark.conf.get(SPLIT_BYTES)
    spark.conf.set(SPLIT_BYTES, TASK_BYTES)
    try:
        return materialize(first, "document_keywords")
    finally:
        spark.conf.set(SPLIT_BYTES, before)


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten keywords of every document."""
    return keywords(read_table(spark, data_dir, "documents"))


DOCUMENT_KEYWORDS_SQL = r"""
WITH w AS (SELECT doc_id, lang, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}]+')) AS word FROM documents),
c AS (SELECT doc_id, lang, word, count(*)::BIGINT AS n FROM w GROUP BY ALL),
d AS (SELECT lang, word, count(*) AS df FROM c GROUP BY ALL),
s AS (SELECT lang, count(DISTINCT doc_id) AS n_docs FROM c GROUP BY ALL),
r AS (SELECT c.doc_id, c.word, c.n, c.n * ln(s.n_docs / d.df) AS score
      FROM c JOIN d ON c.word = d.word AND c.lang IS NOT DISTINCT FROM d.lang JOIN s ON c.lang IS NOT DISTINCT FROM s.lang),
p AS (SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, word)::INTEGER AS pos, word, n, score FROM r)
SELECT * FROM p WHERE pos <= 10
"""
