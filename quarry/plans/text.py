"""Jobs over the text line stream table ``text_lines`` (arrival_ts, host, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import codepoint_length, split_words
from quarry.operators.ordering import top_k
from quarry.operators.sketches import distinct_estimate, frequent_items
from quarry.sources.tables import read_table


def words(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per word occurrence, in column ``word`` (see :func:`split_words`)."""
    return lines.select(F.explode(split_words(line)).alias("word"))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of every distinct word, repeated lines counted each time.

    Plans as scan -> generate -> partial aggregate -> exchange -> final aggregate, so
    a very frequent word costs one partial row per task before the shuffle.
    """
    return words(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def text_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch word count over every line of ``text_lines``."""
    return word_count(read_table(spark, data_dir, "text_lines").select("line"))


TEXT_WORD_COUNT_SQL = """
WITH w AS (
  SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines)
SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word
"""


def text_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word (code point order)."""
    counts = text_word_count(spark, data_dir)
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k)


TEXT_TOP_WORDS_SQL = f"""
WITH c AS ({TEXT_WORD_COUNT_SQL})
SELECT row_number() OVER (ORDER BY n DESC, word ASC)::BIGINT AS pos, word, n
FROM c ORDER BY n DESC, word ASC LIMIT 20
"""


def text_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every line with its 0-based position."""
    lines = read_table(spark, data_dir, "text_lines").select("arrival_ts", "host", "line")
    return lines.select("arrival_ts", "host", F.posexplode(split_words("line")).alias("pos", "token"))


TEXT_LINE_TOKENS_SQL = """
WITH t AS (
  SELECT arrival_ts, host,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines)
SELECT arrival_ts, host, unnest(range(0, len(toks)))::INTEGER AS pos, unnest(toks) AS token
FROM t
"""


def text_line_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every line in Unicode code points."""
    lines = read_table(spark, data_dir, "text_lines")
    return lines.select("arrival_ts", "host", codepoint_length("line").alias("n_chars"))


TEXT_LINE_LENGTH_SQL = """
SELECT arrival_ts, host, length(line)::INTEGER AS n_chars FROM text_lines
"""


def text_frequent_words_estimate(
    spark: SparkSession, data_dir: str, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Words making up at least ``support`` of all word occurrences, with estimated
    counts, from bounded-size per-partition summaries."""
    w = words(read_table(spark, data_dir, "text_lines").select("line"))
    return frequent_items(w, "word", support, error).withColumnRenamed("item", "word")


def text_word_distinct_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of word occurrences and a HyperLogLog++ estimate of distinct words."""
    w = words(read_table(spark, data_dir, "text_lines").select("line"))
    return w.agg(F.count(F.lit(1)).alias("n_words"), distinct_estimate("word", 0.01).alias("n_distinct_estimate"))


def text_trending_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each day, the ``k`` words whose use rose most over the day before.

    Each day's counts also go to the following day as its earlier counts, so one
    aggregation replaces a join of two days.  Days without lines the day before are left out.
    """
    lines = read_table(spark, data_dir, "text_lines")
    day = F.to_date("arrival_ts").alias("day")
    counts = lines.select(day, F.explode(split_words("line")).alias("word")).groupBy("day", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    both = F.array(
        F.struct("day", F.col("n"), F.lit(0).cast("bigint").alias("n_before")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("bigint").alias("n"), F.col("n").alias("n_before")),
    )
    change = counts.select("word", F.explode(both).alias("c")).groupBy("c.day", "word").agg(
        F.sum("c.n").alias("n"), F.sum("c.n_before").alias("n_before")
    )
    followed = lines.select(F.date_add(day, 1).alias("day")).distinct()
    risen = change.where("n > n_before").join(followed, "day", "left_semi")
    order = Window.partitionBy("day").orderBy((F.col("n") - F.col("n_before")).desc(), "word")
    return risen.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= k).select(
        "day", "pos", "word", "n", "n_before"
    )


TEXT_TRENDING_WORDS_SQL = """
WITH w AS (
  SELECT arrival_ts::DATE AS day,
         unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines),
c AS (SELECT day, word, count(*)::BIGINT AS n FROM w GROUP BY day, word),
r AS (SELECT c.day, c.word, c.n, coalesce(b.n, 0)::BIGINT AS n_before
      FROM c LEFT JOIN c b ON b.day = c.day - 1 AND b.word = c.word
      WHERE c.day - 1 IN (SELECT arrival_ts::DATE FROM text_lines)),
p AS (SELECT day, row_number() OVER (PARTITION BY day ORDER BY n - n_before DESC, word)::INTEGER AS pos, word, n, n_before
      FROM r WHERE n > n_before)
SELECT * FROM p WHERE pos <= 10
"""


def next_words(lines: DataFrame, k: int = 3) -> DataFrame:
    """For every word, the ``k`` words that most often come directly after it in a line.

    Returns ``word``, ``pos``, ``next_word``, ``n`` and ``share`` of all that follows the word.
    Spaces between two words don't count, and nothing follows across lines.  Pairs are counted
    before any word's followers meet, and each task passes on only its ``k`` best per word.
    """
    said = F.filter(split_words("line"), lambda word: word != "")
    steps = F.greatest(F.size("said") - 1, F.lit(0))
    follows = F.arrays_zip(F.slice("said", 1, steps).alias("word"), F.slice("said", 2, steps).alias("next_word"))
    pairs = lines.select(said.alias("said")).where(F.size("said") > 1).select(F.inline(follows))
    counts = pairs.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("word").agg(F.sum("n").alias("n_followed"))
    order = Window.partitionBy("word").orderBy(F.desc("n"), "next_word")
    best = counts.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= k)
    return best.join(totals, "word").select("word", "pos", "next_word", "n", (F.col("n") / F.col("n_followed")).alias("share"))


def text_next_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typing suggestions: the three most frequent followers of every word of the text lines."""
    return next_words(read_table(spark, data_dir, "text_lines").select("line"))


TEXT_NEXT_WORDS_SQL = """
WITH l AS (SELECT list_filter(string_split(line, ' '), lambda w: w <> '') AS w FROM text_lines),
p AS (SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM l WHERE len(w) > 1),
c AS (SELECT word, next_word, count(*)::BIGINT AS n FROM p GROUP BY word, next_word),
r AS (SELECT word, row_number() OVER (PARTITION BY word ORDER BY n DESC, next_word)::INTEGER AS pos, next_word, n,
             n / sum(n) OVER (PARTITION BY word) AS share FROM c)
SELECT * FROM r WHERE pos <= 3
"""
