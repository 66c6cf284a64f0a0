"""Word counting over text files and the document corpus.

Words are the pieces of a line split at every single space, empty pieces
kept, text kept exactly.  Counting is ``explode`` plus a grouped sum that
combines on the map side, so a very common word (or the empty word) never
piles raw tokens into one task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.text import split_text_words, split_words
from logloom.operators.layout import spread_narrow_input
from logloom.operators.text import tokenize, word_count
from logloom.sources.sinks import write_counts
from logloom.sources.tables import load_table, materialize, scratch_path
from logloom.sources.text import read_lines


def _lines(spark, root):
    return spread_narrow_input(load_table(spark, root, "text_files"))


def _documents(spark, root):
    return spread_narrow_input(load_table(spark, root, "documents").select("lang", "text"))


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Whole job: read text files, count words, write one Python-tuple line per word.

    An existing output path is an error.
    """
    return write_counts(word_count(spread_narrow_input(read_lines(spark, input_path))), output_path)


def word_count_files(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over every line of the text files table, also written as text to the work folder."""
    counts = materialize(word_count(_lines(spark, root), "line"))
    write_counts(counts, scratch_path(spark, "words"))
    return counts


def render_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """The text lines that the word-count job writes for the text files table, read back."""
    written = write_counts(word_count(_lines(spark, root), "line"), scratch_path(spark, "words"))
    return spark.read.text(written, lineSep="\n")


def word_frequency_rank(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ranked by count then word.

    An ordered take keeps the best ``k`` per task, so no task sorts the
    whole vocabulary.
    """
    top = word_count(_lines(spark, root), "line").orderBy(F.col("count").desc(), F.col("word")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word"))))
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def word_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per word: the number of files containing it and its total occurrences."""
    per_file = (
        tokenize(_lines(spark, root), "line", keep=("path",))
        .groupBy("word", "path")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").cast("long").alias("count")
    )


def words_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of the document corpus per document language."""
    docs = _documents(spark, root).select("lang", F.explode(split_text_words("text")).alias("word"))
    return docs.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("count"))


def word_count_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over the document corpus, split into lines first."""
    docs = _documents(spark, root).select(F.explode(split_text_words("text")).alias("word"))
    return docs.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def file_token_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines, tokens, empty tokens and distinct words.

    Line and token totals come straight from array sizes, with no explode;
    only the distinct-word count explodes tokens, pre-aggregated per
    (path, word).
    """
    lines = _lines(spark, root)
    words = split_words("line")
    totals = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.size(words)).cast("long").alias("tokens"),
        F.sum(F.size(F.filter(words, lambda w: w == ""))).cast("long").alias("empty_tokens"),
    )
    distinct = (
        tokenize(lines, "line", keep=("path",))
        .groupBy("path", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("distinct_words"))
    )
    return totals.join(distinct, "path").select("path", "lines", "tokens", "empty_tokens", "distinct_words")


def key_terms(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that are frequent in it and rare in other files (TF-IDF)."""
    files = lines.select("path").distinct().count()
    per_file = tokenize(lines, "line", keep=("path",)).where("word <> ''").groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))
    # Reading the count here too lets both uses of per_file share one shuffle of the words.
    spread = per_file.groupBy("word").agg(F.count_if(F.col("count") > 0).alias("files"))
    weight = F.round(F.col("count") * F.ln(F.lit(files) / F.col("files")), 6)
    rank = F.row_number().over(Window.partitionBy("path").orderBy(F.desc("weight"), "word"))
    ranked = per_file.join(spread, "word").withColumn("weight", weight).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= k).select("path", "rank", "word", "count", "weight")


def file_key_terms(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set each text file apart from the others."""
    return key_terms(_lines(spark, root))


def topic_of(path) -> "F.Column":
    """The path segment after the first '/', e.g. ``corpus/<topic>/doc.txt``; null without one."""
    return F.get(F.split(F.col(path), "/", -1), 1)


def word_count_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per corpus topic folder."""
    lines = _lines(spark, root).select(topic_of("path").alias("topic"), "line")
    return tokenize(lines, "line", keep=("topic",)).groupBy("topic", "word").agg(
        F.count(F.lit(1)).alias("count")
    )


def approx_distinct_words(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words, the empty word included."""
    tokens = tokenize(_lines(spark, root), "line")
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


_WORDS = "unnest(string_split(line, ' ')) AS word"

# Equivalent SQL: word counts of the text files.
WORD_COUNT_FILES_SQL = f"SELECT word, count(*) AS count FROM (SELECT {_WORDS} FROM text_files) GROUP BY word"

# Equivalent SQL: the hundred most frequent words.
WORD_FREQUENCY_RANK_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT word, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
  FROM (SELECT {_WORDS} FROM text_files) GROUP BY word
) WHERE rank <= 100
"""

# Equivalent SQL: files and occurrences per word.
WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT path) AS files, count(*) AS count
FROM (SELECT path, {_WORDS} FROM text_files) GROUP BY word
"""

_DOC_LINES = "SELECT lang, unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line FROM documents WHERE text IS NOT NULL"

# Equivalent SQL: word counts per document language.
WORDS_BY_LANGUAGE_SQL = f"""
SELECT lang, word, count(*) AS count FROM (SELECT lang, {_WORDS} FROM ({_DOC_LINES})) GROUP BY lang, word
"""

# Equivalent SQL: word counts of the document corpus.
WORD_COUNT_DOCUMENTS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT {_WORDS} FROM ({_DOC_LINES})) GROUP BY word
"""

# Equivalent SQL: token profile per file.
FILE_TOKEN_PROFILE_SQL = f"""
WITH t AS (SELECT path, {_WORDS} FROM text_files),
l AS (SELECT path, count(*) AS lines FROM text_files GROUP BY path)
SELECT l.path, l.lines, count(*) AS tokens, count(*) FILTER (WHERE word = '') AS empty_tokens,
       count(DISTINCT word) AS distinct_words
FROM t JOIN l USING (path) GROUP BY l.path, l.lines
"""

# Equivalent SQL: word counts per topic folder.
WORD_COUNT_BY_TOPIC_SQL = f"""
SELECT split_part(path, '/', 2) AS topic, word, count(*) AS count
FROM (SELECT path, {_WORDS} FROM text_files) GROUP BY 1, 2
"""

# Equivalent SQL: words by their frequency in a file and their rarity among files.
FILE_KEY_TERMS_SQL = """
WITH words AS (SELECT path, unnest(string_split(line, ' ')) AS word FROM text_files
), per_file AS (SELECT path, word, count(*) AS count FROM words WHERE word <> '' GROUP BY ALL
), weighed AS (
  SELECT path, word, count, round(count * ln((SELECT count(*) FROM (SELECT DISTINCT path FROM text_files)) / count(*) OVER (PARTITION BY word)), 6) AS weight
  FROM per_file
)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY weight DESC, word) AS INTEGER) AS rank, word, count, weight
FROM weighed QUALIFY rank <= 10
"""
