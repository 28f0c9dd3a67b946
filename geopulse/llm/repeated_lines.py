"""Rejecting documents that repeat themselves or consist of lines found all over their host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 5


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def text_measures(rows: DataFrame) -> DataFrame:
    """`rows` with the counts of their text in its place: words, symbols, repeated lines and words.

    n_repeat_words counts the words in runs of five that occur twice or more in the text. Runs are
    compared by hash. Most texts repeat none and stop there; in the others, runs are sorted by hash,
    and the lengths that the repeated ones cover are added up.
    """
    h, runs, at = F.col("hashes"), F.col("runs"), F.col("at")
    return (
        rows.withColumn("words", F.coalesce(words_of(F.col("text")), F.array().cast("array<string>")))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != ""))
        .select(
            *[name for name in rows.columns if name != "text"],
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
            F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
            F.transform("words", lambda x: F.xxhash64(x)).alias("hashes"),
        )
        .withColumn(
            "runs",
            F.transform(
                F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
                lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]),
            ),
        )
        .withColumn("runs", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), runs))
        .withColumn("runs", F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at")))))
        .withColumn(
            "at",
            F.transform(
                runs,
                lambda x, i: F.when(
                    (x["run"] == F.get(runs, i + 1)["run"]) | ((i > 0) & (x["run"] == F.get(runs, F.greatest(i - 1, F.lit(0)))["run"])),
                    x["at"],
                ),
            ),
        )
        .withColumn("at", F.sort_array(F.array_compact("at")))
        .withColumn("covered", F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate("covered", F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"))
        .drop("hashes", "runs", "at", "covered")
    )


def lines_of(rows: DataFrame) -> DataFrame:
    """(key, host, content, at, line): each line with a word, by its place in the text and normalised hash.

    Lines are lower-cased, and runs of blanks and of digits count as one. `content` is a hash of the whole text.
    """
    line = F.regexp_replace(F.regexp_replace(F.lower("line"), BLANKS, " "), "[0-9]+", "0")
    return (
        rows.select("key", "host", F.xxhash64("text").alias("content"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .select("key", "host", "content", "at", F.btrim(line).alias("line"))
        .where("line != ''")
        .withColumn("line", F.xxhash64("line"))
    )


def common_lines(lines: DataFrame, max_share: float, least: int, most: int) -> DataFrame:
    """(host, line) of the lines in `least` or more of the host's different texts, and in more than `max_share` of them or than `most`."""
    counts = lines.select("host", "line", "content").distinct().groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    hosts = lines.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    return counts.join(hosts, "host").where((F.col("n") > most) | (F.col("n") > max_share * F.col("texts"))).select("host", "line")


def without_common_lines(docs: DataFrame, max_share: float = 0.01, least: int = 20, most: int = 100) -> DataFrame:
    """(row, left, changed) for each document: its columns, and its text without the lines found all over its host.

    A line is removed if more than `max_share` of its host's different texts have it, and at least
    `least` of them. The smallest count keeps a line from being common because its host has few texts.
    A line in more than `most` texts is removed whatever its share, so that a large host's
    boilerplate goes like a small one's. Copies of a text count once. `host` is the document's source;
    a null source is a host of its own. `left` is null where the text is.
    """
    host = F.coalesce(F.concat(F.lit("="), docs["source"].cast("string")), F.lit(""))
    # Rows with equal host and text lose the same lines; the id only spreads them.
    key = F.xxhash64(docs["doc_id"], host, docs["text"]).alias("key")
    lines = lines_of(docs.select(key, host.alias("host"), docs["text"].alias("text")))
    removed = lines.join(common_lines(lines, max_share, least, most), ["host", "line"], "left_semi").groupBy("key")
    gone = F.col("gone")

    def joined(parts: Column) -> Column:
        """What stays: the stretches between removed lines."""
        after = F.concat(F.array(F.lit(-1)), gone)
        stretches = F.transform(after, lambda at, i: F.slice(parts, at + 2, F.coalesce(F.get(gone, i), F.size(parts)) - at - 1))
        return F.array_join(F.flatten(stretches), "\n")

    # The outer transform splits each text once; inside the other one, it would be split for each stretch.
    cut = F.transform(F.array(F.split("row.text", "\n")), joined)[0]
    left = F.when(gone.isNull(), F.col("row.text")).otherwise(cut)
    cleaned = docs.select(key, F.struct("*").alias("row")).join(removed.agg(F.sort_array(F.collect_set("at")).alias("gone")), "key", "left")
    return cleaned.select("row", left.alias("left"), gone.isNotNull().alias("changed"))


def judge_documents(docs: DataFrame, max_share: float = 0.01, least: int = 20, most: int = 100, max_removed: float = 0.7) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, removed_words, kept).

    `removed_words` are those of the lines that `without_common_lines` removes. A document is rejected
    if more than `max_removed` of its words go, if it has under 10 words, or if over a fifth of
    its words repeat. Texts that are null or empty have no words and are rejected. Rows that share a
    doc_id are judged one by one.
    """
    cleaned = without_common_lines(docs.select("doc_id", "text", "source"), max_share, least, most)
    left_words = F.when(F.col("changed"), F.size(words_of(F.col("left")))).alias("left_words")
    measured = text_measures(cleaned.select("row.doc_id", "row.text", left_words))
    measured = measured.withColumn("removed_words", F.col("n_words") - F.coalesce("left_words", "n_words"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "removed_words",
        (~failed & (F.col("removed_words") <= max_removed * F.col("n_words"))).alias("kept"),
    )
