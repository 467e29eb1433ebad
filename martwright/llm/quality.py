"""Quality rules for documents: measures of each text, and lines that a host repeats across documents.

Everything here is built from DataFrame functions, so it runs inside Spark's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martwright.llm.storage import read_table, stored

#: A line found in more distinct documents of one host than this is boilerplate.
MAX_DOCUMENTS_PER_LINE = 30
#: A document is depleted when its remaining lines hold a smaller share of its characters than this.
MIN_KEPT_SHARE = 0.3
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

SPACE = r"[ \t-\r]"


def _line_key(line: Column) -> Column:
    """A hash of a line that ignores case, digits and the amount of white space."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), rf"{SPACE}+", " "), "[0-9]+", "0")
    return F.xxhash64(F.trim(plain))


def _covered(order: Column) -> Column:
    """Words covered by windows that occur again. ``order``: (hash, position) of each window, sorted."""
    again = F.filter(
        order,
        lambda w, i: ((i > 0) & (F.get(order, i - 1)["h"] == w["h"])) | F.coalesce(F.get(order, i + 1)["h"] == w["h"], F.lit(False)),
    )
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        F.sort_array(F.transform(again, lambda w: w["i"])),
        start,
        lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")),
        lambda a: a["n"],
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of each text, and its lines as (key, chars).

    Needs columns ``doc_id``, ``source`` and ``text``; returns one row per row of ``docs``. A null or
    empty text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", "source", text.alias("text")).select(
        "*",
        F.array_remove(F.split("text", f"{SPACE}+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    n = F.size("words")
    windows = F.when(
        n >= WINDOW, F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    ).otherwise(F.array().cast("array<bigint>"))
    counted = split.select(
        "doc_id",
        "source",
        n.cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", lambda x: F.struct(_line_key(x).alias("key"), F.char_length(x).alias("chars"))).alias("lines"),
        windows.alias("windows"),
    )
    order = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    sorted_windows = counted.select("*", order.alias("order"))
    return sorted_windows.select(
        "doc_id",
        "source",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.coalesce(F.when(F.col("order").isNotNull(), _covered(F.col("order"))), F.lit(0)).cast("long").alias("n_repeat_words"),
        "lines",
    )


def frequent_lines(measured: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """(source, key) of lines that more than ``max_documents`` distinct documents of a host share.

    Documents whose lines all have the same keys are copies and count once, so a much copied page doesn't turn its
    own content into boilerplate. Copies with edits count each. Rows without a source form one host.
    """
    lines = measured.select("source", F.xxhash64("lines.key").alias("content"), F.explode(F.array_distinct("lines.key")).alias("key"))
    return lines.groupBy("source", "key").agg(F.count_distinct("content").alias("documents")).where(F.col("documents") > max_documents).select("source", "key")


def judge_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE, min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """The verdict on each document, with the keys of the lines to remove from it.

    Adds to the measures ``removed_lines`` (keys), ``removed_chars``, ``base_failed`` (too few words, or
    too many of them in repeated passages) and ``kept``. Other columns of ``docs`` are ignored. An
    empty table gives an empty result. ``doc_id`` must be unique.
    """
    measured = stored(measure_texts(docs), "quality")
    frequent = frequent_lines(measured, max_documents)
    lines = measured.select("doc_id", "source", F.explode("lines").alias("line")).select(
        "doc_id", "source", F.col("line.key").alias("key"), F.col("line.chars").alias("chars")
    )
    same = lines["source"].eqNullSafe(frequent["source"]) & (lines["key"] == frequent["key"])
    removed = (
        lines.join(frequent, same, "left_semi")
        .groupBy("doc_id")
        .agg(F.sum("chars").alias("removed_chars"), F.collect_set("key").alias("removed_lines"))
    )
    all_chars = F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a + x["chars"])
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    removed_chars = F.coalesce("removed_chars", F.lit(0)).cast("long")
    depleted = (removed_chars > 0) & (all_chars - removed_chars < min_kept_share * all_chars)
    return measured.join(removed, "doc_id", "left").select(
        *[c for c in measured.columns if c != "lines"],
        removed_chars.alias("removed_chars"),
        F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines"),
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
    )


def clean_documents(docs: DataFrame, **limits: float) -> DataFrame:
    """The documents that pass, without their boilerplate lines, in the columns of ``docs``."""
    verdicts = judge_documents(docs, **limits).where("kept").select(F.col("doc_id").alias("_doc_id"), F.col("removed_lines").alias("_removed"))
    rest = F.filter(F.split(docs["text"], "\n"), lambda x: ~(x.rlike(r"[^ \t-\r]") & F.array_contains("_removed", _line_key(x))))
    text = F.when(F.size("_removed") == 0, docs["text"]).otherwise(F.array_join(rest, "\n"))
    changed = {"text": text} | ({"n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return docs.join(verdicts, docs["doc_id"] == verdicts["_doc_id"]).select(*[changed.get(c, docs[c]).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    verdicts = judge_documents(read_table(spark, sf_dir, "documents"))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_chars"
    )
