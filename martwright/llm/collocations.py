"""Collocations: phrases whose words occur together far more often than apart.

A phrase of two to five words is a candidate when it occurs often enough, and then all its parts do too. So the texts
are read three times: for the counts of single words; for pairs of frequent words, counted by hash; and for phrases all
of whose pairs may be frequent, counted exactly by their words. The hashes of what is frequent travel as a bit map of a
fixed size. It lets some rare phrases through to the exact count, but never stops a frequent one.

The counts then form two streams, one ordered by the phrases' beginnings and one by their ends. Merging each with the
counts gives every phrase the counts of its left and right parts, and the highest counts of its extensions by a word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from martwright.llm.storage import read_table, stored
from martwright.llm.word_hashes import mix, text_blocks, word_hashes

MAX_WORDS = 5
MIN_COUNT = 100
TOP_PHRASES = 2000
#: Bits of the map of frequent words or pairs: 16 MB, whatever the size of the corpus.
MAP_BITS = 1 << 27
#: Parts in which a language's phrases are first ranked.
RANK_PARTS = 64

_U = np.uint64
_NEXT = _U(0x9E3779B97F4A7C15)
#: A-Z as a-z, tabs as spaces, and every character that ends a piece as a line end.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]]]:
    """The texts of each batch by language, in blocks: the words, their hashes, and whether each is in one piece with the next."""

    def blocks(lang: str, texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
        seed = _U(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little"))
        for _, _, data, rows in text_blocks(pc.binary_join_element_wise(texts, "", "\n")):
            plain = data.tobytes().translate(_PLAIN)
            codes = np.frombuffer(plain, np.uint8)
            gap = (codes == 32) | (codes == 10)
            starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
            piece = np.cumsum(codes == 10)[starts]
            yield plain.split(), mix(word_hashes(codes, rows)[0] ^ seed), np.append(piece[1:] == piece[:-1], False)

    for batch in batches:
        langs, texts = batch.column(0), batch.column(1).fill_null("")
        for lang in pc.unique(langs).to_pylist():
            yield lang, blocks(lang, texts.filter(pc.equal(langs, lang)))


def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * _NEXT + hashes[1:])


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    spot = hashes & _U(MAP_BITS - 1)
    return (bits[spot >> _U(3)] >> (spot & _U(7)).astype(np.uint8)) & np.uint8(1) > 0


def _frequent_map(hashes: DataFrame) -> np.ndarray:
    """A map with a bit for each ``hash``; the driver gets at most ``MAP_BITS`` bits."""
    spot = F.pmod(F.col("hash"), F.lit(MAP_BITS)) + 1
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    parts = hashes.groupBy(F.bitmap_bucket_number(spot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    for part, own in parts.toLocalIterator():
        own = np.frombuffer(own, np.uint8)
        bits[(part - 1) * len(own) : part * len(own)] = own
    return bits


def _word_counts(texts: DataFrame) -> DataFrame:
    """lang, phrase (one word) and n, and a row without phrase for each language's number of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, blocks in _by_language(batches):
            found: Counter[bytes] = Counter()
            for words, _, _ in blocks:
                found.update(words)
            yield _counted(lang, [*found, None], [*found.values(), found.total()])

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _counted(lang: str, phrases: list[bytes | None], counts: list[int]) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(counts), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])


def _hashes_of_words(words: DataFrame) -> DataFrame:
    """The hash of each phrase of one word, the same as where it occurs in a text."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, blocks in _by_language(batches):
            for _, own, _ in blocks:
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64))], ["hash"])

    return words.select("lang", "phrase").mapInArrow(hashes, "hash long")


def _pair_counts(texts: DataFrame, words: np.ndarray) -> DataFrame:
    """hash and n of the pairs of neighbours in a piece that ``words`` marks both."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, blocks in _by_language(batches):
            pairs = [np.zeros(0, _U)]
            for _, hashes, together in blocks:
                frequent = _marked(shared.value, hashes)
                pairs.append(_pair_hashes(hashes)[frequent[:-1] & frequent[1:] & together[:-1]])
            found, counts = np.unique(np.concatenate(pairs), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], ["hash", "n"])

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _phrase_counts(texts: DataFrame, words: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """lang, phrase and n of phrases of two and more words whose words and pairs are all marked."""
    shared = texts.sparkSession.sparkContext.broadcast((words, pairs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, blocks in _by_language(batches):
            found: Counter[bytes] = Counter()
            for words, hashes, together in blocks:
                frequent = _marked(shared.value[0], hashes)
                pairs = frequent[:-1] & frequent[1:] & together[:-1]
                pairs[pairs] = _marked(shared.value[1], _pair_hashes(hashes)[pairs])
                runs = pairs
                for size in range(2, MAX_WORDS + 1):
                    found.update(b" ".join(words[i : i + size]) for i in np.flatnonzero(runs).tolist())
                    runs = runs[:-1] & pairs[size - 1 :]
            if found:
                yield _counted(lang, [*found], [*found.values()])

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """lang, phrase and n of all phrases of up to ``MAX_WORDS`` words that occur ``min_count`` times or more.

    A row without phrase holds the number of all words of its language. Phrases don't cross pieces, and all
    their occurrences count, overlapping ones too. Words are joined by single spaces.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    often = F.col("n") >= min_count
    words = stored(_word_counts(texts).where(often | F.col("phrase").isNull()), "words")
    word_map = _frequent_map(_hashes_of_words(words.where(often & F.col("phrase").isNotNull())))
    pair_map = _frequent_map(_pair_counts(texts, word_map).where(often))
    return words.unionByName(_phrase_counts(texts, word_map, pair_map).where(often))


def scored_phrases(counts: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n and score of the phrases in ``counts`` that aren't always part of a longer one.

    Cutting a phrase that occurs ``a`` times into parts that occur ``l`` and ``r`` times scores
    ``floor(1000 a n / (l r))``, where n counts the language's words. The lowest-scoring cut counts, and the earliest of these.
    """
    totals = counts.where(F.col("phrase").isNull()).select("lang", F.col("n").alias("total"))
    phrases = counts.where(F.col("phrase").isNotNull())
    words = F.split("phrase", " ", -1)
    many = phrases.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)
    cuts = many.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.size("words").alias("size"),
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"),
    )

    def part(name: str, count: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)).hint("merge")

    both = stored(cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]), "cuts")
    # A phrase is always part of a longer one only if it always has the same word before or after it.
    longer = both.where(F.col("k") == F.col("size") - 1).select("lang", F.col("left").alias("phrase"), "a")
    longer = longer.unionByName(both.where(F.col("k") == 1).select("lang", F.col("right").alias("phrase"), "a"))
    longest = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    # The products can pass 64 bits, so they are decimals of 38 digits.
    scored = both.join(F.broadcast(totals), "lang").select(
        "lang", "phrase", "a", "l", "r", "k", F.col("total").alias("n"), (exact("a") * exact("total") * 1000).alias("above"), (exact("l") * exact("r")).alias("below")
    )
    lowest = scored.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    found = lowest.join(longest.hint("merge"), ["lang", "phrase"], "left").where(F.col("within").isNull() | (F.col("within") < F.col("a")))
    return found.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(scored: DataFrame, limit: int = TOP_PHRASES) -> DataFrame:
    """Each language's first ``limit`` phrases with their ``rank``: by score, then count, then in byte order."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    leaders = scored.withColumn("_part", part).withColumn("_rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("_rank") <= limit)
    ranked = leaders.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= limit)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, limit: int = TOP_PHRASES) -> DataFrame:
    """The strongest phrases of each language.

    A-Z count as a-z. Line ends and ``.,;:!?`` end a piece; spaces and tabs separate words. A null text is empty, and
    a null language is ``und``. Texts may be of any length, repeated rows count each time, and an
    empty table has no phrases.
    """
    return top_phrases(scored_phrases(stored(frequent_phrases(docs, min_count), "phrases")), limit)


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language of all documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
