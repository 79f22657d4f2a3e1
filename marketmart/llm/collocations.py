"""Phrases whose words occur together more often than chance, by Toivonen's sampling method.

A sample of the texts proposes phrases.  One pass over all texts then counts, exactly, every phrase whose
two parts (all words but the last, all but the first) were proposed: that is the proposed phrases and
their negative border, the shortest phrases not proposed.  If the border holds a frequent phrase, longer
ones around it may have been missed, and further passes count those until no new frequent phrase appears.

Each language has its own counts.  A phrase is known by a 61-bit hash of its language and words, with the
number of its words in the lowest three bits; the phrase without words counts the language's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.functions.exact import floor_div
from marketmart.llm.tables import read_table, stored
from marketmart.llm.words import hash_words, mix, slices, text_bytes, word_spans

# The longest phrase, in words.
MAX_WORDS = 5
# Share of the rows that propose phrases, and how many times less often than on average a frequent phrase may occur there.
SAMPLE_SHARE, SAMPLE_SLACK = 0.1, 2.5
# The set of proposed phrases that every task holds has 32 bits a phrase, and at most 2^27 (16 MB).  A fuller
# set only makes tasks count more.
MAX_SET_BITS = 27
UNKNOWN_LANGUAGE = "und"

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[10, 11, 12, 13, *b".,;:!?"]] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[9, 32]] = True


class _Words:
    """The words of a slice of texts, and the phrases that begin at each of them."""

    def __init__(self, batch: pa.RecordBatch):
        self.raw, offsets = text_bytes(batch.column("text"))
        self.starts, self.ends, first = word_spans(self.raw, offsets, _ENDS_WORD)
        self.text = np.repeat(np.arange(batch.num_rows), np.diff(first))
        self.piece = np.cumsum(_ENDS_PIECE[self.raw])[self.starts] + self.text if len(self.starts) else self.text
        language = batch.column("language").to_numpy().view(np.uint64)
        self.hashes = [mix(language)[self.text]]
        words = hash_words(self.raw, self.starts, self.ends)
        for n in range(1, MAX_WORDS + 1):
            count = max(0, len(words) - n + 1)
            self.hashes.append(mix(self.hashes[-1][:count] + words[n - 1 :], n))

    def phrases(self, n: int) -> np.ndarray:
        """The phrase of n words from each word on, also where it leaves its piece."""
        return (self.hashes[n] & ~np.uint64(7)) | np.uint64(n)

    def whole(self, n: int) -> np.ndarray:
        """Whether the n words from each word on are in one piece."""
        return self.piece[: len(self.hashes[n])] == self.piece[max(0, n - 1) :]


def _has(members: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    place = phrases >> np.uint64(64 - (8 * len(members) - 1).bit_length())
    return (members[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _set_bits(count: int) -> int:
    """Which power of two of bits suits a set of so many phrases."""
    return min(MAX_SET_BITS, max(12, (32 * count).bit_length()))


def _set_of(phrases: DataFrame, bits: int) -> np.ndarray:
    """The set of ``phrases`` as an array of 2^bits bits; distinct phrases may share a bit."""
    place = F.shiftrightunsigned("phrase", 64 - bits)
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = (phrases.select(place.alias("place")).select(F.shiftright("place", 6).cast("int").alias("word"), bit.alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    members = np.zeros(1 << (bits - 6), dtype=np.int64)
    members[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return members.view(np.uint8)


def _counts(texts: DataFrame, known: np.ndarray | None = None, counted: np.ndarray | None = None) -> DataFrame:
    """How often each phrase occurs whose two parts are ``known`` (without it: every phrase).

    With ``counted``, phrases whose parts were both in that set are left out: an earlier pass has counted them.
    """
    context = texts.sparkSession.sparkContext
    sets = [x if x is None else context.broadcast(x) for x in (known, counted)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, before = (x if x is None else x.value for x in sets)
        for batch in batches:
            for part in slices(batch, "text"):
                words, chosen = _Words(part), []
                for n in range(0 if before is None else 2, MAX_WORDS + 1):
                    take = words.whole(n)
                    if n > 1 and wanted is not None:
                        parts = words.phrases(n - 1)
                        inside = _has(wanted, parts)
                        take = take & inside[:-1] & inside[1:]
                        if before is not None:
                            inside = _has(before, parts)
                            take = take & ~(inside[:-1] & inside[1:])
                    chosen.append(words.phrases(n)[take])
                phrases, counts = np.unique(np.concatenate(chosen), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(counts)], names=["phrase", "n"])

    return texts.mapInArrow(run, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))


def _outside(phrases: DataFrame, known: np.ndarray) -> DataFrame:
    """Those of ``phrases`` that are not in the set and short enough to be part of a longer one."""
    members = phrases.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrase = batch.column("phrase").to_numpy().view(np.uint64)
            size = phrase & np.uint64(7)
            yield batch.filter(pa.array(~_has(members.value, phrase) & (size > 0) & (size < MAX_WORDS)))

    return phrases.select("phrase").mapInArrow(run, "phrase long")


def _names(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Language and words of those of ``phrases`` that occur in ``texts``."""
    members = texts.sparkSession.sparkContext.broadcast(_set_of(phrases, _set_bits(phrases.count())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, lang, found = _Words(part), part.column("lang").to_pylist(), {}
                raw = words.raw.tobytes().lower()
                for n in range(MAX_WORDS + 1):
                    phrase, first = np.unique(words.phrases(n)[whole := words.whole(n)], return_index=True)
                    wanted = _has(members.value, phrase)
                    at = np.flatnonzero(whole)[first[wanted]]
                    ends = words.ends[at + n - 1] if n else words.starts[at]
                    found |= {p: (lang[t], b" ".join(raw[a:b].split()).decode()) for p, t, a, b in zip(
                        phrase[wanted].view(np.int64).tolist(), words.text[at].tolist(), words.starts[at].tolist(), ends.tolist(), strict=True)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.int64()), *(pa.array([x[i] for x in found.values()], pa.string()) for i in (0, 1))],
                    names=["phrase", "lang", "words"])

    named = texts.mapInArrow(run, "phrase long, lang string, words string").dropDuplicates(["phrase"])
    return named.join(phrases, "phrase", "left_semi")


def frequent_phrases(texts: DataFrame, least: int) -> DataFrame:
    """Language, words and count of every phrase of up to five words that occurs ``least`` times or more.

    ``texts`` has lang and text.  The phrase without words is among them, with the number of the language's words.
    """
    texts = texts.select("lang", "text", F.xxhash64("lang").alias("language"))
    sample = texts.sample(SAMPLE_SHARE, seed=1)
    proposed = stored(_counts(sample).where(F.col("n") >= max(1, int(least * SAMPLE_SHARE / SAMPLE_SLACK))), "proposed-phrases")
    bits = _set_bits(proposed.count())
    known = _set_of(proposed, bits)
    frequent = new = stored(_counts(texts, known).where((F.col("n") >= least) | (F.col("phrase").bitwiseAND(7) == 0)), "phrases")
    while not _outside(new, known).isEmpty():
        wider = known | _set_of(frequent, bits)
        new = stored(_counts(texts, wider, known).where(F.col("n") >= least), "phrases")
        frequent, known = frequent.union(new), wider
    named = stored(_names(sample, frequent), "phrase-names")
    rest = stored(frequent.select("phrase").join(named, "phrase", "left_anti"), "unnamed-phrases")
    named = named.union(stored(_names(texts, rest), "phrase-names"))
    return stored(frequent.join(named, "phrase").select("lang", "words", "n"), "frequent-phrases")


def find_collocations(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 100,
                      longer_percent: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to five words of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are cut at ``.,;:!?`` and line breaks, and phrases do not cross these cuts; A-Z are lower-cased.
    ``a`` is how often the phrase occurs, at least ``least`` times, and ``n`` the number of the language's words.
    Its score is floor(1000 a n / (l r)), where l and r count its first words and the rest at the cut that
    scores lowest.  A phrase is left out if a longer one around it occurs in at least ``longer_percent`` percent
    of its places.  Ties in score go to the more frequent phrase, then to the smaller one.  Null languages are
    ``und``; null and empty texts have no words; long texts are read whole.  Other columns are ignored.
    """
    texts = documents.select(F.coalesce(lang, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    phrases = frequent_phrases(texts, least)
    totals = phrases.where("words = ''").select("lang", F.col("n").alias("total"))
    counts = phrases.where("words <> ''")
    split = counts.withColumn("w", F.split("words", " ")).withColumn("size", F.size("w")).where("size > 1")

    def part(start: int | Column, length: Column) -> Column:
        return F.array_join(F.slice("w", start, length), " ")

    # A phrase around another by several words holds one around it by a single word, which is as frequent or more.
    around = (split.where("size > 2")
              .select("lang", F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1))).alias("words"), "n")
              .groupBy("lang", "words").agg(F.max("n").alias("around")))
    alone = split.join(around, ["lang", "words"], "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("n") * longer_percent))

    cuts = alone.select("lang", "words", "n", "w", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "words", F.col("n").alias("a"), "cut", part(1, F.col("cut")).alias("first"),
        part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    cuts = (cuts.join(counts.select("lang", F.col("words").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("words").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(totals, "lang"))
    score = floor_div(_exact("a") * _exact("total") * 1000, _exact("l") * _exact("r")).cast("long")
    scored = cuts.groupBy("lang", "words", "a", "total").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))

    # The best of each of 16 parts of a language come first, so that no task ranks all its phrases.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("words")]
    salt = F.pmod(F.xxhash64("words"), F.lit(16))
    for keys in (["lang", salt], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return scored.select("lang", "rank", F.col("words").alias("phrase"), "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def _exact(name: str) -> Column:
    return F.col(name).cast("decimal(19,0)")


def document_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return find_collocations(read_table(spark, location, "documents"))
