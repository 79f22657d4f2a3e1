"""Exact copies of texts, found by exchanging compressed fingerprints instead of texts.

Every task hashes its texts to short fingerprints and sends them, sorted and Golomb-coded, to the owner
of their range: about two bytes a document.  An owner answers each message with a bitmap of the
fingerprints that others hold too.  Only texts whose fingerprint is held twice are then shuffled and
compared byte by byte, so a text that occurs once never leaves its task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.tables import new_folder, read_table, stored

# Fingerprints that one owner receives, on average.
OWNER_SIZE = 1 << 18
# Rows whose fingerprints a task sends at once.
CHUNK_ROWS = 1 << 20
# Rows whose suspect bits are broadcast at once: at most 48 MB.
BROADCAST_ROWS = 1 << 27
# Bits of a fingerprint beyond those that number the rows: one text in 1,024 is a suspect by chance.
SPARE_BITS = 10

SENT_SCHEMA = "owner int, sender long, n int, shift int, codes binary, places binary, firsts binary"
REPLY_SCHEMA = "owner int, sender long, repeated binary"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Sorted, distinct, non-negative integers as the size of the low parts and their coded gaps.

    A gap's high part is written in unary and its low part in so many bits as suit the mean gap.
    """
    gaps = np.diff(values, prepend=0)
    shift = max(0, int(values[-1] // len(values)).bit_length() - 1) if len(values) else 0
    ends = np.cumsum((gaps >> shift) + 1)
    unary = np.zeros(int(ends[-1]) if len(values) else 0, dtype=np.uint8)
    unary[ends - 1] = 1
    low = ((gaps[:, None] >> np.arange(shift)) & 1).astype(np.uint8)
    return shift, np.packbits(np.concatenate([low.ravel(), unary])).tobytes()


def golomb_decode(n: int, shift: int, codes: bytes) -> np.ndarray:
    """The n integers that golomb_encode wrote."""
    bits = np.unpackbits(np.frombuffer(codes, dtype=np.uint8))
    low = bits[: n * shift].reshape(n, shift).astype(np.int64) @ (np.int64(1) << np.arange(shift, dtype=np.int64))
    high = np.diff(np.flatnonzero(bits[n * shift :]), prepend=-1) - 1
    return np.cumsum((high.astype(np.int64) << shift) + low)


def _sender(owner_shift: int):
    def send(fingerprints: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(fingerprints, kind="stable")
        fingerprints, places = fingerprints[order], places[order]
        firsts = np.diff(fingerprints, prepend=-1) != 0
        owners, starts = np.unique(fingerprints >> owner_shift, return_index=True)
        sender, rows = int.from_bytes(os.urandom(8), "big") >> 1, []
        for owner, a, b in zip(owners.tolist(), starts.tolist(), [*starts[1:].tolist(), len(places)], strict=True):
            distinct = fingerprints[a:b][firsts[a:b]] - (owner << owner_shift)
            shift, codes = golomb_encode(distinct)
            rows.append((owner, sender, len(distinct), shift, codes, places[a:b].tobytes(), np.packbits(firsts[a:b]).tobytes()))
        types = (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                          names=["owner", "sender", "n", "shift", "codes", "places", "firsts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) >= CHUNK_ROWS:
                yield send(*(np.concatenate([x.column(i).to_numpy() for x in held]) for i in (0, 1)))
                held = []
        if sum(x.num_rows for x in held):
            yield send(*(np.concatenate([x.column(i).to_numpy() for x in held]) for i in (0, 1)))

    return run


def _answer(messages: pa.Table) -> pa.Table:
    """For each message to one owner, a bit per fingerprint: set if another message holds it too."""
    sizes = messages.column("n").to_numpy()
    held = np.concatenate([golomb_decode(n, shift, codes) for n, shift, codes in zip(
        *(messages.column(c).to_pylist() for c in ("n", "shift", "codes")), strict=True)])
    order = np.argsort(held, kind="stable")
    same = np.diff(held[order]) == 0
    repeated = np.zeros(len(held), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    bits = [np.packbits(x).tobytes() for x in np.split(repeated, np.cumsum(sizes)[:-1])]
    return pa.table({"owner": messages.column("owner"), "sender": messages.column("sender"), "repeated": pa.array(bits, pa.binary())})


def _suspect_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of suspects as bits: 64 places a word, 16 words a block."""
    for batch in batches:
        for places, firsts, n, repeated in zip(*(batch.column(c).to_pylist() for c in ("places", "firsts", "n", "repeated")), strict=True):
            places = np.frombuffer(places, dtype=np.int64)
            held = np.cumsum(np.unpackbits(np.frombuffer(firsts, np.uint8), count=len(places)), dtype=np.int64) - 1
            suspect = np.unpackbits(np.frombuffer(repeated, np.uint8), count=n).astype(bool) | (np.bincount(held, minlength=n) > 1)
            chosen = np.sort(places[suspect[held]])
            words, starts = np.unique(chosen >> 6, return_index=True)
            bits = np.left_shift(np.uint64(1), (chosen & 63).astype(np.uint64))
            masks = np.bitwise_or.reduceat(bits, starts).view(np.int64) if len(chosen) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words >> 4), pa.array((words & 15).astype(np.int32)), pa.array(masks)],
                                             names=["block", "word", "mask"])


def _with_places(documents: DataFrame, key: str, text: str) -> tuple[DataFrame, Column]:
    """Key, text and place (file and row number) of every row, and the number of its file."""
    meta = documents.metadataColumn("_metadata")
    file = F.pmod(F.xxhash64(meta["file_path"]), F.lit(1 << 33))
    place = file * (1 << 30) + F.pmod(meta["row_index"], F.lit(1 << 30))
    return documents.select(documents[key].alias("key"), F.coalesce(documents[text], F.lit("")).alias("text"),
                            place.alias("place"), file.alias("file")), F.col("file")


def _suspects(rows: DataFrame, count: int) -> DataFrame:
    """Per block of 1,024 places that holds suspects, their bits by word."""
    bits = min(62, max(1, count).bit_length() + SPARE_BITS)
    owner_bits = max(0, (count // OWNER_SIZE).bit_length())
    fingerprint = F.shiftrightunsigned(F.xxhash64("text"), 64 - bits).alias("fingerprint")
    sent = stored(rows.select(fingerprint, "place").mapInArrow(_sender(bits - owner_bits), SENT_SCHEMA), "fingerprints")
    replies = (sent.select("owner", "sender", "n", "shift", "codes").groupBy("owner")
               .applyInArrow(_answer, REPLY_SCHEMA))
    words = (sent.select("owner", "sender", "n", "places", "firsts").join(replies, ["owner", "sender"])
             .mapInArrow(_suspect_places, "block long, word int, mask long")
             .groupBy("block", "word").agg(F.bit_or("mask").alias("mask")))
    return stored(words.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("word", "mask"))).alias("words")), "suspects")


def find_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Per row of ``documents``: key, keep_id, group_size, kept and text_sha256.

    Rows with the same text, byte for byte, form a group, and the one with the largest key stays; of
    rows that share that key too, exactly one does.  Null texts count as empty, null keys as smaller
    than all others, and a text of any length is compared whole.  Other columns are ignored.  An empty
    table gives an empty result.  Tables that are not read straight from Parquet files are stored first,
    because a row is known by its file and row number.
    """
    try:
        rows, file = _with_places(documents, key, text)
    except AnalysisException:
        documents = stored(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), "texts")
        rows, file = _with_places(documents, "key", "text")
    count = rows.count()
    suspects = _suspects(rows, count)

    # The bits of a limited number of rows are broadcast at a time, to the tasks that read their files.
    parts = -(-max(1, count) // broadcast_rows)
    path = new_folder(documents.sparkSession, "flagged")
    bit = F.getbit(F.element_at("words", F.shiftright("place", 6).bitwiseAND(15).cast("int")), F.col("place").bitwiseAND(63).cast("int"))
    for part in range(parts):
        here = suspects.where(F.pmod(F.shiftright("block", 20), F.lit(parts)) == part)
        flagged = rows.where(F.pmod(file, F.lit(parts)) == part).join(
            F.broadcast(here), F.shiftright("place", 10) == F.col("block"), "left")
        flagged.select("key", "place", F.sha2("text", 256).alias("digest"), F.when(bit == 1, F.col("text")).alias("text")) \
            .write.mode("append").parquet(path)
    flagged = documents.sparkSession.read.parquet(path)

    held = flagged.where("text is not null")
    sizes = held.groupBy("text").count().where("count > 1").select(F.sha2("text", 256).alias("digest"), "count")
    keepers = held.groupBy("digest").agg(F.max(F.struct("key", "place")).alias("keep"))
    # Stored, so that the join below can split the rows of a very large group over several tasks.
    groups = stored(sizes.join(keepers, "digest"), "groups-of-copies")
    return flagged.drop("text").join(groups, "digest", "left").select(
        F.col("key").alias(key),
        F.when(F.col("count").isNull(), F.col("key")).otherwise(F.col("keep.key")).alias("keep_id"),
        F.coalesce("count", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.place") == F.col("place"), F.lit(True)).alias("kept"),
        F.col("digest").alias("text_sha256"))


def document_copies(spark: SparkSession, location: str) -> DataFrame:
    """The group of identical texts that every document belongs to, and which of them stays."""
    return find_copies(read_table(spark, location, "documents"))
