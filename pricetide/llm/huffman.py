"""Token archives: ids in canonical length-limited Huffman codes.

The code comes from the counts of all ids of all documents. A file holds the
documents in ascending order of id, each with its number of ids, then the
codes' lengths, the bit offset of every block of 256 ids, and the bits. Blocks
decode independently of each other, so a reader steps through all blocks of a
file at once with one table look-up per id.
"""

from __future__ import annotations

import functools
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.llm.columns import with_python_columns
from pricetide.llm.sharedfiles import read_file, write_file
from pricetide.llm.words import library_word_encoder, read_tokenizer, tokenizer_path
from pricetide.session import job_dir, staged

MAX_BITS = 18
BLOCK = 256
# Words whose ids a Python worker remembers, about 120 MB.
REMEMBERED_WORDS = 600_000
_MAGIC = b"HUFIDS01"


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Best code length per id under the limit; 0 for ids that do not occur.

    Package-merge: at every level the codes' counts and the pairs of the level
    below are taken in ascending order. How many of the lightest ids each level
    needs gives the lengths.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError("more ids than codes of that length")
    if len(used) == 1:
        lengths[used] = 1
    if len(used) < 2:
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.float64)
    pairs, levels = np.zeros(0), []
    for _ in range(max_bits):
        both = np.concatenate([single, pairs])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(single))
        both = both[order][: len(both) // 2 * 2]
        pairs = both[::2] + both[1::2]
    taken, depth = 2 * len(used) - 2, np.zeros(len(used), dtype=np.uint8)
    for is_single in reversed(levels):
        n = int(is_single[:taken].sum())
        depth[:n] += 1
        taken = 2 * (taken - n)
    lengths[used] = depth
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in ascending order of length, then of id."""
    codes = np.zeros(len(lengths), dtype=np.uint64)
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    if len(used):
        top = int(lengths[used].max())
        spans = np.left_shift(1, top - lengths[used].astype(np.int64))
        codes[used] = (np.cumsum(spans) - spans) >> (top - lengths[used].astype(np.int64))
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bit offset of every block, the bits as big-endian 32-bit words)."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    total = int(ends[-1]) if len(ids) else 0
    # Each code lies in one 64-bit window that starts at its first word; codes share no bits, so sums join them.
    window = codes[ids] << (64 - sizes - (starts & 31)).astype(np.uint64)
    word, n = starts >> 5, (total >> 5) + 3
    high = np.bincount(word, weights=(window >> np.uint64(32)).astype(np.float64), minlength=n)
    low = np.bincount(word + 1, weights=(window & np.uint64(0xFFFFFFFF)).astype(np.float64), minlength=n)
    return starts[::BLOCK], (high + low).astype(np.uint64).astype(">u4")


def unpack(n: int, offsets: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The `n` ids of a file; all blocks advance together."""
    if not n:
        return np.zeros(0, dtype="<u4")
    top = int(lengths.max())
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    spans = np.left_shift(1, top - lengths[used].astype(np.int64))
    symbol, size = np.zeros(1 << top, dtype=np.uint32), np.ones(1 << top, dtype=np.uint8)
    symbol[: spans.sum()] = np.repeat(used, spans)
    size[: spans.sum()] = np.repeat(lengths[used], spans)
    at = offsets.astype(np.int64).copy()
    words = np.concatenate([words.astype(np.uint64), np.zeros(2, dtype=np.uint64)])
    last = len(words) - 2
    out = np.empty((BLOCK, len(at)), dtype="<u4")
    for i in range(BLOCK):
        word = np.minimum(at >> 5, last)  # a short last block runs on past the end; its rest is cut off below
        window = (words[word] << np.uint64(32)) | words[word + 1]
        key = (window >> (64 - top - (at & 31)).astype(np.uint64)) & np.uint64((1 << top) - 1)
        out[i] = symbol[key]
        at += size[key]
    return out.T.reshape(-1)[:n]


def file_bytes(doc_ids: list, documents: list[np.ndarray], lengths: np.ndarray, codes: np.ndarray) -> bytes:
    ids = np.concatenate(documents) if documents else np.zeros(0, dtype=np.int64)
    offsets, words = pack(ids, lengths, codes)
    known = np.array([d is not None for d in doc_ids], dtype=np.uint8)
    parts = [known.tobytes(), np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes(),
             np.array([len(d) for d in documents], dtype="<u4").tobytes(),
             zlib.compress(lengths.tobytes()), offsets.astype("<u8").tobytes(), words.tobytes()]
    return _MAGIC + struct.pack("<6Q", *map(len, parts)) + b"".join(parts)


@functools.lru_cache(maxsize=4)
def _lengths_of(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype=np.uint8)


def file_documents(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """(document id, its token ids) of a file, in the order in which they stand there."""
    if data[:8] != _MAGIC:
        raise ValueError("not a token archive")
    at, parts = 56, []
    for size in struct.unpack("<6Q", data[8:56]):
        parts.append(data[at:at + size])
        at += size
    known, counts = np.frombuffer(parts[0], np.uint8), np.frombuffer(parts[2], "<u4")
    ends = np.cumsum(counts, dtype=np.int64)
    ids = unpack(int(ends[-1]) if len(ends) else 0, np.frombuffer(parts[4], "<u8"), np.frombuffer(parts[5], ">u4"),
                 _lengths_of(parts[3]))
    for is_known, doc, count, end in zip(known, np.frombuffer(parts[1], "<i8").tolist(), counts.tolist(), ends.tolist()):
        yield (doc if is_known else None), ids[end - count:end]


def tokenize(docs: DataFrame, path: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and `ids` (little-endian 16-bit numbers) of every whole text, with `end_id` appended.

    Ids are counted as they are made: some rows hold what many texts have in
    common, the ids that they use (`used`) and how often (`times`). A vocabulary
    whose ids do not fit 16 bits is refused.
    """
    def start():
        if max(read_tokenizer(path)[0]["vocab"].values()) >= 1 << 16:
            raise ValueError("the ids of this vocabulary do not fit 16 bits")
        encoder, end = library_word_encoder(path, REMEMBERED_WORDS), np.uint16(end_id).tobytes()

        def encode(texts):
            ids = [np.frombuffer(b, "<u4").astype("<u2").tobytes() + end for b in encoder.encode([t or "" for t in texts])]
            counts = np.bincount(np.frombuffer(b"".join(ids), "<u2"))
            used, rest = np.flatnonzero(counts), [None] * (len(ids) - 1)
            return [ids, [used.astype(np.int32), *rest], [counts[used], *rest]]
        return encode

    return with_python_columns(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), "text",
                               "ids binary, used array<int>, times array<long>", start).drop("text")


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; at most 65,536 sums reach the driver."""
    each = tokens.where("used IS NOT NULL").select(F.explode(F.arrays_zip("used", "times")).alias("c"))
    rows = each.groupBy("c.used").agg(F.sum("c.times").alias("n")).toPandas()
    counts = np.zeros(1 << 16, dtype=np.int64)
    counts[rows["used"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy()
    return counts


def write_archives(tokens: DataFrame, folder: str, file_tokens: int = 4_000_000) -> DataFrame:
    """Write documents as token archives in ascending doc_id order; returns the list of files.

    `tokens` comes from `tokenize` and should be a written table, as it is read
    three times. Repeated documents stay, each as a row; a null doc_id comes
    first. The list has part, file (order within the part), path and n_tokens.
    """
    lengths = code_lengths(id_counts(tokens))
    codes = canonical_codes(lengths)

    def write(batches):
        part, files, docs, held, size = TaskContext.get().partitionId(), [], [], [], 0

        def close():
            path = write_file(folder, f"tokens-{part:06d}-{len(files):04d}", file_bytes(docs, held, lengths, codes))
            files.append((part, len(files), path, size))

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                held.append(np.frombuffer(ids.as_py(), "<u2"))
                size += len(held[-1])
                if size >= file_tokens:
                    close()
                    docs, held, size = [], [], 0
        if docs:
            close()
        if files:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*files), (pa.int32(), pa.int32(), pa.string(), pa.int64()))], ["part", "file", "path", "n_tokens"])

    ordered = tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return staged(ordered.mapInArrow(write, "part int, file int, path string, n_tokens long"), "token-archive-list")


def read_archives(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (unsigned 32-bit bytes), from the files."""
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("path", "start")

    def read(batches):
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows, size = [], 0
                for doc, ids in file_documents(read_file(path)):
                    rows.append((doc, start, len(ids), ids.tobytes()))
                    start, size = start + len(ids), size + len(ids)
                    if size > 1_000_000:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "n_tokens", "ids"])

    return placed.repartition(placed.sparkSession.sparkContext.defaultParallelism * 4, "path") \
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_archive(spark: SparkSession, base_dir: str, tokenizer: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Write all documents' ids as token archives and read back each document's place, size and checksum."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    tokens = staged(tokenize(docs, tokenizer or tokenizer_path("word_bpe_49k.json"), end_id=1), "token-ids")
    files = write_archives(tokens, job_dir(spark, "token-archive", out_dir))
    return read_archives(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
