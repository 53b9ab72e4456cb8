"""Token files: texts as token ids in Arrow files of equal-length sequences.

Documents are sorted by id over all partitions; each task encodes its documents, ends each
with ``end_id`` and writes one Arrow file.  A file holds record batches of ``BATCH_SEQUENCES``
fixed-size lists: ``ids`` (16 or 32 bits, by vocabulary) and ``mask``, false only for the
padding that fills a file's last sequence.  As every sequence has the same length, sequence k
is a slice of a memory-mapped file and is read without copying: see ``read_sequence``.

Files get a new name in every attempt of a task, and only files named in the returned manifest
count, so a lost executor or a repeated task leaves at most an unused file behind.

Defined results for odd rows: a null or empty text is its end id alone; null ids come first;
rows that share an id follow each other in the order of their texts' hashes; an empty table
gives an empty manifest.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from attendlens.llm.frames import saved
from attendlens.llm.wordarrays import Texts, text_slices, texts_of, words_of
from attendlens.sources.outputs import new_run_root

BATCH_SEQUENCES = 256
#: Words whose ids a task remembers; beyond it, it forgets those that it has not met lately.
REMEMBERED_WORDS = 400_000
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[list(range(ord("A"), ord("Z") + 1))] += 32
#: Texts that show whether a tokenizer works word by word.
_PROBES = ("It's 12 o'clock,  said\tAnna\nto <b>Zoë</b>.", "WE'LL see... (Really?!) 3.5%, don't'", "a, B; c' 'Tis ***", "“So”, 5 €. 😀! नमस्ते, हिन्दी. МИР, J\u030c.")
_MANIFEST = "part int, file string, doc_ids array<long>, lengths array<long>"


class Encoder:
    """Ids of whole texts, without special tokens around them.

    If the tokenizer drops white space and ignores case, the ids of a text are those of its
    words one after another, without regard to case.  Where it also cuts a word before its
    closing marks, as it does after a letter but not after another mark, the ids of the word are
    those of its stem and of these marks.  Then each different stem is encoded once, and words
    are looked up by their 64-bit hashes for many texts at a time.  Texts that hold an added
    token, such as ``<|endoftext|>``, are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.stems: dict[str, bytes] = {}
        self._forget()
        self.cuts: dict[str, bool] = {}
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [x.content.encode().lower() for x in added]
        self.by_word = self.tokenizer.pre_tokenizer is not None and not any(x.normalized for x in added)
        if self.by_word:
            whole = [self._whole(x).tolist() for x in _PROBES]
            self.by_word = whole == [x.tolist() for x in self._by_word(pa.array(_PROBES))]

    def _forget(self) -> None:
        """Start with no known words: ``hashes`` is sorted, ``places`` tells where the ids of
        each are in ``ids``, from ``starts`` on.  Stems, which cost most to encode, are kept for one
        more turn, and longer if they are met again."""
        self.older, self.stems = self.stems, {}
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(0, self.dtype), np.zeros(1, np.int64)

    def _whole(self, text: str | None) -> np.ndarray:
        return np.array(self.tokenizer.encode(text or "", add_special_tokens=False).ids, self.dtype)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self.by_word:
            return [self._whole(x) for x in texts.to_pylist()]
        found = self._by_word(texts)
        for row in self._with_added(texts_of(texts)):
            found[row] = self._whole(texts[row].as_py())
        return found

    def _with_added(self, texts: Texts) -> list[int]:
        """Rows that hold an added token in any case."""
        data, rows = texts.data.tobytes().lower(), set()
        for token in self.added:
            at = data.find(token)
            while at >= 0:
                row = int(np.searchsorted(texts.offsets, at, side="right")) - 1
                rows.add(row)
                at = data.find(token, int(texts.offsets[row + 1]))
        return sorted(rows)

    def _by_word(self, column: pa.Array) -> list[np.ndarray]:
        texts = texts_of(column)
        data = _SMALL[texts.data]
        # With a combining mark, a capital and its small letter may compose differently.
        marked = np.flatnonzero(texts.data[1:] > 127)
        data[marked] = texts.data[marked]
        words = words_of(Texts(data, texts.offsets))
        different, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(different) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, different)
        new = np.ones(len(different), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != different[inside]
        if new.any():
            raw = data.tobytes()
            found = self._encode_words([raw[a:b].decode() for a, b in zip(words.starts[first[new]], words.ends[first[new]])])
            self.hashes = np.insert(self.hashes, at[new], different[new])
            self.places = np.insert(self.places, at[new], len(self.starts) - 1 + np.arange(len(found)))
            ends = np.cumsum([len(x) // self.ids.itemsize for x in found]) + self.starts[-1]
            self.starts = np.concatenate([self.starts, ends])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), self.dtype)])
        place = self.places[np.searchsorted(self.hashes, different)][which]
        begin, length = self.starts[place], self.starts[place + 1] - self.starts[place]
        reached = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(begin - reached[:-1], length) + np.arange(reached[-1])]
        edges = reached[words.rows]
        return [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]

    def _cut(self, word: str) -> tuple[str, str]:
        """Stem and closing marks of a word, if the tokenizer cuts it between them."""
        stem = word.rstrip(_MARKS)
        if not stem or len(stem) == len(word):
            return word, ""
        border = word[len(stem) - 1 : len(stem) + 1]
        if border not in self.cuts:
            normalizer = self.tokenizer.normalizer
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(border) if normalizer else border)
            self.cuts[border] = pieces[-1][0] == border[1]
        return (stem, word[len(stem) :]) if self.cuts[border] else (word, "")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        cut = [self._cut(word) for word in words]
        missing = {part for parts in cut for part in parts}.difference(self.stems)
        self.stems.update((part, self.older[part]) for part in missing & self.older.keys())
        new = list(missing.difference(self.stems))
        for start in range(0, len(new), 1000):
            some = new[start : start + 1000]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.stems.update((stem, np.array(x.ids, self.dtype).tobytes()) for stem, x in zip(some, found))
        return [self.stems[stem] + self.stems[marks] for stem, marks in cut]


_ENCODERS: dict[int, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs with a tokenizer."""
    key = zlib.crc32(definition.encode())
    if key not in _ENCODERS:
        # Spark runs one task a core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


class _SequenceWriter:
    """Writes a stream of ids as batches of full sequences and pads the last one."""

    def __init__(self, sink, length: int, dtype: type):
        self.length, self.waiting, self.size = length, [], 0
        fields = [("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))]
        self.schema = pa.schema(fields)
        self.writer = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        full = self.length * BATCH_SEQUENCES
        if self.size >= full:
            ids = np.concatenate(self.waiting)
            for start in range(0, len(ids) - full + 1, full):
                self._write(ids[start : start + full], full)
            self.waiting = [ids[len(ids) - len(ids) % full :]]
            self.size = len(self.waiting[0])

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = np.arange(len(ids)) < used
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.size:
            ids = np.concatenate(self.waiting)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.writer.close()


def write_token_files(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", folder: str | None = None, sequence_length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Write ``docs`` (text, ``id_column``: integer) and return the manifest: one row a file
    with ``part`` (its place in the order), ``file``, and its documents' ids and lengths.

    ``folder`` defaults to a new one under the session's output folder.
    """
    spark = docs.sparkSession
    folder = folder or new_run_root(spark, "token_files")
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _file_system(folder)
        encoder, part = _encoder(definition.value), TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.arrow"
        ids, lengths, writer = [], [], None
        for some in text_slices(batches):
            if writer is None:
                store.create_dir(base, recursive=True)
                sink = store.open_output_stream(f"{base}/{name}")
                writer = _SequenceWriter(sink, sequence_length, encoder.dtype)
            for found in encoder.encode(some.column("text")):
                writer.add(np.append(found, encoder.dtype(end_id)))
                lengths.append(len(found) + 1)
            ids.extend(some.column("id").to_pylist())
        if writer is not None:
            writer.close()
            sink.close()
            row = {"part": part, "file": f"{folder}/{name}", "doc_ids": ids, "lengths": lengths}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("file", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]))

    rows = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    return saved(rows.orderBy("id", F.xxhash64("text")).mapInArrow(write, _MANIFEST))


def read_sequence(reader: pa.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of an open token file; ids are a view of the file's memory."""
    batch = reader.get_batch(number // BATCH_SEQUENCES)
    row = number % BATCH_SEQUENCES
    return batch.column("ids")[row].values.to_numpy(), batch.column("mask")[row].values.to_numpy(zero_copy_only=False)


def _documents(file: str, lengths: list[int]) -> Iterator[np.ndarray]:
    """The ids of each document of a token file, reading one batch at a time."""
    store, path = _file_system(file)
    with store.open_input_file(path) as source:
        reader = pa.ipc.open_file(source)
        held, batch = np.zeros(0, np.uint32), 0
        for length in lengths:
            parts, size = [held], len(held)
            while size < length:
                column = reader.get_batch(batch).column("ids")
                parts.append(column.flatten().to_numpy())
                size, batch = size + len(parts[-1]), batch + 1
            if len(parts) > 1:
                held = np.concatenate(parts)
            yield held[:length]
            held = held[length:]


def document_digests(manifest: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Read the files of a manifest back: for each document its id, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (CRC-32 of its ids as little-endian
    unsigned 32-bit integers)."""
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    # One row a file.
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.withColumn("size", size).select("file", "doc_ids", "lengths", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            starts = row["start"] + np.cumsum([0, *row["lengths"][:-1]])
            sums = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in _documents(row["file"], row["lengths"])]
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())], [id_column, "start", "n_tokens", "ids_crc32"])

    # Files are small rows here; deal them out so that reading them runs in parallel.
    parallel = files.repartition(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return parallel.mapInArrow(read, f"`{id_column}` long, start long, n_tokens long, ids_crc32 long")
