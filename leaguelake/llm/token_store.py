"""Token ids in directly addressable files.

An id is split into chunks of eight bits, lowest first. All lowest chunks form level 0;
the second chunks of those ids that have one form level 1; and so on. A bitmap beside
each level says which of its ids continue, and a rank directory holds the number of set
bits before every block of 512. The place of an id's next chunk is the rank of its bit,
so any token is read with one chunk and one rank a level, whatever lies before it.

A corpus is a folder of such files with a manifest. Each file holds the tokens of a run
of documents in ascending order of their keys.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from leaguelake.llm.common import table
from leaguelake.session import fresh_dir

MAGIC = b"DACTOK01"
BLOCK_BITS = 512
#: Distinct words after which a worker forgets their ids; they take about 200 bytes each.
REMEMBERED = 1_000_000
#: Characters tokenised at once, and tokens in a file at which the next one begins.
BATCH_CHARS = 8_000_000
FILE_TOKENS = 16_000_000


def encode_levels(ids: np.ndarray) -> bytes:
    """The levels of an array of unsigned 32-bit ids, one after another."""
    out, rest = [], ids.astype(np.uint32)
    while True:
        more = rest >= 256
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (BLOCK_BITS // 8)))
        ones = np.unpackbits(bits).reshape(-1, BLOCK_BITS).sum(axis=1, dtype=np.uint64)
        ranks = np.cumsum(ones, dtype=np.uint64) - ones
        out.append(np.array([len(rest), len(bits)], np.uint64).tobytes() + ranks.tobytes() + bits.tobytes() + (rest & 255).astype(np.uint8).tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            return MAGIC + np.uint64(len(out)).tobytes() + b"".join(out)


class TokenFile:
    """Random access to the tokens of one file's bytes, or of a memory map of them."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        self.levels, at = [], 16
        for _ in range(int(np.frombuffer(data, np.uint64, 1, 8)[0])):
            n, n_bits = (int(x) for x in np.frombuffer(data, np.uint64, 2, at))
            blocks = n_bits * 8 // BLOCK_BITS
            ranks = np.frombuffer(data, np.uint64, blocks, at + 16)
            bits = np.frombuffer(data, np.uint8, n_bits, at + 16 + 8 * blocks)
            chunks = np.frombuffer(data, np.uint8, n, at + 16 + 8 * blocks + n_bits)
            self.levels.append((chunks, bits, ranks))
            at += 16 + 8 * blocks + n_bits + n

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, at: int) -> int:
        """The token at a place, without decoding any other."""
        return int(self.slice(at, at + 1)[0])

    def slice(self, start: int, stop: int) -> np.ndarray:
        """The tokens from ``start`` to before ``stop``."""
        value, owners, shift = np.zeros(stop - start, np.uint32), np.arange(stop - start), 0
        for chunks, bits, ranks in self.levels:
            if start == stop:
                break
            value[owners] |= chunks[start:stop].astype(np.uint32) << np.uint32(shift)
            # Ids that continue are neighbours on the next level too.
            first = start // 8 * 8
            more = np.unpackbits(bits[first // 8:(stop + 7) // 8], bitorder="little")[start - first:stop - first].astype(bool)
            block = start // BLOCK_BITS
            before = int(ranks[block]) + int(np.unpackbits(bits[block * BLOCK_BITS // 8:first // 8]).sum()) + int(
                np.unpackbits(bits[first // 8:first // 8 + 1], bitorder="little")[:start - first].sum())
            start, stop = before, before + int(more.sum())
            owners, shift = owners[more], shift + 8
        return value


#: A word of letters with one lower-case form each, and the ASCII marks after it. Apostrophes
#: are no such marks: tokenizers split English endings there.
LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """The ids of single words, as little-endian bytes, each encoded once.

    Where the tokenizer lower-cases, splits letters from marks and marks the ends of
    words, ``House``, ``house`` and ``HOUSE!`` share the work for ``house``. Such stems need
    no normalising and are encoded many at a time.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.known: dict[str, bytes] = {}
        self.whole, self.bare = Tokenizer.from_file(path), Tokenizer.from_file(path)
        suffix = getattr(self.whole.model, "end_of_word_suffix", None)
        ids = [self.whole.encode(w, add_special_tokens=False).ids for w in ("ÉtÉ!,", "été", "!,")]
        self.shares_stems = bool(suffix) and ids[0] == ids[1] + ids[2]
        if self.shares_stems:
            self.bare.normalizer = normalizers.Sequence([])
            self.bare.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            vocabulary = self.whole.get_vocab()
            self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
            self.is_end[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Only its stem and the marks after it are remembered."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        matches = map(LETTERS_THEN_MARKS.fullmatch, words) if self.shares_stems else repeat(None)
        stems, others = [], []
        for word, match in zip(words, matches):
            stem, other = match.groups() if match else ("", word)
            stems.append(stem.lower())
            others.append(other)
        known = self.known
        self._learn([w for w in {"", *others} if w not in known])
        self._learn_stems([s for s in set(stems) if s not in known])
        return [known[s] + known[w] for s, w in zip(stems, others, strict=True)]

    def _learn(self, words: list[str]) -> None:
        for at in range(0, len(words), 20_000):
            part = words[at:at + 20_000]
            encoded = self.whole.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, (np.array(e.ids, "<u4").tobytes() for e in encoded), strict=True))

    def _learn_stems(self, stems: list[str]) -> None:
        for at in range(0, len(stems), 500):
            part = stems[at:at + 500]
            ids = np.array(self.bare.encode(" ".join(part), add_special_tokens=False).ids, "<u4")
            ends, data = (4 * (np.flatnonzero(self.is_end[ids]) + 1)).tolist(), ids.tobytes()
            self.known.update((s, data[a:b]) for s, a, b in zip(part, [0, *ends[:-1]], ends, strict=True))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_ids(texts: list[str | None], tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts, number of each text's ids).

    The tokenizer must treat words between ASCII white space independently, as word-level
    BPE does. Each distinct word is then encoded once.
    """
    split = pc.ascii_split_whitespace(pa.array([t or "" for t in texts], pa.large_string()))
    coded = pc.dictionary_encode(split.flatten())
    pieces = _encoder(tokenizer_path).encode(coded.dictionary.to_pylist())
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
    flat, begins = np.frombuffer(b"".join(pieces), np.uint32), np.cumsum(sizes) - sizes
    order = coded.indices.to_numpy(zero_copy_only=False)
    counts = sizes[order]
    ends = np.concatenate([[0], np.cumsum(counts)])
    source = np.repeat(begins[order] - ends[:-1], counts) + np.arange(ends[-1])
    return flat[source], np.diff(ends[split.offsets.to_numpy()])


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    return np.insert(ids, np.cumsum(counts), end_id)


def _writer(folder: str, tokenizer_path: str, end_id: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        docs, sizes, parts, number = [], [], [], 0

        def close() -> pd.DataFrame:
            # A retried task writes the same name anew, under a name of its own first.
            name = f"tokens-{part:06d}-{number:04d}.dac"
            own = f"{root}/.{name}.{os.getpid()}"
            with store.open_output_stream(own) as out:
                out.write(encode_levels(np.concatenate(parts)))
            store.move(own, f"{root}/{name}")
            n = np.array(sizes, np.int64)
            return pd.DataFrame({"file": name, "part": part, "number": number, "doc": [docs], "at": [np.cumsum(n) - n], "n": [n]})

        part = 0
        for batch in batches:
            part, texts = int(batch["part"].iloc[0]), batch["text"].tolist()
            lengths = np.cumsum([len(t or "") for t in texts])
            for low, high in _spans(lengths, BATCH_CHARS):
                ids, counts = token_ids(texts[low:high], tokenizer_path)
                parts.append(_with_end(ids, counts, end_id))
                docs += [None if pd.isna(d) else int(d) for d in batch["doc"].iloc[low:high]]
                sizes += (counts + 1).tolist()
                if sum(map(len, parts)) >= FILE_TOKENS:
                    yield close()
                    docs, sizes, parts, number = [], [], [], number + 1
        if docs:
            yield close()

    return write


def _spans(ends: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``most`` characters, given where each text ends."""
    low = 0
    while low < len(ends):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + most, "right")))
        yield low, high
        low = high


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Write the token ids of all documents to ``folder`` and return the manifest:
    (file, part, number, doc, at, n), the last three being arrays with each document's
    key, first token and number of tokens in the file.

    NULL texts are empty. Every document ends with ``end_id``. Documents are in
    ascending order of their keys, those without one first; rows with equal keys follow
    each other. The manifest, stored as ``manifest`` beside the files, is written last:
    files it doesn't name don't count.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = source.repartitionByRange(tasks, "doc").sortWithinPartitions("doc", "text").select("doc", "text", F.spark_partition_id().alias("part"))
    ordered.mapInPandas(_writer(folder, tokenizer_path, end_id), "file string, part int, number int, doc array<long>, at array<long>, n array<long>").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc, start, n_tokens, ids_crc32) of each document, from the files.

    ``start`` is the number of tokens of all documents before it; the checksum is that
    of the ids as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    # One row a file: FILE_TOKENS bounds how many there are.
    sizes = manifest.select("file", "part", "number", F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b).alias("tokens"))
    based = sizes.select("file", (F.sum("tokens").over(Window.orderBy("part", "number")) - F.col("tokens")).alias("base"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        for batch in batches:
            for row in batch.itertuples():
                with store.open_input_file(f"{root}/{row.file}") as data:
                    tokens = TokenFile(data.read())
                crc = [zlib.crc32(tokens.slice(a, a + n).astype("<u4").tobytes()) for a, n in zip(row.at, row.n, strict=True)]
                yield pd.DataFrame({"doc": pd.array(row.doc, "Int64"), "start": np.asarray(row.at) + row.base, "n_tokens": row.n, "ids_crc32": crc})

    # The rows are small but the files are not, so the number of tasks is stated.
    files = manifest.join(based, "file").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file")
    return files.select("file", "base", "doc", "at", "n").mapInPandas(read, "doc long, start long, n_tokens long, ids_crc32 long")


def token_archive(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Store the tokens of all of ``documents`` and describe each document as read back.
    The default tokenizer is ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR."""
    folder = fresh_dir(spark, "tokens")
    write_tokens(table(spark, data_dir, "documents"), folder, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_documents(spark, folder).withColumnRenamed("doc", "doc_id")
