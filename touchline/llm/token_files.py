"""Token files for training: flat unsigned integers with 64-bit document offsets.

A folder holds one file for each range of document ids. A file is laid out for
memory-mapping, all integers little-endian:

- the token ids of its documents in ascending order of document id, each
  document closed by the end id; 2 bytes an id where the vocabulary and the end
  id allow, else 4;
- the document ids, 8 bytes each (the least 64-bit integer stands for null);
- the documents' ends, counted in tokens from the start of the file, 8 bytes each;
- the width of a token id, the number of documents and of tokens, 8 bytes each.

The files in order of their first document id make up the corpus; the base of
each comes from a prefix sum over the files' token counts. Files are written
and read by Spark's own file sources, so they can lie in any store.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.storage import stored

FILE_TEXT_BYTES = 24 << 20
WORDS_CACHED = 500_000
WORDS_A_CALL = 10_000
RUN_CHARACTERS = 2 << 20
NULL_ID = -(1 << 63)
FOOTER = 24

# Letters that stay single letters in lower case, and all ASCII signs.
LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "ªµº")
SIGNS = string.punctuation

_ENCODERS: dict[tuple, "TextEncoder"] = {}


class TextEncoder:
    """Encodes texts to the bytes of their token ids.

    With ``words_apart``, for tokenizers that drop white space and part letters from
    signs, each word between spaces and line ends is encoded once and then taken
    from a cache; other white space stays inside the words and is left to the
    tokenizer. The cache has two halves: when ``words`` is full it becomes
    ``older``, and words that come again move back, so rare words alone are lost.
    """

    def __init__(self, tokenizer_file: str, width: int, words_apart: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.type = np.dtype(f"<u{width}")
        self.words_apart = words_apart
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str(LETTERS) == normalizer.normalize_str(LETTERS.lower())
        # Whether a token ends a word, where the vocabulary tells.
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if words_apart and suffix:
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _alone(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(e.ids, self.type).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _together(self, words: list[str]) -> list[bytes]:
        """Encode words of letters in one call, cut where a token ends a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.type)
        cuts = ((np.flatnonzero(self.ends_word[ids]) + 1) * self.type.itemsize).tolist()
        if len(cuts) != len(words):
            return self._alone(words)
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *cuts], cuts)]

    def _learn(self, words: list[str]) -> None:
        """Encode those words that neither half of the cache has; those of the older half move back."""
        new = [w for w in words if w not in self.words]
        known = [w for w in new if w in self.older]
        self.words.update(zip(known, map(self.older.__getitem__, known)))
        new = [w for w in new if w not in self.older]
        letters = [w for w in new if w and not w.strip(LETTERS)]
        others = [w for w in new if not w or w.strip(LETTERS)]
        for wanted, encode in ((letters, self._together), (others, self._alone)):
            for at in range(0, len(wanted), WORDS_A_CALL):
                call = wanted[at : at + WORDS_A_CALL]
                self.words.update(zip(call, encode(call)))

    def _parts(self, words: pa.Array) -> pa.Array:
        """The letters of each word, then the signs after them for each: both come again in other words.

        A word of another form is left whole and has no signs.
        """
        letters = pc.utf8_rtrim(words, SIGNS)
        plain = pc.and_(pc.not_equal(letters, ""), pc.equal(pc.utf8_trim(letters, LETTERS), ""))
        letters = pc.utf8_lower(letters) if self.folds_case else letters
        signs = pc.if_else(plain, pc.utf8_ltrim(words, LETTERS), "")
        return pa.concat_arrays([pc.if_else(plain, letters, words), signs.cast(words.type)])

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.words_apart:
            return self._alone(texts)
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        parts = self._parts(words.dictionary).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.words) > WORDS_CACHED // 2:
            self.older, self.words = self.words, {}
        self._learn(distinct)
        encoded = list(map(self.words.__getitem__, distinct))
        # Lay the parts' ids end to end in the order of the texts.
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // self.type.itemsize
        starts = np.cumsum(lengths) - lengths
        order = parts.indices.to_numpy().reshape(2, -1).T[words.indices.to_numpy()].ravel()
        bounds = np.concatenate(([0], np.cumsum(lengths[order])))
        taken = np.repeat(starts[order] - bounds[:-1], lengths[order])
        taken += np.arange(bounds[-1])
        ids = np.frombuffer(b"".join(encoded), self.type)[taken].tobytes()
        cuts = (bounds[2 * split.offsets.to_numpy()] * self.type.itemsize).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


def _encoder(*options) -> TextEncoder:
    if options not in _ENCODERS:
        _ENCODERS[options] = TextEncoder(*options)
    return _ENCODERS[options]


def _text_runs(batches: Iterator[pa.RecordBatch], limit: int = RUN_CHARACTERS) -> Iterator[tuple[list, list]]:
    """Document ids and texts in runs of about ``limit`` characters."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(NULL_ID if doc_id is None else doc_id)
            texts.append(text.as_py() or "")
            held += len(texts[-1]) + 8
            if held > limit:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, vocabulary: int, end_id: int, words_apart: bool = False) -> None:
    """Encode every whole text of ``docs`` and write token files to a new folder.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is only its end id. Repeated rows are written as often as they
    occur. ``tokenizer_file`` must be readable on every executor.
    """
    width = 2 if vocabulary <= 1 << 16 and end_id < 1 << 8 else 4
    end = np.array([end_id], f"<u{width}").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, width, words_apart)
        ids, ends, total = [], [], 0
        for doc_ids, texts in _text_runs(batches):
            tokens = [t + end for t in encoder.encode(texts)]
            sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // width
            ids.append(np.array(doc_ids, np.int64))
            ends.append(total + np.cumsum(sizes))
            total = int(ends[-1][-1])
            yield _row(b"".join(tokens))
        if ids:
            footer = np.array([width, sum(map(len, ids)), total], np.int64)
            yield _row(np.concatenate([*ids, *ends, footer]).astype("<i8").tobytes())

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.select("doc_id", "text").repartitionByRange(-(-size // FILE_TEXT_BYTES) or 1, "doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
    rows.write.option("lineSep", "\0").text(path)


def _row(content: bytes) -> pa.RecordBatch:
    # The writer's separator restores the last byte, which is zero in every row:
    # it is the high byte of the end id or of a count.
    return pa.RecordBatch.from_arrays([pa.array([content[:-1]], pa.binary())], ["value"])


def parse_file(content) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids, document ids and documents' ends of one file's bytes or memory map."""
    width, documents, tokens = np.frombuffer(content, "<i8", 3, len(content) - FOOTER).tolist()
    ids = np.frombuffer(content, f"<u{width}", tokens)
    index = np.frombuffer(content, "<i8", 2 * documents, tokens * width)
    return ids, index[:documents], index[documents:]


_DOCUMENTS = "file string, doc_id bigint, file_start bigint, n_tokens bigint, ids_crc32 bigint"


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files at ``path``.

    ``start`` is the number of tokens before the document in the whole corpus,
    ``n_tokens`` its length with the end id, and ``ids_crc32`` the checksum of its
    ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, doc_ids, ends = parse_file(memoryview(content.as_buffer()))
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [
                    pa.array([name] * len(doc_ids)),
                    pa.array(doc_ids, mask=doc_ids == NULL_ID),
                    pa.array(starts),
                    pa.array(ends - starts),
                    pa.array(sums, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["file", "doc_id", "file_start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    found = stored(files.mapInArrow(documents, _DOCUMENTS), "token-index")
    totals = found.groupBy(F.col("file").alias("_file")).agg(F.sum("n_tokens").alias("tokens"), F.min("doc_id").alias("first_id"))
    # Prefix sum over one row per file.
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("_file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    return found.join(bases, F.col("file") == F.col("_file")).select(
        "doc_id", (F.col("base") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32"
    )
