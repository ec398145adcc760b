"""Repeated byte strings by prefix-free parsing.

A rolling hash over the text triggers at the smallest k-gram of every window, and
windows with the same trigger make up a phrase. Equal phrases of a block of
documents enter its dictionary once, and only phrases whose trigger other
documents share are looked at at all. Sorted hashes of the dictionaries' windows
show for every window the smallest document that has it; the parse carries that
back to all of its places.

Documents are dealt to blocks of a bounded size, and triggers to buckets; what
blocks and buckets tell each other is packed into one row for each pair. Where a
common string meets differing texts, its trigger has a phrase for nearly every
document. Windows of such large triggers are dealt by their own hash instead, each
once for a block, so that no task has to hold all phrases of a trigger.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import textarrays as ta

WINDOW_BYTES = 50
GRAM_BYTES = 24
BLOCK_BYTES = 6 << 20
# Bits of a trigger that are compared before the texts are; the bucket's come on top.
TRIGGER_BITS = 40
# A trigger is large if it has more windows than this part of a block's bytes.
LARGE_SHARE = 32

# What a block is told: triggers that documents share, the large ones of them, and
# which windows an earlier document has.
SHARED, LARGE, ANSWER = range(3)
TOLD = "block bigint, bucket bigint, kind int, content binary"


def _packed(triggers: np.ndarray) -> bytes:
    return np.ascontiguousarray(triggers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : TRIGGER_BITS // 8]).tobytes()


def _unpacked(content: bytes) -> np.ndarray:
    wide = np.zeros((len(content) // (TRIGGER_BITS // 8), 8), np.uint8)
    wide[:, : TRIGGER_BITS // 8] = np.frombuffer(content, np.uint8).reshape(-1, TRIGGER_BITS // 8)
    return wide.view("<u8").ravel().astype(np.uint64)


def _runs(keys: np.ndarray) -> list[tuple[int, int, int]]:
    """Each run of equal keys: the key, its first place and the place after its last."""
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return list(zip(keys[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(keys)]))


def _told(bucket: int, kind: int, blocks: list[int], contents: list[bytes]) -> pa.Table:
    n = len(blocks)
    columns = [pa.array(blocks, pa.int64()), pa.array([bucket] * n, pa.int64()), pa.array([kind] * n, pa.int32()), pa.array(contents, pa.binary())]
    return pa.table(columns, ["block", "bucket", "kind", "content"])


class _Block:
    """The phrases of one block's documents, in order of document id."""

    def __init__(self, texts: pa.Table, window: int, bits: int, shared: np.ndarray | None = None) -> None:
        self.rows = texts.select(["doc_id", "text"]).sort_by("doc_id").combine_chunks()
        self.ids = self.rows.column("doc_id").fill_null(0).to_numpy()
        self.window, self.bits = window, bits
        k = min(GRAM_BYTES, window)
        found, documents = [], 0
        self.parts = []
        for batch in self.rows.to_batches():
            for rows, data, offsets in ta.slices(batch, "text"):
                self.parts.append((rows, data, offsets))
                values = ta.byte_values(data)
                at, of = ta.window_starts(offsets, window)
                if len(at):
                    least = ta.sliding(ta.rolling(values, k), window - k + 1)[at] >> np.uint64(64 - TRIGGER_BITS - bits)
                    new = np.ones(len(at), bool)
                    new[1:] = (least[1:] != least[:-1]) | (of[1:] != of[:-1])
                    heads = np.flatnonzero(new)
                    begin, of, count = at[heads], of[heads], np.diff(np.append(heads, len(at)))
                    trigger = least[heads]
                    if rows.column("doc_id").null_count:
                        keep = rows.column("doc_id").is_valid().to_numpy(zero_copy_only=False)[of]
                        trigger, begin, of, count = trigger[keep], begin[keep], of[keep], count[keep]
                    if shared is not None:
                        keep = np.isin(trigger, shared)
                        trigger, begin, of, count = trigger[keep], begin[keep], of[keep], count[keep]
                    text = ta.run_hashes(values, begin, begin + count + window - 1) if shared is not None else trigger
                    part = np.full(len(of), len(self.parts) - 1)
                    found.append((trigger, text, of + documents, part, begin, count))
                documents += len(rows)
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 4
        self.trigger, self.text, self.document, self.part, self.begin, self.count = columns
        self.bucket = (self.trigger >> np.uint64(TRIGGER_BITS)).astype(np.int64)

    def dictionary(self) -> tuple[np.ndarray, np.ndarray]:
        """Order of all phrases by text, then document, and where each new text starts in it."""
        order = np.lexsort((self.document, self.count, self.text, self.trigger))
        new = np.ones(len(order), bool)
        new[1:] = False
        for key in (self.trigger, self.text, self.count):
            new[1:] |= key[order][1:] != key[order][:-1]
        return order, np.flatnonzero(new)

    def windows(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct window hashes of the phrases in order, and the first document of each.

        Also returns, for every window of every phrase, its place among them and
        its own document.
        """
        count = self.count[phrases]
        of = np.repeat(np.arange(len(phrases)), count)
        at = self.begin[phrases][of] + np.arange(len(of)) - (np.cumsum(count) - count)[of]
        part, document = self.part[phrases][of], self.ids[self.document[phrases]][of]
        hashes = np.zeros(len(of), np.uint64)
        for i in np.unique(part).tolist():
            here = part == i
            hashes[here] = ta.rolling(ta.byte_values(self.parts[i][1]), self.window)[at[here]]
        order = np.lexsort((document, hashes))
        new = np.ones(len(order), bool)
        new[1:] = hashes[order][1:] != hashes[order][:-1]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        return hashes[order][new], document[order][new], place, document

    def hash_buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Buckets of sorted window hashes; they come after those of the triggers."""
        return (hashes >> np.uint64(64 - max(1, self.bits - 2))).astype(np.int64) + (1 << self.bits)


def _triggers(window: int, bits: int):
    """Each bucket's distinct triggers in a block, with a byte for each.

    Its highest bit says whether several documents have the trigger, the others
    give the bit length of its number of windows.
    """

    def find(key: tuple, texts: pa.Table) -> pa.Table:
        block = _Block(texts, window, bits)
        order = np.lexsort((block.document, block.trigger))
        trigger, document = block.trigger[order], block.document[order]
        heads = np.flatnonzero(np.r_[True, trigger[1:] != trigger[:-1]]) if len(order) else order
        last = np.r_[heads[1:], len(order)] - 1 if len(order) else order
        several, trigger = document[heads] != document[last], trigger[heads]
        windows = np.add.reduceat(block.count[order], heads) if len(order) else order
        sizes = (np.frexp(windows)[1] + 128 * several).astype(np.uint8)
        spans = _runs((trigger >> np.uint64(TRIGGER_BITS)).astype(np.int64))
        columns = [
            pa.array([bucket for bucket, _, _ in spans], pa.int64()),
            pa.array([key[0].as_py()] * len(spans), pa.int64()),
            pa.array([_packed(trigger[a:b]) for _, a, b in spans], pa.binary()),
            pa.array([sizes[a:b].tobytes() for _, a, b in spans], pa.binary()),
        ]
        return pa.table(columns, ["bucket", "block", "triggers", "sizes"])

    return find


def _shared(most: int):
    """For each block, those of its triggers that several documents have, and which are large."""

    def find(key: tuple, rows: pa.Table) -> pa.Table:
        bucket, blocks = key[0].as_py(), rows.column("block").to_pylist()
        triggers = [_unpacked(t) for t in rows.column("triggers").to_pylist()]
        sizes = np.frombuffer(b"".join(rows.column("sizes").to_pylist()), np.uint8)
        every, place = np.unique(np.concatenate(triggers), return_inverse=True)
        common = np.bincount(place, 1 + (sizes >> 7)) > 1
        large = common & (np.bincount(place, np.exp2((sizes & 127) - 1.0)) > most)
        ends = np.cumsum([len(t) for t in triggers])[:-1]
        told = [_told(bucket, SHARED, blocks, [_packed(t[c]) for t, c in zip(triggers, np.split(common[place], ends))])]
        if large.any():
            found = [(block, _packed(t[c])) for block, t, c in zip(blocks, triggers, np.split(large[place], ends)) if c.any()]
            told.append(_told(bucket, LARGE, *map(list, zip(*found))))
        return pa.concat_tables(told)

    return find


def _known(rows: pa.Table, kind: int) -> np.ndarray:
    """Whole triggers of a kind from what the buckets told a block."""
    rows = rows.filter(pc.equal(rows.column("kind"), kind))
    parts = [_unpacked(c) | np.uint64(b << TRIGGER_BITS) for b, c in zip(rows.column("bucket").to_pylist(), rows.column("content").to_pylist())]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _dictionaries(window: int, bits: int):
    """The distinct phrases of a block by bucket, each with its first document.

    Of large triggers, the distinct windows' hashes stand in place of phrases and
    have no counts.
    """

    def collect(key: tuple, texts: pa.Table, shared: pa.Table) -> pa.Table:
        block = _Block(texts, window, bits, _known(shared, SHARED))
        order, heads = block.dictionary()
        first = order[heads]
        large = np.isin(block.trigger[first], _known(shared, LARGE))
        hashes, least, _, _ = block.windows(first[large])
        out = [
            (bucket, key[0].as_py(), hashes[a:b].astype("<u8").tobytes(), None, least[a:b].astype("<i8").tobytes())
            for bucket, a, b in _runs(block.hash_buckets(hashes))
        ]
        first = first[~large]
        for bucket, a, b in _runs(block.bucket[first]):
            some = first[a:b]
            text = b"".join(
                block.parts[p][1][s:e].tobytes()
                for p, s, e in zip(block.part[some].tolist(), block.begin[some].tolist(), (block.begin[some] + block.count[some] + window - 1).tolist())
            )
            documents = block.ids[block.document[some]].astype("<i8").tobytes()
            text = pa.compress(text, "zstd", asbytes=True)
            out.append((bucket, key[0].as_py(), text, block.count[some].astype("<i4").tobytes(), documents))
        names = ["bucket", "block", "phrases", "counts", "documents"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], names)

    return collect


def _compare(window: int):
    """Which windows of each block's phrases an earlier document has, as one bit each."""

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        suffixes, documents = [], []
        for text, counts, first in zip(*(rows.column(c).to_pylist() for c in ("phrases", "counts", "documents"))):
            if counts is None:
                suffixes.append(np.frombuffer(text, "<u8"))
                documents.append(np.frombuffer(first, "<i8"))
                continue
            counts = np.frombuffer(counts, "<i4").astype(np.int64)
            ends = np.cumsum(counts + window - 1)
            at, of = ta.window_starts(np.concatenate(([0], ends)), window)
            text = np.frombuffer(pa.decompress(text, int(ends[-1]), "zstd"), np.uint8)
            suffixes.append(ta.rolling(ta.byte_values(text), window)[at])
            documents.append(np.frombuffer(first, "<i8")[of])
        bounds = np.concatenate(([0], np.cumsum([len(s) for s in suffixes])))
        suffix, document = np.concatenate(suffixes), np.concatenate(documents)
        order = np.argsort(suffix, kind="stable")
        heads = np.flatnonzero(np.r_[True, suffix[order][1:] != suffix[order][:-1]])
        least = np.repeat(np.minimum.reduceat(document[order], heads), np.diff(np.r_[heads, len(order)]))
        earlier = np.empty(len(order), bool)
        earlier[order] = least < document[order]
        told = [np.packbits(earlier[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        return _told(key[0].as_py(), ANSWER, rows.column("block").to_pylist(), told)

    return compare


def _cut(window: int, bits: int, digest: bool):
    """Carry the buckets' answers back to the parse and cut the texts."""

    def cut(key: tuple, texts: pa.Table, told: pa.Table) -> pa.Table:
        block = _Block(texts, window, bits, _known(told, SHARED))
        order, heads = block.dictionary()
        answers = told.filter(pc.equal(told.column("kind"), ANSWER))
        verdicts = dict(zip(*(answers.column(c).to_pylist() for c in ("bucket", "content"))))

        def earlier(buckets: np.ndarray) -> np.ndarray:
            bits_of = [np.unpackbits(np.frombuffer(verdicts[bucket], np.uint8), count=b - a) for bucket, a, b in _runs(buckets)]
            return np.concatenate(bits_of).astype(bool) if bits_of else np.zeros(0, bool)

        first = order[heads]
        counts = block.count[first]
        large = np.isin(block.trigger[first], _known(told, LARGE))
        hashes, least, place, document = block.windows(first[large])
        # Runs of repeated windows within each distinct phrase.
        flags = np.zeros(counts.sum(), bool)
        flags[np.repeat(~large, counts)] = earlier(np.repeat(block.bucket[first[~large]], counts[~large]))
        flags[np.repeat(large, counts)] = earlier(block.hash_buckets(hashes))[place] | (least[place] < document)
        starts = np.cumsum(counts) - counts
        of = np.repeat(np.arange(len(first)), counts)
        begins = flags.copy()
        begins[1:] &= ~(flags[:-1] & (of[1:] == of[:-1]))
        ends = flags.copy()
        ends[:-1] &= ~(flags[1:] & (of[1:] == of[:-1]))
        run_from, run_to = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        run_of = of[run_from]

        # A phrase of a later document than the dictionary's first is repeated as a whole.
        entry = np.repeat(np.arange(len(first)), np.diff(np.r_[heads, len(order)]))
        later = block.document[order] > block.document[first][entry]
        whole = order[later]
        own, own_entry = order[~later], entry[~later]
        low = np.searchsorted(run_of, own_entry)
        runs = np.searchsorted(run_of, own_entry, side="right") - low
        place = np.repeat(own, runs)
        run = np.repeat(low, runs) + np.arange(len(place)) - np.repeat(np.cumsum(runs) - runs, runs)
        begin = np.concatenate([block.begin[whole], block.begin[place] + run_from[run] - starts[run_of[run]]])
        end = np.concatenate([block.begin[whole] + block.count[whole], block.begin[place] + run_to[run] - starts[run_of[run]]]) + window - 1
        part = np.concatenate([block.part[whole], block.part[place]])

        columns = [[], [], [], []]
        for i, (_, data, offsets) in enumerate(block.parts):
            here = part == i
            gone = ta.covered(len(data), begin[here], end[here])
            heads = gone.copy()
            heads[1:] &= ~gone[:-1]
            heads[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
            columns[0].append(np.diff(offsets))
            for c, marks in ((1, gone), (2, heads)):
                columns[c].append(np.diff(np.concatenate(([0], np.cumsum(marks)))[offsets]))
            left, bounds = data[~gone].tobytes(), np.concatenate(([0], np.cumsum(~gone)))[offsets].tolist()
            kept = (left[a:b] for a, b in zip(bounds[:-1], bounds[1:]))
            columns[3] += [hashlib.sha256(k).hexdigest().encode() for k in kept] if digest else kept
        numbers = [pa.array(np.concatenate(c).astype(np.int64)) for c in columns[:3]]
        return pa.table([block.rows.column("doc_id"), *numbers, pa.array(columns[3], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def _phrases(texts: DataFrame, window: int, bits: int, most: int) -> tuple[DataFrame, DataFrame]:
    """What blocks are told of their triggers, and the phrases to compare in each bucket.

    Triggers of more than about ``most`` windows are large.
    """
    triggers = texts.groupBy("block").applyInArrow(_triggers(window, bits), "bucket bigint, block bigint, triggers binary, sizes binary")
    shared = triggers.groupBy("bucket").applyInArrow(_shared(most), TOLD)
    phrases = texts.groupBy("block").cogroup(shared.groupBy("block"))
    return shared, phrases.applyInArrow(_dictionaries(window, bits), "bucket bigint, block bigint, phrases binary, counts binary, documents binary")


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, digest: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut every byte covered by a ``window``-byte string that an earlier document also has.

    Texts are UTF-8 bytes, and strings never cross documents. A string counts as
    repeated if it also starts in a document with a smaller id, judged on the
    texts as given. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    of removed bytes) and ``kept``: the bytes left, or with ``digest`` their SHA-256
    as text.

    Null and empty texts have no bytes. A text without an id is kept whole and
    makes no other lose bytes. Rows with the same id don't repeat each other.
    Other columns are ignored. A cut can leave bytes that are not valid UTF-8.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    bits = min(64 - TRIGGER_BITS, (2 * blocks - 1).bit_length())
    texts = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "doc_id", "text")

    shared, phrases = _phrases(texts, window, bits, block_bytes // LARGE_SHARE)
    told = shared.unionByName(phrases.groupBy("bucket").applyInArrow(_compare(window), TOLD))
    schema = docs.select("doc_id").schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    cut = texts.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(_cut(window, bits, digest), schema.add("kept", "binary"))
    return cut.withColumn("kept", F.col("kept").cast("string")) if digest else cut
