"""Byte-pair encoding and decoding with a published vocabulary.

A word's symbols stand in one list and the ranks of neighbouring pairs in
another. The lowest rank is merged, its right symbol deleted, and the ranks on
both sides refreshed, until no pair has a rank. For short words scanning the
list beats any heap; long runs of letters or signs use a heap. Words repeat,
so each task keeps those it has encoded, up to a bound.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import packed, text_bytes

NO_RANK = 1 << 60
SHORT = 64
KEPT_WORDS = 400_000
# White space as the vocabulary's own normalizer sees it.
SPACE = r"\p{White_Space}"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordPieceCodec:
    """Encoder and decoder of a byte-pair vocabulary whose words carry an end mark.

    ``spec`` is the parsed vocabulary file. Texts are brought to composed
    form, white space parts words and is dropped, and letters are
    lower-cased; the special tokens are found in the raw text.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: name for name, i in (vocab | self.special).items()}
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.last = [vocab[s + end] for s in symbols]
        self.ranks = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks[vocab[left] << 32 | vocab[right]] = rank << 32 | vocab[left + right]
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", SPACE))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.seen: dict[str, tuple[bytes, str]] = {}

    def encode_word(self, word: str) -> list[int]:
        data = word.encode()
        parts = [self.inner[b] for b in data[:-1]]
        parts.append(self.last[data[-1]])
        if len(parts) > SHORT:
            return self._merge_long(parts)
        get = self.ranks.get
        ranks = [get(a << 32 | b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == NO_RANK:
                break
            i = ranks.index(lowest)
            parts[i] = lowest & 0xFFFFFFFF
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = get(parts[i] << 32 | parts[i + 1], NO_RANK)
            if i:
                ranks[i - 1] = get(parts[i - 1] << 32 | parts[i], NO_RANK)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges through a heap of pairs and a linked list of symbols."""
        count, get = len(parts), self.ranks.get
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap = [(get(parts[i] << 32 | parts[i + 1], NO_RANK), i, parts[i], parts[i + 1]) for i in range(count - 1)]
        heap = [x for x in heap if x[0] != NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= count or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = rank & 0xFFFFFFFF, -1, after[j]
            if after[i] < count:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < count and (found := get(parts[a] << 32 | parts[b], NO_RANK)) != NO_RANK:
                    heapq.heappush(heap, (found, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def _word(self, word: str) -> tuple[bytes, str]:
        ids = self.encode_word(word)
        entry = struct.pack(f"<{len(ids)}I", *ids), self.decode(ids)
        if len(self.seen) >= KEPT_WORDS:
            self.seen.clear()
        self.seen[word] = entry
        return entry

    def pieces(self, text: str) -> list[tuple[bytes, str]]:
        """For each word in order, its ids as little-endian 32-bit integers and its decoded form."""
        found: list[tuple[bytes, str]] = []
        seen, word = self.seen.get, self._word
        for part in self.specials.split(text) if "<|" in text else [text]:
            if part in self.special:
                found.append((struct.pack("<I", self.special[part]), part))
                continue
            if not part.isascii():
                # Each letter is lowered by itself, so a sigma at a word's end stays an ordinary one.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            found += [seen(w) or word(w) for w in self.words.findall(part.lower())]
        return found

    def encode(self, text: str) -> list[int]:
        data = b"".join(ids for ids, _ in self.pieces(text))
        return list(struct.unpack(f"<{len(data) // 4}I", data))

    def decode(self, ids: list[int]) -> str:
        """The tokens' own spelling, end marks included, with a blank between tokens."""
        return " ".join([self.names[i] for i in ids])


@cache
def _codec(spec: bytes) -> WordPieceCodec:
    return WordPieceCodec(json.loads(spec))


def read_vocabulary(path: str | None = None) -> bytes:
    """Content of a vocabulary file on the machine that plans the job.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: bytes, with_ids: bool = True,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and what they decode to.

    One row per row of ``docs``: ``id``, ``n_tokens``, ``ids_sha256`` (of the
    ids as little-endian unsigned 32-bit integers), ``decoded_sha256`` and,
    if ``with_ids``, ``ids``. A NULL or empty text has no tokens. The
    vocabulary, about two megabytes whatever the corpus, is sent to each
    task once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            counts, hashes, decoded, ids, ends = [], [], [], [], [0]
            for data in text_bytes(batch.column("text")):
                pieces = codec.pieces(data.decode("utf-8", "replace"))
                packed_ids = b"".join([ids for ids, _ in pieces])
                counts.append(len(packed_ids) // 4)
                hashes.append(hashlib.sha256(packed_ids).hexdigest())
                decoded.append(hashlib.sha256(" ".join([text for _, text in pieces]).encode()).hexdigest())
                if with_ids:
                    ids.append(packed_ids)
                    ends.append(ends[-1] + counts[-1])
            columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(hashes, pa.string()),
                       pa.array(decoded, pa.string())]
            if with_ids:
                values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values))
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    base = packed(docs, id_col, text_col, []).select(F.col("id").cast("long").alias("id"), "text")
    return base.mapInArrow(encode, schema)
