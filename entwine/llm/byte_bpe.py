"""Byte-level BPE encoding and decoding in linear time.

The usual way to encode merges the best-ranked neighbours of a piece again and again. Here a piece is covered
from left to right by the longest vocabulary entry that fits, as an Aho-Corasick automaton over the piece's bytes
(as Latin-1 characters) reports them. An entry fits when the merges could have left it beside its predecessor;
when none does, the last entry is taken back and a shorter one tried. Whether two entries can stand side by side
is a property of the pair alone, so it is remembered. The result is the one the merges give.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.sources.extracts import read_table

# How text is cut into pieces before the merges; no merge crosses a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Encoded words and checked pairs that a worker keeps; a full store is emptied, which costs time but no result.
WORD_STORE_BYTES = 32_000_000
STORED_PAIRS = 200_000
# What a stored word takes beside its letters and ids.
ENTRY_BYTES = 200
# Longer stretches without a blank are encoded each time rather than kept.
CACHED_WORD_CHARS = 64


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Vocabulary entries and their ranks, from lines of base64 text and a number."""
    return {base64.b64decode(entry): int(rank) for entry, rank in (line.split() for line in data.splitlines() if line)}


class BytePairCodec:
    """Encodes text into the ids of a ranked byte vocabulary, and ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        size = max(ranks.values()) + 1
        self.entries: list[bytes] = [b""] * size
        for entry, rank in ranks.items():
            self.entries[rank] = entry
        self._cut = regex.compile(pattern)
        # A single blank between two other characters always starts a piece.
        self._blank = regex.compile(r"(?<=\S) (?=\S)")
        self._near_blanks = regex.compile(r"\s | \s")
        self._length = [len(e) for e in self.entries]
        # The two entries whose merge makes an entry; a single byte is made of itself.
        self._halves: list[tuple[int, int]] = [(i, i) for i in range(size)]
        self._merged: dict[tuple[int, int], int] = {}
        self._fits: dict[int, bool] = {}
        self._words: dict[str, bytes] = {}
        self._stored = 0
        self._shorter = [-1] * size
        self._automaton = ahocorasick.Automaton()
        # Entries that the merges reach; any other only stands for a whole piece.
        reached: dict[bytes, int] = {}
        for rank, entry in enumerate(self.entries):
            if len(entry) == 1 or entry and self._learn(rank, entry, reached):
                reached[entry] = rank
        for entry, rank in reached.items():
            self._automaton.add_word(entry.decode("latin-1"), rank)
            self._shorter[rank] = next((reached[p] for p in self._prefixes(entry) if p in reached), -1)
        self._automaton.make_automaton()
        self._fits.clear()

    @staticmethod
    def _prefixes(entry: bytes) -> Iterator[bytes]:
        """Proper prefixes, longest first."""
        return (entry[:n] for n in range(len(entry) - 1, 0, -1))

    def _learn(self, rank: int, entry: bytes, reached: dict[bytes, int]) -> bool:
        """Note which two better-ranked entries the merges make this one of; False when there are none."""
        for prefix in self._prefixes(entry):
            left, right = reached.get(prefix), reached.get(entry[len(prefix):])
            if left is not None and right is not None and self._stand(left, right):
                self._halves[rank] = (left, right)
                self._merged[left, right] = rank
                return True
        return False

    def _stand(self, left: int, right: int) -> bool:
        """Whether the merges can leave these two side by side.

        Their last merges are undone, latest first. If at any moment the entries that touch could merge with a
        better rank than the merges undone so far, that merge would have come first and crossed the border.
        """
        latest = len(self.entries)
        while True:
            if self._merged.get((left, right), latest) < latest:
                return False
            if left > right:
                if self._length[left] > 1:
                    latest, left = left, self._halves[left][1]
                    continue
                if self._length[right] == 1:
                    return True
                latest, right = right + 1, self._halves[right][0]
            else:
                if self._length[right] > 1:
                    latest, right = right + 1, self._halves[right][0]
                    continue
                if self._length[left] == 1:
                    return True
                latest, left = left, self._halves[left][1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece; a piece that is itself an entry is that entry."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        length, shorter, fits, size = self._length, self._shorter, self._fits, len(self.entries)
        longest = [-1] * len(piece)
        for end, rank in self._automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - length[rank]] = rank  # ends come in ascending order
        dead = bytearray(len(piece) + 1)
        ids: list[int] = []
        at, rank = 0, longest[0]
        while True:
            last = ids[-1] if ids else -1
            while rank >= 0:
                if not dead[at + length[rank]]:
                    if last < 0:
                        break
                    pair = last * size + rank
                    known = fits.get(pair)
                    if known is None:
                        if len(fits) >= STORED_PAIRS:
                            fits.clear()
                        known = fits[pair] = self._stand(last, rank)
                    if known:
                        break
                rank = shorter[rank]
            if rank >= 0:
                ids.append(rank)
                at += length[rank]
                if at == len(piece):
                    return ids
                rank = longest[at]
            else:
                dead[at] = 1
                back = ids.pop()
                at -= length[back]
                rank = shorter[back]

    def _encode_word(self, word: str) -> bytes:
        if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            packed = array("i", self.encode_piece(word.encode("utf-8"))).tobytes()  # letters are one piece
        elif word[-1] in ".," and word[1:-1].isalpha():
            packed = (self._words.get(word[:-1]) or self._encode_word(word[:-1])) + self._encode_word(word[-1])
        else:
            pieces = (self.encode_piece(p.encode("utf-8")) for p in self._cut.findall(word))
            packed = b"".join(array("i", ids).tobytes() for ids in pieces)
        if len(word) <= CACHED_WORD_CHARS:
            if self._stored >= WORD_STORE_BYTES:
                self._words.clear()
                self._stored = 0
            self._words[word] = packed
            self._stored += ENTRY_BYTES + len(word) + len(packed)
        return packed

    def encode_packed(self, text: str) -> bytes:
        """Ids of a whole text as packed 32-bit integers."""
        if not text:
            return b""
        if self._near_blanks.search(text) or text[0] == " " or text[-1] == " ":
            words = self._blank.split(text)
        else:
            words = text.split(" ")
        get, encode = self._words.get, self._encode_word
        first = get(words[0])
        packed = [encode(words[0]) if first is None else first]
        for word in words[1:]:
            word = " " + word
            known = get(word)
            packed.append(encode(word) if known is None else known)
        return b"".join(packed)

    def encode(self, text: str) -> list[int]:
        return array("i", self.encode_packed(text)).tolist()

    def decode(self, ids) -> bytes:
        return b"".join(map(self.entries.__getitem__, ids))


_CODECS: dict[str, BytePairCodec] = {}


def _codec(ranks_file: bytes, key: str) -> BytePairCodec:
    """The codec of a vocabulary, built once per worker process."""
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = BytePairCodec(parse_ranks(ranks_file))
    return _CODECS[key]


def read_ranks(tokenizer_dir: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The vocabulary file, from a folder that defaults to environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def coder(spark: SparkSession, ranks_file: bytes):
    """A column function from text to ``struct<token_ids: array<int>, decoded: binary>``.

    ``decoded`` is worked out from the ids alone. One worker does both, so that each task holds the vocabulary once. NULL
    counts as empty text and gives no ids.
    """
    shared, key = spark.sparkContext.broadcast(ranks_file), hashlib.sha256(ranks_file).hexdigest()

    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def code(texts: pa.Array) -> pa.Array:
        codec = _codec(shared.value, key)
        ids, decoded, ends, decoded_ends = bytearray(), bytearray(), [0], [0]
        for text in texts:
            packed = codec.encode_packed(text.as_py() or "")
            ids += packed
            decoded += codec.decode(array("i", packed))
            ends.append(len(ids) // 4)
            decoded_ends.append(len(decoded))
        offsets = lambda numbers: pa.array(numbers, pa.int32())
        numbers = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)])
        return pa.StructArray.from_arrays([
            pa.ListArray.from_arrays(offsets(ends), numbers),
            pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets(decoded_ends).buffers()[1], pa.py_buffer(decoded)]),
        ], ["token_ids", "decoded"])

    # Several columns may use the ids; this keeps Spark from encoding once for each.
    return code.asNondeterministic()


def encode_documents(docs: DataFrame, ranks_file: bytes, text: str | Column = "text") -> DataFrame:
    """Add ``token_ids``, ``decoded`` and ``n_tokens`` to every row; columns of these names are replaced.

    ``decoded`` are the bytes that the ids stand for. NULL and empty texts get no ids. Rows, repeated or not, and all other
    columns stay as they are.
    """
    column = docs[text] if isinstance(text, str) else text
    kept = [docs[c] for c in docs.columns if c not in ("token_ids", "decoded", "n_tokens")]
    coded = docs.select(*kept, coder(docs.sparkSession, ranks_file)(column).alias("__coded"))
    return coded.select("*", "__coded.*").drop("__coded").withColumn("n_tokens", F.size("token_ids").cast("long"))


def document_token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes show both are exact."""
    ranks = read_ranks(tokenizer_dir)
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
