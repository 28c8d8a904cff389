"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by a split pattern; each piece is merged on its own. A segment
tree over the piece's byte positions holds the rank of the pair that starts at
each live position, so its root is the leftmost pair of lowest rank. A merge
changes three leaves and the path above each, which keeps a piece of any length
at n log n steps.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructType

from bugscope.llm.batches import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose tokens a worker remembers.
REMEMBERED_PIECES = 400_000
#: Most bytes of a piece that merges in step with others, and most pieces that do so at once.
SHORT, IN_STEP = 64, 8192
#: Leaf value of a position where no pair starts.
NONE = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of lines "base64 rank"."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece: the lowest-ranked pair, leftmost first, merges until none is left."""
    if piece in ranks:
        return (ranks[piece],)
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    get = ranks.get
    # Leaf size + i: rank of the pair starting at byte i, then i itself to break ties.
    tree = [NONE] * (2 * size)
    for i in range(n - 1):
        rank = get(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    end = list(range(1, n + 1))  # of the token that starts at a live position
    before = list(range(-1, n))  # start of the token before a live position
    while tree[1] != NONE:
        at = tree[1] % size
        gone = end[at]
        after = end[at] = end[gone]
        changed = [(gone, NONE)]
        if after < n:
            before[after] = at
            rank = get(piece[at : end[after]])
            changed.append((at, NONE if rank is None else rank * size + at))
        else:
            changed.append((at, NONE))
        left = before[at]
        if left >= 0:
            rank = get(piece[left:after])
            changed.append((left, NONE if rank is None else rank * size + left))
        for leaf, value in changed:
            node = size + leaf
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return tuple(ids)


class ByteBpe:
    """Encoder and decoder over one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.nothing = max(ranks.values()) + 1  # stands where no token is
        self.token_bytes = [b""] * self.nothing
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.known: dict[str, bytes] = {}  # ids of a piece, four bytes each
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = sorted(
            (ranks[token[:i]] * self.nothing + ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.pairs, self.merged = np.array([*pairs, (NONE, NONE)], dtype=np.int64).T.copy()

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each whole text; none for null or an empty text."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        cut = [self.split(text) if text else [] for text in texts]
        known = self.known
        new = set(chain.from_iterable(cut)).difference(known)
        long = {piece for piece in new if len(piece) > SHORT // 4}
        known.update(self._merge_short(list(new - long)))
        known.update((piece, np.array(merge_piece(piece.encode(), self.ranks), dtype=np.int32).tobytes()) for piece in long)
        for pieces in cut:
            yield np.frombuffer(b"".join(map(known.__getitem__, pieces)), dtype=np.int32)
        for piece in long:
            del known[piece]

    def decode(self, ids: np.ndarray) -> bytes:
        """The exact bytes that the ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def _merge_short(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """Pieces of up to SHORT bytes with their ids; pieces of like length merge in step."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                yield piece, self.ranks[raw].to_bytes(4, sys.byteorder)
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, group in by_width.items():
            for i in range(0, len(group), IN_STEP):
                part = group[i : i + IN_STEP]
                ids, counts = self._merge_in_step([raw for _, raw in part], width)
                ids, ends = ids.astype(np.int32).tobytes(), (4 * np.cumsum(counts)).tolist()
                for (piece, _), a, b in zip(part, [0, *ends], ends):
                    yield piece, ids[a:b]

    def _pair(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Leaf values: rank of the pair, then its place; NONE where the two don't merge."""
        key = np.where((left == self.nothing) | (right == self.nothing), -1, left * self.nothing + right)
        i = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[i] == key, self.merged[i] * width + at, NONE)

    def _merge_in_step(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """merge_piece for many pieces, one merge of each at a time: all ids in a row, and how many each piece has."""
        n = len(pieces)
        raw = np.frombuffer(b"".join(p.ljust(width + 1, b"\0") for p in pieces), dtype=np.uint8).reshape(n, width + 1)
        places = np.arange(width + 1)
        lengths = np.array([len(p) for p in pieces])
        token = np.where(places < lengths[:, None], self.byte_ids[raw], self.nothing)
        after = np.tile(places + 1, (n, 1))
        before = np.tile(places - 1, (n, 1))
        before[:, 0] = width  # the last column never holds a token
        tree = np.full((n, 2 * width + 1), NONE)
        tree[:, width:-1] = self._pair(token[:, :-1], token[:, 1:], places[:-1], width)
        half = width
        while half > 1:
            tree[:, half // 2 : half] = np.minimum(tree[:, half : 2 * half : 2], tree[:, half + 1 : 2 * half : 2])
            half //= 2
        rows = np.flatnonzero(tree[:, 1] != NONE)
        while rows.size:
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            token[rows, at], token[rows, gone] = rank, self.nothing
            after[rows, at], before[rows, right] = right, at
            tree[rows, width + gone] = NONE
            tree[rows, width + at] = self._pair(rank, token[rows, right], at, width)
            tree[rows, width + left] = self._pair(token[rows, left], rank, left, width)
            for leaf in (gone, at, np.where(left == width, at, left)):
                node = (width + leaf) // 2
                while node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node //= 2
            rows = rows[tree[rows, 1] != NONE]
        live = token != self.nothing
        return token[live], live.sum(axis=1)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its tokens and what they decode to.

    Adds ``token_ids`` array<int> and ``decoded`` binary, replacing columns of
    those names. Null and empty texts have no tokens and decode to no bytes.
    Repeated rows are encoded each. The table of ranks goes to every executor;
    its size is that of the vocabulary, whatever the data.
    """
    kept = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    schema = docs.select(*kept).schema.add("token_ids", ArrayType(IntegerType())).add("decoded", "binary")

    def add(bpe: ByteBpe, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = list(bpe.encode(batch.column(text).to_pylist()))
        decoded = [bpe.decode(x) for x in ids]
        new = [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary())]
        return pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*kept, "token_ids", "decoded"])

    return _with_encoder(docs.select(*kept), ranks, text, add, schema)


def joined_decimals(ids: np.ndarray, decimal: np.ndarray) -> bytes:
    """Ids as decimal numbers joined by single spaces; ``decimal`` has each number and a space, padded with zero bytes."""
    chars = decimal[ids].view(np.uint8)
    return chars[chars != 0][:-1].tobytes()


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the text decoded from them.

    Returns doc_id, n_tokens long, ids_sha256 (lower-case hex over the decimal
    ids joined by single spaces) and decoded_sha256 (over the decoded bytes).
    """
    decimal = np.array([b"%d " % rank for rank in range(max(ranks.values()) + 1)])

    def add(bpe: ByteBpe, batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, of_ids, of_text = [], [], []
        for ids in bpe.encode(batch.column("text").to_pylist()):
            counts.append(len(ids))
            of_ids.append(sha256(joined_decimals(ids, decimal)).hexdigest())
            of_text.append(sha256(bpe.decode(ids)).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    schema = docs.select("doc_id").schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return _with_encoder(docs.select("doc_id", "text"), ranks, "text", add, schema)


def _with_encoder(docs: DataFrame, ranks: dict[bytes, int], text: str, add: Callable, schema: StructType) -> DataFrame:
    """Apply ``add`` to small slices of each task's rows with an encoder that the task keeps."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shared.value)
        for batch in batches:
            for part in slices(batch, text):
                yield add(bpe, part)

    return docs.mapInArrow(run, schema)


_encoders: dict[int, ByteBpe] = {}


def encoder(ranks: dict[bytes, int]) -> ByteBpe:
    """The worker's encoder for these ranks; later tasks find its pieces remembered."""
    if id(ranks) not in _encoders:
        _encoders.clear()
        _encoders[id(ranks)] = ByteBpe(ranks)
    return _encoders[id(ranks)]


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all ``documents``, by the ranks in the folder TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
