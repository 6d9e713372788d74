"""Encoding texts as the most likely sequence of vocabulary pieces, and decoding them again.

A double-array trie finds all pieces that start at each byte, and a Viterbi pass picks the segmentation
with the largest sum of log scores.  A leading space belongs to a word's first piece, bytes that no piece
covers fall back to byte pieces, so decoding gives back every text exactly.  No piece has a space after another
character, so words are independent: each distinct word is segmented once, many at a time.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stagewise.llm.batches import map_texts

#: Segmented words kept by a Python worker, of so many characters at most: about 100 MB.
CACHED_WORDS = 300_000
LONGEST_CACHED = 32
#: How much less likely than the rarest piece a byte piece is, in nats.
BYTE_PENALTY = 10.0
MARKER = "▁"


class PieceTrie:
    """A vocabulary as a double array: from ``state``, byte b leads to ``base[state] + b + 1`` if ``check`` says so."""

    def __init__(self, pieces: dict[bytes, int], scores: np.ndarray, byte_ids: list[int]) -> None:
        self.scores = np.asarray(scores, np.float64).copy()
        self.scores[byte_ids] = self.scores[list(pieces.values())].min() - BYTE_PENALTY
        self.byte_ids = np.array(byte_ids)
        self.key = hash((tuple(pieces), self.scores.tobytes()))
        texts = {**{k: bytes([b]) for b, k in enumerate(byte_ids)}, **{k: p for p, k in pieces.items()}}
        texts = [texts.get(k, b"") for k in range(len(self.scores))]
        self.text, self.text_ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
        tree: list[dict[int, int]] = [{}]
        ends = {}
        for piece, name in pieces.items():
            node = 0
            for byte in piece:
                if byte not in tree[node]:
                    tree[node][byte] = len(tree)
                    tree.append({})
                node = tree[node][byte]
            ends[node] = name
        branching = sum(len(children) > 1 for children in tree)
        size = 257 * (branching + 2) + len(tree)
        self.base, self.check, self.piece = np.zeros(size, np.int64), np.full(size, -1), np.full(size, -1)
        # nodes with several children take fresh ground at the top, single children fill the gaps
        taken, free, top, waiting = bytearray(size), 257, 257, [(0, 0)]
        while waiting:
            node, state = waiting.pop()
            self.piece[state] = ends.get(node, -1)
            children = sorted(tree[node].items())
            if not children:
                continue
            if len(children) == 1:
                while taken[free]:
                    free += 1
                base = free - children[0][0] - 1
            else:
                base = top - children[0][0] - 1
            self.base[state] = base
            for byte, child in children:
                slot = base + byte + 1
                taken[slot], self.check[slot] = 1, state
                waiting.append((child, slot))
            top = max(top, slot + 1)
        self.base, self.check, self.piece = (x[:top + 257].copy() for x in (self.base, self.check, self.piece))

    def segment(self, words: list[bytes]) -> list[bytes]:
        """The best pieces of each non-empty word, as little-endian 4-byte ids."""
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        first = ends - sizes
        stop = np.repeat(ends, sizes)
        starts, state = np.arange(len(data)), np.zeros(len(data), np.int64)
        found = [(starts, np.ones(len(data), np.int64), self.byte_ids[data])]
        length = 0
        while len(starts):
            slot = self.base[state] + data[starts + length] + 1
            going = self.check[slot] == state
            starts, state, length = starts[going], slot[going], length + 1
            whole = self.piece[state] >= 0
            found.append((starts[whole], np.full(int(whole.sum()), length), self.piece[state[whole]]))
            going = starts + length < stop[starts]
            starts, state = starts[going], state[going]
        starts, lengths, names = (np.concatenate(x) for x in zip(*found))
        offset = starts - np.repeat(first, sizes)[starts]
        order = np.argsort(offset, kind="stable")
        starts, lengths, names = starts[order], lengths[order], names[order]
        cuts = np.searchsorted(offset[order], np.arange(sizes.max() + 1))
        # a word's place k is slot first + number of words before it + k, so that words don't share their ends
        word = np.repeat(np.arange(len(words)), sizes)
        best = np.full(len(data) + len(words), -np.inf)
        best[first + np.arange(len(words))] = 0
        back, chosen = np.zeros(len(best), np.int64), np.zeros(len(best), np.int64)
        places = starts + word[starts]
        gains = self.scores[names]
        for start, end in zip(cuts, cuts[1:]):  # all pieces that start at one offset end at different places
            at = places[start:end]
            to, score = at + lengths[start:end], best[at] + gains[start:end]
            better = score > best[to]
            to = to[better]
            best[to], back[to], chosen[to] = score[better], lengths[start:end][better], names[start:end][better]
        at, rows, steps = ends + np.arange(len(words)), np.arange(len(words)), []
        begin = first + rows
        while len(rows):
            steps.append((rows, chosen[at]))
            at = at - back[at]
            going = at > begin
            at, rows, begin = at[going], rows[going], begin[going]
        rows, names = np.concatenate([x[0] for x in steps][::-1]), np.concatenate([x[1] for x in steps][::-1])
        order = np.argsort(rows, kind="stable")
        ids = names[order].astype("<i4").tobytes()
        cuts = np.concatenate([[0], 4 * np.cumsum(np.bincount(rows, minlength=len(words)))]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` were made from."""
        ends = self.text_ends[ids]
        sizes = ends - np.where(ids > 0, self.text_ends[ids - 1], 0)
        total = np.cumsum(sizes)
        return self.text[np.repeat(ends - total, sizes) + np.arange(total[-1])][1:].tobytes().decode()


def load_pieces(model_file: str, ranked: bool = True) -> PieceTrie:
    """The pieces of a SentencePiece model with byte fallback.

    Some models store only the order in which pieces were merged.  With ``ranked`` a piece's
    log score comes from that order by Zipf's law: the n-th piece is n times rarer than the first.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    plain = [k for k in ids if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
    pieces = {model.id_to_piece(k).replace(MARKER, " ").encode(): k for k in plain}
    scores = np.array([model.get_score(k) for k in ids])
    if ranked:
        scores[plain] = -np.log(2 - scores[plain])
    return PieceTrie(pieces, scores, byte_ids)


_WORDS = re.compile(" +[^ ]*")
#: Of one vocabulary: each word without its first space, and its ids.
_cache: dict[str, bytes] = {}
_cached_key: list[int] = []


def encode_texts(docs: DataFrame, trie: PieceTrie, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_pieces, ids, restored)`` per row; ``restored`` says that decoding gave back the text.

    As is usual, a space is put before the text.  A null text is encoded like an empty one: as that space alone.
    """

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        words = [t.split(" ") if t[:1] != " " and "  " not in t else [w[1:] for w in _WORDS.findall(" " + t)] for t in texts]
        if len(_cache) > CACHED_WORDS or _cached_key != [trie.key]:
            _cache.clear()
            _cached_key[:] = [trie.key]
        fresh = list(set(chain.from_iterable(words)) - _cache.keys())
        if fresh:
            _cache.update(zip(fresh, trie.segment([b" " + w.encode() for w in fresh])))
        ids = [b"".join(map(_cache.__getitem__, w)) for w in words]
        for word in fresh:
            if len(word) > LONGEST_CACHED:
                del _cache[word]
        restored = [trie.decode(np.frombuffer(i, "<i4")) == t for i, t in zip(ids, texts)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        return pa.record_batch([batch.column("doc_id"), pa.array(counts), lists, pa.array(restored)], ["doc_id", "n_pieces", "ids", "restored"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return map_texts(rows, build, "doc_id long, n_pieces long, ids array<int>, restored boolean")
