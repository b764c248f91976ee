"""Token ids of whole texts under a word tokenizer, without encoding a word twice.

For tokenizers that lower-case, drop white space and never let a token span a word border.  Texts
are cut into words, and further between an ASCII letter and a punctuation mark; the ids of each
distinct piece are kept in a hash table of numpy arrays and copied from there.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from sparkworks.llm.shingles import blocks, run_hashes, word_edges

SLOTS = 1 << 22             # half of them may be filled; then the table starts afresh
JOINED = 1 << 18           # bytes of short texts that are encoded together
_MASK = np.uint64(SLOTS - 1)
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[list(b"abcdefghijklmnopqrstuvwxyz")] = True
_MARK[list(b".,;:!?|%$*#&()")] = True


class WordTokens:
    """Encodes texts by a tokenizer given as JSON; remembers the pieces it has seen."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)  # tokens that end a run of letters
        for token, number in self.tokenizer.get_vocab().items():
            self.last[number] = token.endswith("</w>")
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.rows = np.zeros(SLOTS, np.int64)
        self.count = 0
        self.starts = np.zeros(SLOTS // 2 + 1, np.int64)  # of each row's ids
        self.ids = np.zeros(SLOTS * 2, np.uint32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The table row of each hash, -1 for unknown ones."""
        found = np.full(len(hashes), -1, np.int64)
        todo, slot = np.arange(len(hashes)), hashes & _MASK
        while len(todo):
            keys = self.keys[slot]
            hit = keys == hashes[todo]
            found[todo[hit]] = self.rows[slot[hit]]
            on = ~hit & (keys != 0)
            todo, slot = todo[on], (slot[on] + np.uint64(1)) & _MASK
        return found

    def _encode_pieces(self, pieces: list[str]) -> list[np.ndarray]:
        """Ids of each piece; runs of letters are encoded many at a time and told apart by their ends."""
        result: list[np.ndarray] = [np.empty(0, np.uint32)] * len(pieces)
        plain = [i for i, p in enumerate(pieces) if p.isalpha()]
        other = [i for i, p in enumerate(pieces) if not p.isalpha()]
        for at in range(0, len(plain), 1000):
            part = plain[at:at + 1000]
            joined = " ".join(pieces[i] for i in part)
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(part):
                for i, own in zip(part, np.split(ids, ends[:-1])):
                    result[i] = own
            else:
                other += part
        for i in other:
            result[i] = np.array(self.tokenizer.encode(pieces[i], add_special_tokens=False).ids, np.uint32)
        return result

    def _learn(self, hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        hashes, at = np.unique(hashes, return_index=True)
        raw = codes.tobytes()
        new = self._encode_pieces([raw[s:e].decode("utf-8", "surrogatepass") for s, e in zip(starts[at].tolist(), ends[at].tolist())])
        lengths = np.array([len(x) for x in new])
        base = self.starts[self.count]
        while base + lengths.sum() > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[base:base + lengths.sum()] = np.concatenate(new)
        rows = self.count + np.arange(len(new))
        self.starts[rows + 1] = base + np.cumsum(lengths)
        self.count += len(new)
        slot = hashes & _MASK
        while len(hashes):
            free = np.flatnonzero(self.keys[slot] == 0)
            self.keys[slot[free]] = hashes[free]  # of several for one slot, the last stays
            self.rows[slot[free]] = rows[free]
            on = self.keys[slot] != hashes
            hashes, rows, slot = hashes[on], rows[on], (slot[on] + np.uint64(1)) & _MASK

    def _encode_block(self, codes: np.ndarray, borders: np.ndarray) -> list[np.ndarray]:
        """Ids of a block, split at the given byte positions (all at white space)."""
        starts, ends = word_edges(codes)
        cuts = np.flatnonzero(_LETTER[codes[:-1]] & _MARK[codes[1:]]) + 1
        if len(cuts):
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        hashes = run_hashes(codes, starts, ends) | np.uint64(1 << 63)  # zero marks a free slot
        rows = self._find(hashes)
        if (rows < 0).any():
            if self.count + len(hashes) > SLOTS // 2:
                self._clear()
                rows[:] = -1
            new = rows < 0
            self._learn(hashes[new], codes, starts[new], ends[new])
            rows[new] = self._find(hashes[new])
        first = self.starts[rows]
        lengths = self.starts[rows + 1] - first
        before = np.cumsum(lengths) - lengths
        ids = self.ids[np.repeat(first - before, lengths) + np.arange(lengths.sum())]
        return np.split(ids, np.append(before, len(ids))[np.searchsorted(starts, borders)])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """All ids of each text; null and empty texts have none.

        Short texts are joined and handled together, long ones in blocks."""
        found = [np.empty(0, np.uint32)] * len(texts)
        joined: list[bytes] = []
        members: list[int] = []
        size = 0

        def flush() -> None:
            if members:
                borders = np.cumsum([len(raw) + 1 for raw in joined[:-1]], dtype=np.int64)
                for k, ids in zip(members, self._encode_block(np.frombuffer(b"\n".join(joined), np.uint8), borders)):
                    found[k] = ids

        for k, text in enumerate(texts):
            if not text:
                continue
            if "<|" in text:  # may hold a special token, whose case matters
                found[k] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                continue
            raw = text.encode("utf-8", "surrogatepass").lower()
            if len(raw) > JOINED:
                found[k] = np.concatenate([self._encode_block(codes, np.empty(0, np.int64))[0] for codes in blocks(raw)])
                continue
            joined.append(raw)
            members.append(k)
            size += len(raw)
            if size > JOINED:
                flush()
                joined, members, size = [], [], 0
        flush()
        return found


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """The one table of a worker process, which its tasks fill together."""
    return WordTokens(tokenizer)
