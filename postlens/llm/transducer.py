"""A byte-level BPE tokenizer compiled into finite-state machines that only count.

Two deterministic machines give the number of tokens of a text without ever
producing its ids:

* the *splitter* reads character classes and says where the tokenizer's split
  pattern starts a new piece.  It has eight states, so the effect of a chunk of
  text is a map from eight states to eight states; the maps of all chunks
  compose by a parallel prefix scan, after which every chunk is read from its
  true state at once, however long its text is;
* the *piece counter* reads the bytes of a piece.  Each transition carries how
  many tokens it adds.  Its states are the sets of unfinished tokens that can
  still occur, and they are compiled when a text first reaches them.

The piece counter rests on a property of byte-pair encoding: tokens side by side
are an encoding exactly if no merge joins across any boundary between them, so
each prefix of a piece has exactly one last token.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import cache, lru_cache

import numpy as np

LETTER, NUMBER, OTHER, SHORT_CUT, LONG_CUT = 0, 1, 2, 3, 4
LEAD_SPACE, LAST_WHITE, WHITE, END = 5, 6, 7, 8
SYMBOLS = 9

# States of the splitter: what the piece so far looks like.
FRESH, LED, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_WHITE, ONE_MORE, TWO_MORE = range(8)
CHUNK = 64


def byte_of_char() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, reversed."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


def _splitter_table() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece starts, by (state, symbol)."""
    step = np.zeros((8, SYMBOLS), np.uint8)
    starts = np.ones((8, SYMBOLS), bool)
    for symbol, inside in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER)):
        step[:, symbol] = inside
        starts[[LED, inside], symbol] = False
    for symbol, rest in ((SHORT_CUT, ONE_MORE), (LONG_CUT, TWO_MORE)):
        step[:, symbol] = rest
        step[[LED, IN_OTHER], symbol] = IN_OTHER
        starts[[LED, IN_OTHER], symbol] = False
    step[:, LEAD_SPACE], step[:, LAST_WHITE], step[:, WHITE] = LED, FRESH, IN_WHITE
    starts[IN_WHITE, WHITE] = False
    # A contraction such as 's or 're takes its letters whatever follows.
    step[ONE_MORE, :], starts[ONE_MORE, :] = FRESH, False
    step[TWO_MORE, :], starts[TWO_MORE, :] = ONE_MORE, False
    step[:, END], starts[:, END] = FRESH, True
    return step, starts


STEP, STARTS = _splitter_table()


@cache
def char_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for cp in range(0x110000):
        kind = unicodedata.category(chr(cp))[0]
        if kind == "L":
            classes[cp] = LETTER
        elif kind == "N":
            classes[cp] = NUMBER
    white = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    classes[white] = WHITE
    return classes


def symbols_of(cps: np.ndarray) -> np.ndarray:
    """The splitter's input for code points, where 0x110000 closes each text."""
    end = cps >= 0x110000
    symbols = char_classes()[np.where(end, 0, cps)]
    symbols[end] = END
    following = np.append(symbols[1:], END)
    white = symbols == WHITE
    last = white & (following != WHITE) & (following != END)
    symbols[last] = LAST_WHITE
    symbols[last & (cps == 0x20)] = LEAD_SPACE
    quote = np.flatnonzero(cps == 0x27)
    if len(quote):
        padded = np.append(cps, [0, 0])
        one, two = padded[quote + 1], padded[quote + 2]
        symbols[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_CUT
        for first, second in ("re", "ve", "ll"):
            symbols[quote[(one == ord(first)) & (two == ord(second))]] = LONG_CUT
    return symbols


def piece_starts(symbols: np.ndarray) -> np.ndarray:
    """True where a piece starts, for the symbols of many texts, each closed by END.

    Every chunk is first read from all eight states at once; a prefix scan
    composes these maps and so gives each chunk's true first state.
    """
    n = len(symbols)
    rows = -(-n // CHUNK)
    grid = np.full(rows * CHUNK, END, np.uint8)
    grid[:n] = symbols
    grid = np.ascontiguousarray(grid.reshape(rows, CHUNK).T)
    flat = STEP.ravel()
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], rows, axis=1)
    for column in grid:
        maps = flat[maps.astype(np.intp) * SYMBOLS + column]
    reach = 1
    while reach < rows:
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].astype(np.intp), axis=0)
        reach *= 2
    state = np.concatenate([[FRESH], maps[FRESH, :-1]]).astype(np.intp)
    starts = np.empty((CHUNK, rows), bool)
    for i, column in enumerate(grid):
        at = state * SYMBOLS + column
        starts[i] = STARTS.ravel()[at]
        state = flat[at].astype(np.intp)
    return starts.T.ravel()[:n]


class PieceCounter:
    """Deterministic transducer from the bytes of a piece to its number of tokens.

    Every transition holds the next state and the tokens added (negative where a
    later byte joins earlier tokens).  States and transitions appear as texts
    need them.  Beyond ``max_states`` the machine starts again from its first
    state, which bounds memory and changes no count.
    """

    def __init__(self, vocab: dict[str, int], merges: list, max_states: int = 200_000):
        as_byte = byte_of_char()
        self.max_states = max_states
        self.rank, self.made_from = {}, {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            self.made_from.setdefault(vocab[left + right], (*pair, rank))
        self.child: dict[int, int] = {}
        self.token_at, self.below = [-1], [[]]
        for name, token in vocab.items():
            if token not in self.made_from and name not in as_byte:
                continue
            node = 0
            for char in name:
                key = node << 8 | as_byte[char]
                if key not in self.child:
                    self.child[key] = len(self.token_at)
                    self.below[node].append(len(self.token_at))
                    self.token_at.append(-1)
                    self.below.append([])
                node = self.child[key]
            self.token_at[node] = token
        self.left_edge = cache(lambda token: self._edge(token, 0))
        self.right_edge = cache(lambda token: self._edge(token, 1))
        self._clear()

    def _clear(self) -> None:
        self.apart, self.can_end = lru_cache(1 << 17)(self._apart), lru_cache(1 << 17)(self._can_end)
        # A state: (node of the vocabulary's trie, token before it, tokens so far) of every token that may be under way.
        self.states = [array("i", (0, -1, 0)).tobytes()]
        self.number = {self.states[0]: 0}
        self.transitions = 0
        self._resize(1 << 16)

    def _resize(self, slots: int) -> None:
        """The transitions as a hash table with open addressing, at most a quarter full."""
        old = getattr(self, "keys", None) if self.transitions else None
        kept = [] if old is None else [x[old >= 0] for x in (self.keys, self.step, self.adds)]
        self.slots = slots
        self.keys = np.full(slots, -1, np.int64)
        self.step, self.adds = np.zeros(slots, np.int32), np.zeros(slots, np.int16)
        for key, step, adds in zip(*kept):
            self._store(int(key), int(step), int(adds))

    def _store(self, key: int, step: int, adds: int) -> None:
        slot = (key * 0x9E3779B1 >> 12) & (self.slots - 1)
        while self.keys[slot] >= 0:
            slot = (slot + 1) & (self.slots - 1)
        self.keys[slot], self.step[slot], self.adds[slot] = key, step, adds

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each key, and the positions of the keys that have none."""
        slots = (keys * 0x9E3779B1 >> 12) & (self.slots - 1)
        there = self.keys[slots]
        away, absent = np.flatnonzero(there != keys), []
        while len(away):
            there = self.keys[slots[away]]
            absent.append(away[there < 0])
            away = away[(there >= 0) & (there != keys[away])]
            slots[away] = (slots[away] + 1) & (self.slots - 1)
        return slots, np.concatenate(absent) if absent else away

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts of a token that touch its left (0) or right (1) end, each with the rank of the merge that used it up."""
        parts, used = [(token, float("inf"))], float("inf")
        while token in self.made_from:
            *pair, used = self.made_from[token]
            token = pair[side]
            parts.append((token, used))
        return parts

    def _apart(self, left: int, right: int) -> bool:
        """Whether the tokens stay two tokens when their bytes are encoded together."""
        for a, a_used in self.right_edge(left):
            for b, b_used in self.left_edge(right):
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_used and rank <= b_used:
                    return False
        return True

    def _can_end(self, node: int, before: int) -> bool:
        """Whether a token below ``node`` can follow the token ``before``."""
        todo = list(self.below[node])
        while todo:
            node = todo.pop()
            if self.token_at[node] >= 0 and (before < 0 or self.apart(before, self.token_at[node])):
                return True
            todo += self.below[node]
        return False

    def _compile(self, key: int) -> None:
        """Add the transition that ``key`` names: its state, then its byte in the low eight bits."""
        under_way, last, total = [], -1, 0
        known = array("i", self.states[key >> 8])
        for i in range(0, len(known), 3):
            node, before, count = known[i : i + 3]
            node = self.child.get(node << 8 | key & 255)
            if node is None:
                continue
            token = self.token_at[node]
            if token >= 0 and last < 0 and (before < 0 or self.apart(before, token)):
                last, total = token, count + 1
            if self.can_end(node, before):
                under_way.append((node, before, count))
        state = array("i", (0, last, 0))
        for node, before, count in under_way:
            state.extend((node, before, count - total))
        state = state.tobytes()
        step = self._named(state)
        self.transitions += 1
        if self.transitions * 4 > self.slots:
            self._resize(self.slots * 4)
        self._store(key, step, total)

    def _named(self, state: bytes) -> int:
        """The number of a state, a new one if it has none."""
        if state not in self.number:
            self.number[state] = len(self.states)
            self.states.append(state)
        return self.number[state]

    def _read(self, data: bytes, start: bytes) -> int:
        """Tokens that ``data`` adds to what led to the state ``start``, byte by byte."""
        state, total, known = self._named(start), 0, {}
        for byte in data:
            if len(self.states) > self.max_states:
                here = self.states[state]
                self._clear()
                state, known = self._named(here), {}
            key = state << 8 | byte
            if key not in known:
                slots, absent = self._find(np.array([key]))
                if len(absent):
                    self._compile(key)
                    slots, _ = self._find(np.array([key]))
                known[key] = int(self.step[slots[0]]), int(self.adds[slots[0]])
            state, adds = known[key]
            total += adds
        return total

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each piece ``data[start:start + length]``.

        Pieces are read side by side while many are left, then the few long ones one by one.
        """
        if len(self.states) > self.max_states:
            self._clear()
        order = np.argsort(-lengths, kind="stable")
        at = starts[order].astype(np.int64)
        longer = len(at) - np.cumsum(np.bincount(lengths))  # pieces with more than i bytes
        state, tokens = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for i, n in enumerate(longer[:-1].tolist()):
            if n < 8 and i > 64:
                left = [self.states[x] for x in state[:n]]
                tokens[:n] += [self._read(data[a + i : a + size].tobytes(), x) for a, size, x in zip(at, lengths[order], left)]
                break
            keys = state[:n] << 8 | data[at[:n] + i]
            slots, absent = self._find(keys)
            if len(absent):
                for key in np.unique(keys[absent]).tolist():
                    self._compile(key)
                slots, _ = self._find(keys)
            tokens[:n] += self.adds[slots]
            state[:n] = self.step[slots]
        out = np.empty_like(tokens)
        out[order] = tokens
        return out


class TokenCounter:
    """Counts the tokens of texts as the byte-level BPE tokenizer in a JSON file does."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
        splits = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        if model.get("type") != "BPE" or not plain or not splits or spec.get("normalizer"):
            raise ValueError("only byte-level BPE tokenizers that neither normalise text nor add a space to it can be counted this way")
        self.pieces = PieceCounter(spec["model"]["vocab"], spec["model"]["merges"])
        added = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, added))) if added else None

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of every text."""
        total = np.zeros(len(texts), np.int64)
        parts, owner = [], []
        for i, text in enumerate(texts):
            cut = self.special.split(text) if self.special else [text]
            total[i] = len(cut) - 1
            parts += cut
            owner += [i] * len(cut)
        if not parts:
            return total
        owner = np.array(owner)
        chars = np.array([len(p) for p in parts])
        cps = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        data = np.frombuffer("".join(parts).encode("utf-8"), np.uint8)
        width = 1 + (cps > 0x7F).astype(np.int64) + (cps > 0x7FF) + (cps > 0xFFFF)
        ends = np.cumsum(chars)
        marked = np.insert(cps, ends, 0x110000)
        starts = piece_starts(symbols_of(marked))
        starts = np.flatnonzero(np.delete(starts, ends + np.arange(len(ends))))
        offsets = np.concatenate([[0], np.cumsum(width)])
        begin = offsets[starts]
        lengths = np.diff(np.append(begin, offsets[-1]))
        counts = self.pieces.count(data, begin, lengths)
        return total + np.bincount(owner[np.searchsorted(ends, starts, side="right")], counts, len(texts)).astype(np.int64)
