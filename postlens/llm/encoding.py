"""Token ids of whole texts, encoding each distinct word once per worker.

Words of a text corpus repeat far more than they differ, and byte-pair
tokenizers never join tokens across the white space before a word.  So the
tokenizer encodes each word with the white space before it once, and a text's
ids are looked up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.llm.transducer import byte_of_char

CUT = "\x00"
WHITE = r"[\t-\r\x{85}\p{Z}]"


def batches_of(texts: pa.Array, max_bytes: int = 8_000_000) -> list[pa.Array]:
    """Consecutive slices of ``texts`` of about ``max_bytes``, at least one text each."""
    if not len(texts):
        return []
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // max_bytes)) + 1
    return [texts.slice(a, b - a) for a, b in zip([0, *cuts], [*cuts, len(texts)])]


def plain_strings(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array of strings in which null texts are empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return pc.fill_null(texts.cast(pa.large_string()), "")


class PlainWords:
    """Ids of plain words, letters with closing punctuation, by a bare byte-pair encoder.

    Normalising and splitting cost the tokenizer library most of its time, and
    for these words both are trivial.  The encoder holds the same merges, so it
    gives the same ids.  ``made`` builds it for the two kinds of tokenizer it
    knows: those that keep a word's leading space, and those that lower-case
    words and mark their ends.
    """

    SHAPE = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*$%&()-]*)")
    END = b"\xff"  # never occurs in UTF-8

    def __init__(self, vocab: dict[str, int], merges: list, ends_marked: bool):
        import tiktoken

        as_byte, self.ends_marked = byte_of_char(), ends_marked

        def raw(name: str) -> bytes:
            ended = ends_marked and name.endswith("</w>")
            return bytes(as_byte[c] for c in (name[:-4] if ended else name)) + self.END * ended

        order = list(as_byte) + [c + "</w>" for c in as_byte] * ends_marked
        order += ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
        self.id_of = np.array([vocab[name] for name in order])
        ranks = {raw(name): rank for rank, name in enumerate(order)}
        self.encode = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece

    @classmethod
    def made(cls, spec: dict) -> PlainWords | None:
        model, parts = spec["model"], json.dumps([spec.get("normalizer"), spec.get("pre_tokenizer")])
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("ignore_merges") or "ByteLevel" not in parts:
            return None
        keeps_space = spec.get("normalizer") is None and '"use_regex": true' in parts and '"add_prefix_space": false' in parts
        lowers = '"Lowercase"' in parts and r"[\\p{L}]+" in parts and model.get("end_of_word_suffix") == "</w>"
        return cls(model["vocab"], model["merges"], lowers) if keeps_space or lowers else None

    def ids(self, word: str) -> list[int] | None:
        """Ranks of the word's tokens, or None if it isn't a plain word."""
        shape = self.SHAPE.fullmatch(word)
        if not shape:
            return None
        space, letters, marks = shape.groups()
        if self.ends_marked:
            found = self.encode(letters.lower().encode() + self.END)
            return found + self.encode(marks.encode() + self.END) if marks else found
        found = self.encode((" " * (space == " ") + letters).encode())
        found = self.encode(b"\n") + found if space == "\n" else found
        return found + self.encode(marks.encode()) if marks else found


class WordEncoder:
    """Ids of texts as ``tokenizers`` gives them without added special tokens.

    ``max_ids`` bounds the remembered ids; beyond it the memory starts afresh.
    """

    def __init__(self, tokenizer_json: str, max_ids: int = 4_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.plain = PlainWords.made(json.loads(tokenizer_json))
        self.max_ids = max_ids
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(1 << 16, np.uint32), np.zeros(1 << 14, np.int64)
        self.used = 0

    def _learn(self, words: list[str]) -> None:
        """Encode new words and keep their ids one after another."""
        found = [self.plain.ids(w) for w in words] if self.plain else [None] * len(words)
        plain = np.array([x is not None for x in found])
        rest = np.flatnonzero(~plain).tolist()
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            found[i] = e.ids
        ends = self.used + np.cumsum([len(x) for x in found])
        first, self.used = len(self.known), int(ends[-1])
        if self.used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), self.used - len(self.ids)), np.uint32)])
        if first + len(words) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(max(len(self.ends), len(words) + 1), np.int64)])
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        if self.plain:
            by_word = np.repeat(plain, [len(x) for x in found])
            ids[by_word] = self.plain.id_of[ids[by_word]]
        self.ids[ends[0] - len(found[0]) : self.used] = ids
        self.ends[first + 1 : first + 1 + len(words)] = ends
        self.known.update(zip(words, range(first, first + len(words))))

    def _cut(self, texts: pa.Array) -> pa.Array:
        """Each text as a list of words, every word with the white space before it."""
        runs = pc.match_substring_regex(texts, WHITE + "{2}|[\x00\x0b-\r\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{3000}]")
        if pc.any(runs).as_py():
            texts = pc.replace_substring_regex(texts, f"({WHITE}+)", CUT + r"\1")
        else:
            for white in " \n\t":
                texts = pc.replace_substring(texts, white, CUT + white)
        return pc.split_pattern(texts, CUT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if self.used > self.max_ids:
            self._forget()
        odd = pc.match_substring(texts, CUT)  # the mark itself occurs: encode these texts whole
        whole = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        words = self._cut(pc.if_else(odd, "", texts))
        per_text = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        word = number[coded.indices.to_numpy()]
        begin = self.ends[word]
        sizes = self.ends[word + 1] - begin
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begin - total[:-1], sizes) + np.arange(total[-1])]
        text_ends = total[np.cumsum(per_text)]
        counts = np.diff(text_ends, prepend=0)
        if len(whole):
            parts = np.split(ids, text_ends[:-1])
            for i in whole:
                parts[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
        return ids, counts


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder for a tokenizer, kept between tasks."""
    return WordEncoder(tokenizer_json)


def id_width(tokenizer_json: str) -> str:
    """The smallest numpy type that holds every id of the tokenizer."""
    spec = json.loads(tokenizer_json)
    highest = max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec.get("added_tokens", []))])
    return "<u2" if highest < 1 << 16 else "<u4"


def encoded_lists(texts: pa.Array, tokenizer_json: str, end_id: int) -> Iterator[np.ndarray]:
    """The ids of each text, closed by ``end_id``."""
    encoder = word_encoder(tokenizer_json)
    for part in batches_of(texts):
        ids, counts = encoder.encode(part)
        for own in np.split(ids, np.cumsum(counts)[:-1]):
            yield np.append(own, np.uint32(end_id))
