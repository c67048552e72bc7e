"""Splitting many texts into words at once, each distinct word once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def coded_words(texts: pa.Array, separator: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the number of each word in reading order, and words per text.

    ``separator`` is the pattern of what lies between words.
    """
    lists = pc.split_pattern_regex(texts, separator)
    words = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return distinct, codes[full], np.bincount(owner[full], minlength=len(texts))
