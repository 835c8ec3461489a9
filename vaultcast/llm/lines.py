"""Lines of documents as arrays of hashes, for operators that compare lines across documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column

from vaultcast.llm.text_arrays import LOWER, NOT_SPACE, Sequence64, Texts, byte_sequence

#: Near copies have a smaller share of words outside the lines that they share, and at least so many words in them.
MIN_OWN_SHARE, MIN_COPIED_WORDS = 0.15, 60


def is_copy(n_words: Column, shared_words: Column) -> Column:
    """Whether a text is a copy of others, not a page of its own with the boilerplate of its site.

    Both have most of their words in shared lines. But menus and notices are short, and an article that
    others repeat is not. A text without any word of its own is a copy of any length.
    """
    own = n_words - shared_words
    return (own <= 0) | ((own < MIN_OWN_SHARE * n_words) & (shared_words >= MIN_COPIED_WORDS))


class Lines:
    """Lines with at least one word, over all texts of a slice.

    ``rows`` has the index of each line's text, ``numbers`` its place among the lines of
    that text (split at line breaks, from 0), ``n_words`` its words, and ``hashes`` a hash of its
    words that ignores the case of ASCII letters and the width of white space.
    """

    def __init__(self, texts: Texts):
        is_word = NOT_SPACE[texts.bytes]
        word_starts, word_ends = texts.spans(is_word)
        breaks = texts.bytes == 10
        self.starts, self.ends = texts.spans(~breaks)
        first = np.searchsorted(word_starts, self.starts)
        last = np.searchsorted(word_starts, self.ends)
        full = last > first
        self.starts, self.ends = self.starts[full], self.ends[full]
        self.rows = texts.rows(self.starts)
        before = np.concatenate(([0], np.cumsum(breaks)))
        self.numbers = before[self.starts] - before[texts.offsets[self.rows]]
        self.n_words = (last - first)[full]
        words = byte_sequence(LOWER[texts.bytes]).hashes(word_starts, word_ends)
        self.hashes = Sequence64(words).hashes(first[full], last[full])
