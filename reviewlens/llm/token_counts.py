"""Exact token counts at every prefix of a text, for a SentencePiece BPE model.

The count at a prefix follows from shorter prefixes. The encoding of a prefix
ends in exactly one piece ``t``; before it stands the encoding of the prefix
without ``t``, whose last piece must be one that the merges would leave apart
from ``t``. So one pass over a text fills a table with the count at every
prefix, and truncation or budget questions only read that table.

Merges never join a character with a space after it, so the table of a text is
made of the tables of its words, and those are kept for words seen before.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_RUNS = re.compile(" +[^ ]*")
_WORD_CHARS_KEPT = 64


class PrefixCounter(dict):
    """Maps a word to the bytes of its uint32 counts: after its leading space, then after each character.

    At most ``max_words`` tables are kept; the memory in use is then released and filling starts anew.
    """

    def __init__(self, model_file: str, max_words: int = 600_000):
        import ahocorasick
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.max_words = max_words
        sp = self.model
        usable = [i for i in range(sp.get_piece_size())
                  if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.pieces = {sp.id_to_piece(i) for i in usable}
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("the model has pieces that reach over a space")
        self.endings_at = ahocorasick.Automaton()  # all pieces that end at each character of a text, longest first
        for piece in self.pieces:
            self.endings_at.add_word(piece, (len(piece), piece))
        self.endings_at.make_automaton()
        # Marks that no piece has after a letter: what follows from there on is encoded apart from the letters.
        crossed = {b for piece in self.pieces for a, b in zip(piece, piece[1:]) if a.isalpha()}
        marks = "".join(c for c in string.punctuation if c not in crossed)
        self.closing = re.compile(rf"(?<=[^\W\d_])[{re.escape(marks)}]") if marks else re.compile(r"(?!)")
        self.endings: dict[str, np.ndarray] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the merges leave ``left`` and ``right`` as two pieces, or make ``right`` when nothing is on its left.

        A line break before them keeps out the leading space.
        """
        if len(self.apart) >= 4 * self.max_words:
            self.apart.clear()
        got = self.model.encode("\n" + (left + right).replace(SPACE, " "), out_type=str)
        found = self.apart[left, right] = got[-2:] == [left, right] if left else got[-1:] == [right]
        return found

    def counts(self, text: str) -> np.ndarray:
        """Counts at the prefixes of 1, 2, ... characters of ``text``, in which spaces are written as the model writes them."""
        count, last, done = [0], [""], 0
        known = self.apart.get
        for at, (length, piece) in self.endings_at.iter(text):
            if at < done:  # a longer piece ends here already
                continue
            if at > done:
                self.spell(text[done:at], count, last)
                done = at
            left = last[at + 1 - length]
            apart = known((left, piece))
            if apart or apart is None and self.stay_apart(left, piece):
                count.append(count[at + 1 - length] + 1)
                last.append(piece)
                done += 1
        self.spell(text[done:], count, last)
        return np.array(count[1:], dtype="<u4")

    @staticmethod
    def spell(chars: str, count: list[int], last: list[str]) -> None:
        """Go on with characters that no piece ends with: they are written as their bytes."""
        for char in chars:
            count.append(count[-1] + len(char.encode("utf-8", "replace")))
            last.append("")

    def ending(self, text: str) -> np.ndarray:
        """Counts at the prefixes of what follows the letters of a word."""
        found = self.endings.get(text)
        if found is None:
            if len(self.endings) >= self.max_words // 4:
                self.endings.clear()
            found = self.counts(text.replace(" ", SPACE))
            if len(text) <= _WORD_CHARS_KEPT:
                self.endings[text] = found
        return found

    def __missing__(self, word: str) -> bytes:
        mark = self.closing.search(word)
        if mark:
            start = np.frombuffer(self[word[:mark.start()]], dtype="<u4")
            table = start.tobytes() + (self.ending(word[mark.start():]) + start[-1]).tobytes()
        else:
            table = self.counts(SPACE + word.replace(" ", SPACE)).tobytes()
        if len(word) <= _WORD_CHARS_KEPT:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = table
        return table

    def table(self, text: str) -> np.ndarray:
        """The token count at every prefix: entry ``i`` belongs to ``text[:i + 1]``."""
        if not text:
            return np.zeros(0, dtype=np.int64)
        if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            words = [w[1:] for w in _RUNS.findall(" " + text.replace(SPACE, " "))]
        else:
            words = text.split(" ")
        inside = np.frombuffer(b"".join(map(self.__getitem__, words)), dtype="<u4")
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        before = np.cumsum(inside[np.cumsum(sizes) - 1], dtype=np.int64)
        before = np.concatenate(([0], before[:-1]))
        return (inside + np.repeat(before, sizes))[1:]


@lru_cache(maxsize=2)
def counter(model_file: str) -> PrefixCounter:
    """One counter for each Python worker and model."""
    return PrefixCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, budget: int = 4096, text_col: str = "text") -> DataFrame:
    """Add to every row the size of its text in bytes and tokens, and how much of it a token budget holds.

    Adds ``n_bytes``, ``n_tokens`` (without begin or end tokens), ``over_limit``
    (more than ``budget`` tokens) and ``fit_chars``, the length of the longest
    prefix that encodes to at most ``budget`` tokens. A null text counts as
    empty: 0 bytes, 0 tokens. Columns of ``docs`` with these names are replaced;
    repeated rows are counted each. ``model_file`` must be readable on every executor.
    """

    @F.pandas_udf("n_tokens long, fit_chars long")
    def read_off(texts: pd.Series) -> pd.DataFrame:
        tables = counter(model_file)
        totals, fits = [], []
        for text in texts:
            table = tables.table(text or "")
            total = int(table[-1]) if len(table) else 0
            totals.append(total)
            fits.append(len(table) if total <= budget else int(np.flatnonzero(table <= budget)[-1]) + 1 if table.min() <= budget else 0)
        return pd.DataFrame({"n_tokens": totals, "fit_chars": fits}, dtype="int64")

    added = ["n_bytes", "n_tokens", "over_limit", "fit_chars"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    counted = docs.select(*kept, F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                          read_off(F.col(text_col)).alias("__read"))
    return counted.select(*kept, "n_bytes", "__read.n_tokens",
                          (F.col("__read.n_tokens") > budget).alias("over_limit"), "__read.fit_chars")
