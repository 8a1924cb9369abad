"""Token ids of whole texts by a public tokenizer file, through a memo of words.

Text is split at ASCII white space. That is exact for tokenizers that drop white space and split
words there, as the word-level BPE file does; for such files a word has the same ids wherever it
stands, and frequent words cost one dictionary lookup.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"
#: Words whose ids a worker remembers; beyond that it starts afresh (about 90 MB).
MEMO_WORDS = 500_000
#: Marks that a word may end in; they are tokens of their own.
_TRAILING = ",.!?;:*#$%&|"


def tokenizer_path(path: str | None = None, name: str = WORD_BPE) -> str:
    """The tokenizer file: ``path`` itself, or ``name`` in the folder of TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Maps a word to its ids, packed as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.table = self._letter_table()
        self.plain = re.compile(f"[{''.join(map(chr, self.table))}]+").fullmatch if self.table else lambda word: None
        self.apart = bool(self.table) and all(
            len(self.tokenizer.pre_tokenizer.pre_tokenize_str("a" + mark * 2)) == 2 for mark in _TRAILING
        )

    def _letter_table(self) -> dict[int, str]:
        """What the steps before the model make of each Latin letter.

        Empty if they don't keep letters together. Letters below U+0300 never combine with each other, so
        a word of such letters can be translated by this table and go straight to the model.
        """
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not (normal and split):
            return {}
        folded = {c: normal.normalize_str(chr(c)) for c in range(65, 0x300) if chr(c).isalpha()}
        table = {c: made[0][0] for c, f in folded.items() if len(f) == 1 and len(made := split.pre_tokenize_str(f)) == 1}
        whole = split.pre_tokenize_str("".join(folded[c] for c in table))
        return table if [w for w, _ in whole] == ["".join(table.values())] else {}

    def encode(self, text: str) -> bytes:
        """Ids as the tokenizer itself gives them."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        text = word.decode()
        if self.plain(text):
            ids = array("I", [t.id for t in self.model.tokenize(text.translate(self.table))]).tobytes()
        elif self.apart and text[-1] in _TRAILING and self.plain(core := text.rstrip(_TRAILING)):
            ids = self[core.encode()] + self[text[len(core):].encode()]
        else:
            ids = self.encode(text)
        self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One memo for each worker process and file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(path)
