"""Token ids of whole texts under a vocabulary file, fast enough for a corpus.

The tokenizer treats each run of letters, digit and run of other signs on its
own, so a text's ids are those of its pieces in order, and a piece that was seen
before costs one lookup.
"""

from __future__ import annotations

import re
import sys
from array import array

from tokenizers import Tokenizer

# Texts of white space, other ASCII signs and the composed Latin-1 letters are
# split here. The last pattern finds what makes a text different.
LETTERS = "a-zß-öø-ÿ"
PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9 \\t-\\r]+")
UNUSUAL = re.compile(r"[^\t-\r -~À-ÖØ-öø-ÿ]|<\|")
PIECES_KEPT = 600_000


def little_endian(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class WordTokenizer:
    """Ids of texts under a tokenizer that lower-cases, drops white space and
    splits the rest into runs of letters, single digits and runs of other signs.

    Texts with any other characters, or the sign that begins a special token, go
    through the tokenizer word by word. The memory starts anew when full.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str | bytes, bytes] = {}
        signs = [chr(c) for c in (*range(33, 127), *range(192, 256))]
        self.spelled = {ord(s): self.tokenizer.pre_tokenizer.pre_tokenize_str(s)[0][0] for s in signs}

    def ids(self, data: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > PIECES_KEPT:
            self.known.clear()
        known, text = self.known, data.decode(errors="replace")
        if UNUSUAL.search(text):
            parts: list = data.split()
            for word in set(parts).difference(known):
                found = self.tokenizer.encode(word.decode(errors="replace"), add_special_tokens=False)
                known[word] = little_endian(found.ids)
        else:
            parts = PIECE.findall(text.lower())
            tokenize = self.tokenizer.model.tokenize
            for piece in set(parts).difference(known):
                known[piece] = little_endian([t.id for t in tokenize(piece.translate(self.spelled))])
        return b"".join(map(known.__getitem__, parts))
