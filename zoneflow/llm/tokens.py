"""Token ids of whole texts by a public tokenizer file, in batches of their distinct words.

Corpora repeat their words, and the supported tokenizers never let a token
reach across white space except for one leading space.  So a text is cut at
its spaces, each distinct piece is encoded once, and the ids are joined.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable

from zoneflow.llm.words import worker_table

_KNOWN_BYTES = (64 << 20, 112 << 20)  # of pieces and of words kept in a task
_LONG = 200  # letters; longer ones are not kept
_SPACE = r"\t-\r \x85\xa0  -     　"
#: White space that may join with its neighbours into one token.
_RUNS = re.compile(rf"[{_SPACE}]{{2}}|[\t\x0b-\r\x85\xa0  -     　]")
_PIECE = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: A plain word and the punctuation after it, which these tokenizers encode apart.
_LETTERS = "".join(chr(c) for c in range(0x41, 0x100) if chr(c).isalpha() and c not in (0xAA, 0xB5, 0xBA))
_WORD = re.compile(rf"([ \n]?)([{_LETTERS}]+)([.,;:!?#*$%&|<>)\]]*)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in a folder, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Codec:
    """Encodes batches of texts; keeps the ids of pieces met before, up to a bound in bytes.

    ``path`` names a ``tokenizers`` JSON file with a byte-pair model that
    splits at white space and between letters and punctuation.  Special tokens
    are never added; their strings inside a text are encoded as the file says.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._spaced = self._ids([" a"]) != self._ids(["a"])
        self._folds = self._ids(["A"]) == self._ids(["a"])
        self._special = [t.content.lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        written = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._written = {ord(c): written(c)[0][0] for c in _LETTERS + " "}  # as the model spells their bytes
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._sizes = [0, 0]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _split(self, text: str) -> list[str]:
        if not self._spaced:
            if self._folds and text.isascii():
                lower = text.lower()
                # Special strings are found before letters are folded, so their case counts.
                text = text if any(x in lower for x in self._special) else lower
            return text.replace("\n", " ").split(" ")
        if _RUNS.search(text):
            return _PIECE.findall(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return [first, *[x if x[:1] == "\n" else " " + x for x in rest]]

    def _learn(self, pieces: set[str]) -> tuple[Iterable[str], Iterable[str]]:
        """Encode new pieces: each distinct plain word, ending or other piece once.  Returns new pieces and words."""
        for i, known in enumerate((self._pieces, self._words)):
            if self._sizes[i] > _KNOWN_BYTES[i]:
                known.clear()
                self._sizes[i] = 0
        # Parallel lists rather than tuples: the garbage collector need not follow a million of them.
        names, leads, cores, tails = [], [], [], []
        plain, other = set(), set()
        for piece in pieces.difference(self._pieces):
            m = _WORD.fullmatch(piece)
            if m:
                lead, core, tail = m.groups()
                core = core.lower() if self._folds else core
                if lead == " " and self._spaced:
                    lead, core = "", " " + core
                plain.add(core)
            else:
                lead, core, tail = "", piece, ""
                other.add(core)
            names.append(piece)
            leads.append(lead)
            cores.append(core)
            tails.append(tail)
        words = self._words
        new = other.union(plain, leads, tails).difference(words)
        other = list(other.union(leads, tails).difference(words))
        words.update(zip(other, self._ids(other)))
        # A word of Latin letters is one unit of the byte-pair model, which is asked directly: half the time.
        tokenize = self._tokenizer.model.tokenize
        for core in plain.difference(words):
            words[core] = array("I", [t.id for t in tokenize(core.translate(self._written))]).tobytes()
        self._pieces.update((name, words[lead] + words[core] + words[tail])
                            for name, lead, core, tail in zip(names, leads, cores, tails))
        return names, new

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for a null text."""
        split = [self._split(x) if x else [] for x in texts]
        new = self._learn(set().union(*split))
        found = [b"".join(map(self._pieces.__getitem__, x)) for x in split]
        for i, known in enumerate((self._pieces, self._words)):
            self._sizes[i] += _settle(known, new[i])
        return found


def _settle(known: dict[str, bytes], new: Iterable[str]) -> int:
    """Forget new entries that are long, and return about how many bytes the others take."""
    size = 0
    for name in new:
        if len(name) > _LONG:
            del known[name]
        else:
            size += 180 + len(name) + len(known[name])
    return size


def codec(path: str) -> Codec:
    """This worker's codec of a tokenizer file."""
    return worker_table(Codec, path)


def byte_batches(texts: list[str | None], most: int = 4 << 20):
    """Ranges of consecutive texts that hold about ``most`` characters, at least one text each."""
    start = size = 0
    for i, x in enumerate(texts):
        if size and size + len(x or "") > most:
            yield start, i
            start, size = i, 0
        size += len(x or "")
    if start < len(texts):
        yield start, len(texts)
