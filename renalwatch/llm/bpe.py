"""Byte-level BPE encoding and decoding with a trie of distinct words."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from os.path import commonprefix
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level vocabularies of this kind cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{LN}]+|\s+(?!\S)|\s+"
#: Letters and digits that the pattern module knows from Unicode 17; the vocabularies' own splitter ends at Unicode 16.
NEWER = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    "\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    "\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
#: A border that always parts two words, so that a long text can be encoded piece by piece.
BORDER = regex.compile(r"(?<=\S) (?=\S)")
PIECE_CHARS = 1 << 16
#: New words are encoded together for so many characters of text; encoded words are kept until they take so much memory.
TOGETHER_CHARS = 1 << 18
KEPT_BYTES = 24_000_000
KEPT_PAIRS = 200_000


def _split(letters: str, digits: str, both: str) -> str:
    return WORDS.replace("{LN}", both).replace("{L}", letters).replace("{N}", digits)


class Splitter:
    """Cuts texts into words. Most texts need only the fast pattern for ASCII."""

    def __init__(self) -> None:
        self.ascii = re.compile(_split("[A-Za-z]", "[0-9]", "A-Za-z0-9"), re.ASCII)
        self.all = regex.compile(_split(r"\p{L}", r"\p{N}", r"\p{L}\p{N}"))
        self.newer = re.compile(f"[{NEWER}]")
        known = [rf"[\p{{{kind}}}--[{NEWER}]]" for kind in "LN"]
        other = rf"[[^\s\p{{L}}\p{{N}}]||[{NEWER}]]"
        self.exact = regex.compile(WORDS.replace(r"[^\s{LN}]", other).replace("{L}", known[0]).replace("{N}", known[1]), regex.V1)

    def words(self, text: str) -> list[str]:
        if text.isascii():
            return self.ascii.findall(text)
        return (self.exact if max(text) >= "\u0558" and self.newer.search(text) else self.all).findall(text)


class Vocabulary:
    """Tokens and merges of a ``tokenizer.json`` file, as lists by token id.

    Such files write each byte as one visible character: printable Latin-1
    characters stand for themselves, the other bytes for code points from
    256 on. ``halves`` are the two tokens that a token is merged from, as one
    number, and ``made_at`` is the rank of that merge (-1 for single bytes).
    """

    def __init__(self, source: str) -> None:
        content = json.loads(source)
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        tokens = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        size = max([*tokens.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for token, i in tokens.items():
            if token not in self.special:
                self.bytes_of[i] = bytes(map(byte_of.__getitem__, token))
        self.plain = [i for t, i in tokens.items() if t not in self.special]
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.merge_rank: dict[int, int] = {}
        self.made_at, self.halves = [-1] * size, [0] * size
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            made, halves = tokens[left + right], tokens[left] << 32 | tokens[right]
            self.merge_rank[halves] = rank
            if self.made_at[made] < 0:
                self.halves[made], self.made_at[made] = halves, rank


class WordTrie:
    """Encodes distinct words, sharing the work of equal beginnings.

    Every beginning of a word has one last token: the token that ends its
    encoding. It follows from the last token of the shorter beginning in
    front of it, since an encoding is right exactly when each two adjacent
    tokens would stay apart on their own. Beginnings are the nodes of a trie.
    Words in order of their bytes visit it depth first, so the last tokens
    along one path are all it has to keep, and each is worked out once for
    all words below it.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.merge_rank, self.made_at, self.halves = vocabulary.merge_rank, vocabulary.made_at, vocabulary.halves
        self.size_of = [len(b) for b in vocabulary.bytes_of]
        self.apart: dict[int, bool] = {}
        self.ending = self._whole_tokens(vocabulary)

    def _stay_apart(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge ranked before ``before`` crosses the border of two adjacent tokens.

        Undoes the merges that made the two tokens, latest first, and looks
        at the pair that met at the border meanwhile. Of equal merges the
        left one comes first.
        """
        made_at, halves, merge_rank = self.made_at, self.halves, self.merge_rank
        left_until = right_until = before
        while True:
            rank = merge_rank.get(left << 32 | right)
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            if made_at[left] > made_at[right]:
                left_until = made_at[left]
                left = halves[left] & 0xFFFFFFFF
            elif made_at[right] >= 0:
                right_until = made_at[right]
                right = halves[right] >> 32
            else:
                return True

    def _whole_tokens(self, vocabulary: Vocabulary) -> dict[bytes, int]:
        """Tokens whose own bytes are encoded as that token, by their bytes.

        Endings of tokens that are no such token themselves map to -1, so a
        search for the last token knows when no longer one can match.
        """
        whole = [False] * len(vocabulary.bytes_of)
        for token in sorted(vocabulary.plain, key=self.made_at.__getitem__):
            left, right = self.halves[token] >> 32, self.halves[token] & 0xFFFFFFFF
            whole[token] = self.made_at[token] < 0 or (
                whole[left] and whole[right] and self._stay_apart(left, right, before=self.made_at[token])
            )
        tokens = {vocabulary.bytes_of[t]: t for t in vocabulary.plain if whole[t]}
        return {b[i:]: -1 for b in tokens for i in range(1, len(b))} | tokens

    def _follow(self, word: bytes, last: list[int]) -> None:
        """Add the last token of each further beginning of ``word`` to those in ``last``."""
        ending, apart = self.ending, self.apart
        for end in range(len(last), len(word) + 1):
            for start in range(end - 1, -1, -1):
                token = ending.get(word[start:end])
                if token is None:
                    raise ValueError("the vocabulary lacks a byte")
                if token < 0:
                    continue
                if start == 0:
                    break
                pair = last[start] << 32 | token
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self._stay_apart(last[start], token)
                if fits:
                    break
            last.append(token)

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each of the distinct words with its tokens, in depth-first order."""
        path, last = b"", [-1]  # the node reached, and the last token of every node on the way
        for word in sorted(words):
            shared = 1
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[shared:]
            self._follow(word, last)
            path = word
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end -= self.size_of[last[end]]
            yield word, tokens[::-1]


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PIECE_CHARS and (border := BORDER.search(text, start + PIECE_CHARS)):
        yield text[start : border.start()]
        start = border.start()
    yield text[start:]


class Encoder:
    """Texts to packed token ids, word by word."""

    def __init__(self, trie: WordTrie, special: dict[str, int]) -> None:
        self.trie = trie
        self.splitter = Splitter()
        self.special = {t: pack("<I", i) for t, i in special.items()}
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.cut = regex.compile(f"({'|'.join(names)})") if names else None
        #: Encoded words in use, and those of the time before, which are taken over when they come up again.
        self.packed, self.older = dict(self.special), {}
        self.kept = 0

    def _words(self, text: str) -> Iterator[list[str]]:
        """The words of a text in lists of bounded size, special tokens on their own."""
        for i, part in enumerate(self.cut.split(text) if self.cut else [text]):
            if i % 2:
                yield [part]
            else:
                yield from map(self.splitter.words, _pieces(part))

    def _learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet."""
        if self.kept > KEPT_BYTES:
            self.packed, self.older = dict(self.special), self.packed
            self.kept = 0
        if len(self.trie.apart) > KEPT_PAIRS:
            self.trie.apart.clear()
        new = words.difference(self.packed)
        for word in new.intersection(self.older):
            self.packed[word] = self.older[word]
            self.kept += 200 + len(word)
        for word, tokens in self.trie.encode(w.encode() for w in new.difference(self.older)):
            self.packed[word.decode()] = pack("<%dI" % len(tokens), *tokens)
            self.kept += 200 + len(word) + 4 * len(tokens)

    def encode(self, texts: Iterable[str]) -> pa.Array:
        ids, ends = bytearray(), [0]
        waiting: list[list[str] | None] = []  # None ends a text
        size = 0

        def write() -> None:
            self._learn(set().union(*filter(None, waiting)))
            for words in waiting:
                if words is None:
                    ends.append(len(ids))
                else:
                    ids.extend(b"".join(map(self.packed.__getitem__, words)))
            waiting.clear()

        for text in texts:
            for words in self._words(text):
                waiting.append(words)
                size += sum(map(len, words))
                if size > TOGETHER_CHARS:
                    write()
                    size = 0
            waiting.append(None)
        write()
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(np.array(ends, "<i4")), pa.py_buffer(ids)])


def _read(vocabulary_path: str) -> Vocabulary:
    with open(vocabulary_path, encoding="utf-8") as f:
        return Vocabulary(f.read())


def encoded(text: Column, vocabulary_path: str) -> Column:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers.

    NULL is encoded as an empty text. Special tokens written out in a text
    become their ids. The vocabulary is a byte-level BPE ``tokenizer.json``,
    read where the job is started; its tables are sent along with the function.
    """
    vocabulary = _read(vocabulary_path)
    trie, special = WordTrie(vocabulary), vocabulary.special

    @F.arrow_udf("binary")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(trie, special)
        for texts in batches:
            yield encoder.encode(t.as_py() or "" for t in texts)

    return of_batches(text)


def decoded(ids: Column, vocabulary_path: str) -> Column:
    """Text of packed token ids, special tokens written out; NULL gives an empty text.

    Bytes that form no character (ids cut within one) become U+FFFD.
    """
    bytes_of = _read(vocabulary_path).bytes_of

    @F.arrow_udf("string")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def text_of(packed: bytes) -> str:
            parts = (np.frombuffer(packed[i : i + PIECE_CHARS], "<u4").tolist() for i in range(0, len(packed), PIECE_CHARS))
            return b"".join(b"".join(map(bytes_of.__getitem__, ids)) for ids in parts).decode(errors="replace")

        for packed in batches:
            yield pa.array((text_of(p.as_py() or b"") for p in packed), pa.string())

    return of_batches(ids)
