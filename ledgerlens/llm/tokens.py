"""Token ids of whole texts, through a cache of short chunks.

Byte-level BPE cuts a text into words before it merges symbols, and always
cuts before the last white-space character of a run.  A text is therefore
the concatenation of chunks that each start with one space or line break,
and the encoding of a frequent chunk is looked up instead of being computed
again.  Texts with longer runs of white space, where a cut could fall inside
a run, are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Iterator
from itertools import compress, pairwise
from operator import itemgetter, not_

# Spark runs one task per core, so the library must not start threads of its own.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

from ledgerlens.llm.batches import remembered

# Chunks in one generation of a Python worker's cache.  A full generation is kept until the next
# one is full, and chunks still in use move on, so the cache holds at most twice as many (250 MB).
CACHE_CHUNKS = 600_000
MARKS = [".", ",", ";", ":", "!", "?"]
# A space and a line break at the start of a token, as byte-level vocabularies write them.
LEADS = "\u0120\u010a"
# New chunks that are encoded as one text.
JOINED_CHUNKS = 2_000
Encode = Callable[[list[str]], list[bytes]]


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


BYTE_CHARACTERS = "".join(c for c, _ in sorted(byte_alphabet().items(), key=itemgetter(1)))


class ChunkCache:
    """Encodes texts to little-endian 32-bit ids; ``encode_many`` does the real encoding.

    ``encode_chunks`` does the same for chunks that start with one space or line break and hold
    no other; it may join them, because the encoding of such chunks does not depend on what is around.
    ``added`` are the tokens that are found in a text before it is cut into words.
    """

    def __init__(self, encode_many: Encode, encode_chunks: Encode | None = None, added: Iterable[str] = ()):
        self.encode_many = encode_many
        self.encode_chunks = encode_chunks or encode_many
        self.marks = dict(zip(MARKS, encode_many(MARKS), strict=True))
        self.chunks: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        # A run of white space is cut in another way where no word follows it.
        no_word = "|".join([r"\s", r"\Z", *map(re.escape, added)])
        self.starts_inside_run = re.compile(rf"\n?+(?:{no_word})").match
        self.has_long_run = re.compile(rf"\s\s(?:{no_word})").search

    def recall(self, missing: list[str]) -> list[str]:
        """Move chunks from the earlier generation of the cache to this one; returns the others."""
        ids = list(map(self.earlier.get, missing))
        self.chunks.update(compress(zip(missing, ids, strict=True), ids))
        return list(compress(missing, map(not_, ids)))

    def learn(self, missing: list[str]) -> None:
        """Add chunks to the cache, from its earlier generation or by encoding them."""
        known, marks = self.chunks, self.marks
        missing = self.recall(missing)
        # A letter and one mark at the end are always cut apart.
        marked = {c: c[:-1] for c in missing if c[-1] in marks and c[-2:-1].isalpha()}
        new = self.recall(list({c for c in map(marked.get, missing, missing) if c not in known}))
        led = [c if c[0] == "\n" else " " + c for c in new]
        known.update(zip(new, self.encode_chunks(led), strict=True))
        known.update((c, known[stem] + marks[c[-1]]) for c, stem in marked.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.chunks) > CACHE_CHUNKS:
            self.earlier, self.chunks = self.chunks, {}
        # A chunk led by a space is kept without it; one led by a line break keeps the break.
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " \n"), " ")
        bounds, parts = split.offsets.to_numpy(), split.values
        is_head = np.zeros(len(parts), bool)
        is_head[bounds[:-1]] = True
        heads = parts.filter(pa.array(is_head)).to_pylist()
        # Each distinct chunk is looked up once; ``piece`` says which one stands at each place.
        coded = parts.filter(pa.array(~is_head)).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        piece = np.empty(len(parts), np.int64)
        piece[~is_head] = coded.indices.to_numpy()
        piece[is_head] = len(distinct) + np.arange(len(texts))

        found = list(map(self.chunks.get, distinct))
        gaps = [i for i, ids in enumerate(found) if ids is None]
        # Never in the cache, because texts with long runs of white space are encoded whole.
        doubtful = [i for i in gaps if self.starts_inside_run(distinct[i])]
        if doubtful:
            places = np.flatnonzero(np.isin(piece, doubtful))
            for i in np.unique(np.searchsorted(bounds, places, side="right") - 1).tolist():
                if self.has_long_run(texts[i]):
                    heads[i] = texts[i]
                    piece[bounds[i] + 1 : bounds[i + 1]] = len(distinct) + len(texts)
            led = [distinct[i] if distinct[i][:1] == "\n" else " " + distinct[i] for i in doubtful]
            for i, ids in zip(doubtful, self.encode_many(led), strict=True):
                found[i] = ids
            gaps = [i for i in gaps if found[i] is None]
        new = [distinct[i] for i in gaps]
        self.learn(new)
        for i, chunk in zip(gaps, new, strict=True):
            found[i] = self.chunks[chunk]
        return joined([*found, *self.encode_many(heads), b""], piece, bounds)


def joined(pieces: list[bytes], order: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The ids of ``pieces`` in the given order, cut before the places in ``bounds``."""
    ids = np.frombuffer(b"".join(pieces), "<u4")
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
    starts = np.cumsum(sizes) - sizes
    n = sizes[order]
    ends = np.concatenate([[0], np.cumsum(n)])
    flat = ids[np.repeat(starts[order] - ends[:-1], n) + np.arange(ends[-1])]
    cuts = ends[bounds].tolist()
    return [flat[a:b].tobytes() for a, b in pairwise(cuts)]


def is_plain_word(chunk: str) -> bool:
    """True for a space and letters only, of alphabets that every Unicode version knows alike."""
    word = chunk[1:]
    return word.isalpha() and chunk[0] == " " and (word.isascii() or max(word) < "\u0500")


class LibraryEncoder:
    """Ids of the tokenizers library for a tokenizer file, without special tokens added."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre = repr(self.tokenizer.pre_tokenizer)
        byte_level = pre.startswith("ByteLevel(add_prefix_space=False") and "use_regex=True" in pre
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache = None
        # An added token made of letters could stand inside a word.
        if byte_level and self.tokenizer.normalizer is None and not any(map(str.isalpha, added)):
            vocabulary = self.tokenizer.get_vocab()
            self.leads = np.zeros(1 + max(vocabulary.values()), bool)
            self.leads[[i for token, i in vocabulary.items() if token[0] in LEADS]] = True
            # The same model for words that need no cutting, given in the characters of its vocabulary.
            self.words = Tokenizer.from_file(path)
            self.words.no_truncation()
            self.words.no_padding()
            self.words.pre_tokenizer = Split(LEADS[0], "merged_with_next")
            self.cache = ChunkCache(self.whole, self.chunks, added)

    def whole(self, texts: list[str]) -> list[bytes]:
        return library_ids(self.tokenizer, texts)

    def chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks that start with their only space or line break, encoded as texts of many chunks."""
        plain = list(map(is_plain_word, chunks))
        words = self.joined_ids(self.words, list(compress(chunks, plain)), in_vocabulary_characters)
        others = self.joined_ids(self.tokenizer, list(compress(chunks, map(not_, plain))), str)
        return [next(words if p else others) for p in plain]

    def joined_ids(self, tokenizer: Tokenizer, chunks: list[str], spelled: Callable[[str], str]) -> Iterator[bytes]:
        for some in (chunks[i : i + JOINED_CHUNKS] for i in range(0, len(chunks), JOINED_CHUNKS)):
            [data] = library_ids(tokenizer, [spelled("".join(some))])
            starts = 4 * np.flatnonzero(self.leads[np.frombuffer(data, "<u4")])
            if len(starts) == len(some):
                yield from (data[a:b] for a, b in pairwise([*starts.tolist(), len(data)]))
            else:  # an added token took in the white space before it
                yield from library_ids(tokenizer, list(map(spelled, some)))

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.cache.encode(texts) if self.cache else self.whole(texts)


def library_ids(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [array("I", e.ids).tobytes() for e in encoded]


def in_vocabulary_characters(text: str) -> str:
    """The text's UTF-8 bytes, each as the printable character that stands for it."""
    return charmap_decode(text.encode(), "strict", BYTE_CHARACTERS)[0]


def library_encoder(path: str) -> LibraryEncoder:
    """One encoder per Python worker and file."""
    return remembered(("encoder", path), lambda: LibraryEncoder(path))
