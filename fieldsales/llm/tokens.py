"""Token ids of whole texts with the ``tokenizers`` library, in batches."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

#: Bytes of text encoded together, so that a word is encoded once for all of them.
TEXT_BYTES = 8 << 20
#: The same where tokens are only counted, beside a second tokenizer in the same Python worker.
COUNTED_BYTES = 2 << 20
#: Words encoded together; the library's result takes far more room than the ids.
WORDS_AT_ONCE = 10_000
#: Words that the merges see as one text.
WORDS_TOGETHER = 50
#: Strings whose ids ``KeptIds`` keeps, about 50 bytes each.
KEPT_STRINGS = 1 << 19

#: White space and the word after it.  The tokenizers used here never form a token across such a border.
#: Unlike Python, they do not take the separators 1C to 1F for white space.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")

#: How rank files split a text into words.
RANK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class KeptIds:
    """The ids of strings, encoded by ``encode`` at first sight and then kept, those of the most used strings for longest."""

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.strings = pa.array([], pa.large_string())
        self.ids, self.sizes, self.uses = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def find(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all known strings, how many each has, and which of them each of ``strings`` is."""
        found = pc.index_in(strings, self.strings)
        new = strings.filter(found.is_null())
        new_ids, new_sizes = self.encode(new)
        place = found.fill_null(-1).to_numpy().astype(np.int64)
        place[place < 0] = len(self.strings) + np.arange(len(new))
        known = pa.concat_arrays([self.strings, new])
        ids, sizes = np.append(self.ids, new_ids), np.append(self.sizes, new_sizes)
        uses = np.append(self.uses, np.zeros(len(new), np.int32))
        uses[place] += 1
        self.strings, self.ids, self.sizes, self.uses = known, ids, sizes, uses
        if len(known) > KEPT_STRINGS:
            # Of strings used equally often, the latest stay.
            kept = np.sort(np.argsort(uses, kind="stable")[len(known) - KEPT_STRINGS // 2 :])
            self.strings, self.ids, self.sizes, self.uses = known.take(pa.array(kept)), _taken(ids, sizes, kept), sizes[kept], uses[kept] // 2
        return ids, sizes, place


class WordEncoder:
    """Encodes texts piece by piece, each distinct piece once for many texts.

    Gives the ids that encoding the whole text gives, for tokenizers that
    split at white space first.  Strings of special tokens in a text are
    ordinary text.  The ids of the most used pieces are kept for later texts.

    Most pieces are letters and punctuation.  How the tokenizer splits and
    spells those is known for each character, so each distinct word in them
    goes to its merges directly, many in one call.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        model = self.tokenizer.model
        self.merges = Tokenizer(model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        #: How many characters of a spelled word each token covers.
        self.covers = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.merges.get_vocab().items():
            self.covers[i] = len(token.removesuffix(model.end_of_word_suffix or ""))
        letters, signs, spelling = "", "", {" ": self._split(" a")[:-1], "\n": self._split("\na")[:-1]}
        for c in map(chr, range(0x21, 0x530)):
            if c.isalpha() and " " not in (spelled := self._split(f"a{c}a")):
                letters += c
                spelling[c] = spelled[1:-1]
            elif c in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~":  # no apostrophe: it may begin a word's ending
                signs += c
                spelling[c] = f"\0{c}\0"
        self.spelling = str.maketrans(spelling)
        self.simple = f"^[ \n]?[{letters}][{letters}{re.escape(signs)}]*$"
        #: Stands between words on their way to the merges.  A character that no merge takes is faster than a space to split at.
        self.border, self.border_id = " ", -1
        holding = Counter(chain.from_iterable(map(set, self.merges.get_vocab())))
        apart = sorted(c for c, n in holding.items() if n == 1 and self.merges.token_to_id(c) is not None and c not in "".join(spelling.values()))
        if apart and not model.end_of_word_suffix:
            self.merges = Tokenizer(model)
            self.border, self.border_id = apart[-1], self.merges.token_to_id(apart[-1])
        self.pieces = KeptIds(self._ids)

    def _split(self, text: str) -> str:
        """The words that the tokenizer makes of a text, as its merges spell them, with spaces between."""
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return " ".join(word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of texts in order: the 32-bit ids of all of them, and where each text's ids end."""
        return map(self.encode, _runs(texts, TEXT_BYTES))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and where each text's ids end; a null text has none."""
        every, sizes, word, ends = self._pieces(texts)
        return _taken(every, sizes, word), ends

    def counts(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has, without putting the ids of whole texts together."""
        found = [np.diff(self._pieces(some)[3], prepend=0) for some in _runs(texts, COUNTED_BYTES)]
        return np.concatenate([np.zeros(0, np.int64), *found])

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all known pieces, how many each has, the pieces of all texts in order, and where each text's ids end."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # Pieces begin at a space or a new line.  The first of a text begins with neither.
        pieces = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        counts = pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        firsts = np.cumsum(counts) - counts
        coded = pieces.flatten().dictionary_encode()
        words, word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        begin = words.take(pa.array(word[firsts]))
        word[firsts] = np.arange(len(words), len(words) + len(begin))
        spoken = [pc.if_else(pc.starts_with(words, "\n"), words, pc.utf8_replace_slice(words, 0, 0, " ")), begin]
        # Within a longer run of white space there is no border: such texts are cut by the pattern instead.
        runs = np.flatnonzero(pc.match_substring_regex(texts, r"[\s\v\p{Z}\x{85}][ \n](?:[\s\v\p{Z}\x{85}]|\z)").to_numpy(zero_copy_only=False))
        if len(runs):
            kept, n = np.split(word, firsts[1:]), len(words) + len(begin)
            for i in runs.tolist():
                own = pa.array(PIECE.findall(texts[i].as_py()), pa.large_string()).dictionary_encode()
                kept[i] = n + own.indices.to_numpy().astype(np.int64)
                n += len(own.dictionary)
                spoken.append(own.dictionary)
            counts = np.array([len(k) for k in kept], np.int64)
            word = np.concatenate(kept)
        every, sizes, place = self.pieces.find(pa.concat_arrays(spoken))
        word = place[word]
        ends = np.append(0, np.cumsum(sizes[word]))
        return every, sizes, word, ends[np.cumsum(counts)]

    def _ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces and how many each has."""
        simple = pc.match_substring_regex(pieces, self.simple)
        ids, sizes = self._simple_ids(pieces.filter(simple))
        others = pieces.filter(pc.invert(simple))
        found, other_sizes = [ids], [sizes]
        for at in range(0, len(others), WORDS_AT_ONCE):
            some = [x.ids for x in self.tokenizer.encode_batch_fast(others[at : at + WORDS_AT_ONCE].to_pylist(), add_special_tokens=False)]
            found.append(np.array(array("I", chain.from_iterable(some))))
            other_sizes.append(np.array([len(x) for x in some], np.int64))
        simple = simple.to_numpy(zero_copy_only=False)
        place = np.argsort(np.append(np.flatnonzero(simple), np.flatnonzero(~simple)))
        sizes = np.concatenate(other_sizes)
        return _taken(np.concatenate(found), sizes, place), sizes[place]

    def _simple_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces of letters and signs only."""
        if not len(pieces):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces.cast(pa.string())), "\t")[0].as_py()
        # Signs in a row are one word.  A bar stands after each piece.
        text = text.translate(self.spelling).replace("\0\0", "").replace("\0\t", "\t").removesuffix("\0")
        text = text.replace("\0", " ").replace("\t", " | ") + " |"
        coded = pc.split_pattern(pa.array([text], pa.large_string()), " ").flatten().dictionary_encode()
        words, word = coded.dictionary, coded.indices.to_numpy()
        ids, sizes = self._merged(words)
        bar = word == words.index("|").as_py()
        ends = np.append(0, np.cumsum(np.where(bar, 0, sizes[word])))[1:][bar]
        return _taken(ids, sizes, word[~bar]), np.diff(ends, prepend=0)

    def _merged(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for spelled words."""
        found, sizes = [], []
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at : at + WORDS_AT_ONCE]
            spelled = some.to_pylist()
            joined = [self.border.join(spelled[i : i + WORDS_TOGETHER]) for i in range(0, len(spelled), WORDS_TOGETHER)]
            ids = np.array(array("I", chain.from_iterable(x.ids for x in self.merges.encode_batch_fast(joined, add_special_tokens=False))))
            ids = ids[ids != self.border_id]
            ends = np.searchsorted(np.cumsum(self.covers[ids]), np.cumsum(pc.utf8_length(some).to_numpy())) + 1
            found.append(ids)
            sizes.append(np.diff(ends, prepend=0))
        return np.concatenate(found), np.concatenate(sizes)


def _runs(texts: pa.Array, most: int) -> Iterator[pa.Array]:
    """The texts in order, as many at once as have ``most`` bytes together, or a single longer one."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + most, "right")))
        yield texts.slice(at, end - at)
        at = end


def _taken(ids: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The ids of ``rows`` one after another, where ``ids`` holds ``sizes[i]`` ids for row ``i``."""
    begins, taken = np.cumsum(sizes) - sizes, [np.zeros(0, np.uint32)]
    for at in range(0, len(rows), 100_000):
        some = rows[at : at + 100_000]
        size = sizes[some]
        ends = np.cumsum(size)
        taken.append(ids[np.repeat(begins[some] - ends + size, size) + np.arange(ends[-1])])
    return np.concatenate(taken)


@lru_cache(maxsize=4)
def encoder(path: str) -> WordEncoder:
    """This Python worker's encoder for a tokenizer file."""
    return WordEncoder(path)


@lru_cache(maxsize=4)
def rank_encoding(path: str):
    """A ``tiktoken`` encoding for a file of ranks, without special tokens."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_counts(paths: Sequence[str]):
    """A function from a text column to an array with its number of token ids for each tokenizer (null text: 0).

    ``paths`` are files of the ``tokenizers`` library, or of ranks (``.tiktoken``), which count faster.  One Python
    worker counts with all of them, so a task needs no more workers, and texts go to Python once, however many there are.
    """

    @F.arrow_udf("array<bigint>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.zeros((len(texts), len(paths)), np.int64)
            for i, path in enumerate(paths):
                if path.endswith(".tiktoken"):
                    encode = rank_encoding(path).encode_ordinary
                    found[:, i] = [len(encode(text.as_py() or "")) for text in texts]
                else:
                    found[:, i] = encoder(path).counts(texts)
            yield pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(paths), found.ravel())

    return count
