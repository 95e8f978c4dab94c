"""Token ids of texts from a public tokenizer file, inside Spark tasks."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import lru_cache

import numpy as np

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# New words after which a worker drops those it has not met since the last time it did so.
REMEMBERED_WORDS = 300_000

# What may follow a word's letters without changing their ids.
PUNCTUATION = string.punctuation.encode()


def tokenizer_path(path: str) -> str:
    """``path`` itself, or a bare file name inside the folder TOKENIZER_DIR names."""
    return path if os.path.dirname(path) else os.path.join(os.environ["TOKENIZER_DIR"], path)


def _packed(ids) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


class _Words(dict):
    """Ids by word, for a tokenizer that drops white space and never looks across it.

    ``bare`` is the same tokenizer without its word-splitting pattern, which
    costs most of the time and leaves a word of letters alone anyway.

    Words met lately are in the dictionary itself.  Once these are too many,
    they become ``earlier`` and displace the ones before; a word met again
    moves back, so frequent words are encoded once and rare ones don't pile up.
    """

    def __init__(self, model, bare):
        super().__init__()
        self.model, self.bare, self.earlier = model, bare, {}
        names = model.get_vocab()
        self.ends = np.zeros(max(names.values()) + 1, bool)
        self.ends[[i for name, i in names.items() if name.endswith("</w>")]] = True

    def ids(self, texts: list[bytes]) -> list[bytes]:
        joined = []
        for at in range(0, len(texts), 256):
            if len(self) > REMEMBERED_WORDS:
                self.earlier = dict(self)
                self.clear()
            words = [text.split() for text in texts[at:at + 256]]
            found = [list(map(self.get, w)) for w in words]
            gaps = [[k for k, ids in enumerate(f) if ids is None] if None in f else [] for f in found]
            new = {w[k] for w, gap in zip(words, gaps) for k in gap}
            again = new & self.earlier.keys()
            self.update((w, self.earlier[w]) for w in again)
            if len(new) > len(again):
                self._learn(new - again)
            for w, f, gap in zip(words, found, gaps):
                for k in gap:
                    f[k] = self[w[k]]
                joined.append(b"".join(f))
        return joined

    def _learn(self, new: set[bytes]) -> None:
        ended = {}
        for word in new:
            stem = word.rstrip(PUNCTUATION)
            # The dotted capital I becomes two characters in lower case, and the second is no letter.
            if stem and stem != word and stem.decode("utf-8").isalpha() and "İ".encode() not in stem:
                ended[word] = stem
        new = new.difference(ended)
        new = list(new.union(p for w, stem in ended.items() for p in (stem, w[len(stem):]) if p not in self))
        words = [w.decode("utf-8") for w in new]
        plain = self.model.normalizer.normalize_str(" ".join(words)).split(" ")
        if len(plain) != len(words):  # white space outside ASCII
            plain = list(map(self.model.normalizer.normalize_str, words))
        letters = [p.isalpha() for p in plain]
        if any(letters):
            joined = " ".join(p for p, x in zip(plain, letters) if x)
            ids = np.asarray(self.bare.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            cuts, raw = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist(), ids.tobytes()
            self.update(zip([w for w, x in zip(new, letters) if x], [raw[a:b] for a, b in zip([0, *cuts], cuts)]))
        rest = [w for w, x in zip(new, letters) if not x]
        found = self.model.encode_batch_fast([w.decode("utf-8") for w in rest], add_special_tokens=False)
        self.update(zip(rest, (_packed(e.ids) for e in found)))
        self.update((w, self[stem] + self[w[len(stem):]]) for w, stem in ended.items())


@lru_cache(maxsize=4)
def encoder(path: str) -> Callable[[list[bytes]], list[bytes]]:
    """A function from UTF-8 texts to their ids, little-endian unsigned 32-bit integers.

    ``.model`` files are read by sentencepiece, others by tokenizers; neither
    adds tokens, truncates or pads.  Where white space only ends words, each
    distinct word is encoded once per worker and texts are put together from
    those.
    """
    path = tokenizer_path(path)
    if path.endswith(".model"):
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [_packed(pieces.encode(t.decode("utf-8"), num_threads=1)) for t in texts]
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer, pre_tokenizers

    def whole(texts: list[bytes]) -> list[bytes]:
        return [_packed(model.encode(t.decode("utf-8"), add_special_tokens=False).ids) for t in texts]

    model, bare = Tokenizer.from_file(path), Tokenizer.from_file(path)
    for each in (model, bare):
        each.no_truncation()
        each.no_padding()
    if (getattr(model.model, "end_of_word_suffix", None) != "</w>" or model.normalizer is None
            or whole([b"One,\n\t two. "])[0] != b"".join(whole([b"One", b",", b"two", b"."]))):
        return whole
    bare.normalizer = None
    bare.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return _Words(model, bare).ids


def vocabulary_size(path: str) -> int:
    """The number of ids a tokenizer file knows, special ones included."""
    path = tokenizer_path(path)
    if path.endswith(".model"):
        import sentencepiece
        return sentencepiece.SentencePieceProcessor(model_file=path).get_piece_size()
    from tokenizers import Tokenizer
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1
