"""Token ids of whole texts, by the word, with a bounded memory of words already encoded."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from hashlib import blake2b

import numpy as np

from curatio.llm.shared import lots
from curatio.llm.shingles import word_hashes

# Words that a worker keeps; beyond it those long unused go. It changes speed, never results.
MAX_WORDS = 400_000
# Characters of texts whose words are looked up together.
CHARS_AT_ONCE = 1 << 19
# How a BPE with word ends marks the last token of a word.
END_OF_WORD = "</w>"
# Bytes from which a word gets a hash that can't be made to collide.
LONG_WORD = 200


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer that drops white space, such as a BPE with word ends.

    No token of such a tokenizer spans white space, or a letter and a full stop after it, so a
    text's ids are those of its words in order and each distinct word is encoded only once. Words
    are told apart by a 64-bit hash that takes A-Z as a-z. Ids equal those of
    ``tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.known: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(END_OF_WORD)]] = True
        # Special tokens are the tokenizer's to find: they are case-sensitive and may join words.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null gives none."""
        found: list[bytes] = []
        for lot in lots(texts, CHARS_AT_ONCE):
            some = [text or "" for text in texts[lot]]
            whole = [k for k, text in enumerate(some) if any(s in text for s in self.special)]
            encoded = self.tokenizer.encode_batch_fast([some[k] for k in whole], add_special_tokens=False)
            for k in whole:
                some[k] = ""
            ids = self._encode_words(some)
            for k, one in zip(whole, encoded):
                ids[k] = np.array(one.ids, "<u4").tobytes()
            found += ids
        return found

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        raw = [text.encode("utf-8", "replace") for text in texts]
        data = b" ".join(raw)
        starts, ends, hashes = word_hashes(np.frombuffer(data, "uint8"), stops=True)
        for k in np.flatnonzero(ends - starts > LONG_WORD).tolist():
            hashes[k] = np.frombuffer(blake2b(data[starts[k] : ends[k]].lower(), digest_size=8).digest(), hashes.dtype)[0]
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        parts = list(map(self.known.get, keys))
        missing = [k for k, part in enumerate(parts) if part is None]
        for k in missing:
            if (part := self.older.get(keys[k])) is not None:
                parts[k] = self.known[keys[k]] = part
        missing = [k for k in missing if parts[k] is None]
        if len(self.known) + len(missing) > self.max_words // 2:
            # Words in use come back from the older half, so only those long unused are forgotten.
            self.older, self.known = self.known, {}
        if missing:
            spans = zip(starts[first[missing]].tolist(), ends[first[missing]].tolist())
            for k, ids in zip(missing, self._learn([data[a:b].decode() for a, b in spans])):
                self.known[keys[k]] = parts[k] = ids
        # Each word's ids, copied from those of the distinct words in one go.
        sizes = np.array([len(part) // 4 for part in parts], "int64")
        pool, begins = np.frombuffer(b"".join(parts), "<u4"), np.cumsum(sizes) - sizes
        lengths = sizes[which]
        after = np.cumsum(lengths)
        ids = pool[np.repeat(begins[which] - after + lengths, lengths) + np.arange(after[-1] if len(after) else 0)]
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(r) + 1 for r in raw]))
        cuts = np.concatenate([np.zeros(1, "int64"), after])[bounds].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def _learn(self, words: list[str]) -> list[bytes]:
        """Ids of each word; words of letters, one word to the tokenizer too, go in a single call."""
        found = [b""] * len(words)
        letters = [k for k, word in enumerate(words) if word.isalpha()]
        if letters:
            (encoded,) = self.tokenizer.encode_batch_fast([" ".join([words[k] for k in letters])], add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            ends, joined = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), ids.tobytes()
            if len(ends) == len(letters):
                for k, start, end in zip(letters, [0, *ends], ends):
                    found[k] = joined[start:end]
            else:  # a tokenizer that cuts inside letters
                letters = []
        done = set(letters)
        others = [k for k in range(len(words)) if k not in done]
        for k, one in zip(others, self.tokenizer.encode_batch_fast([words[k] for k in others], add_special_tokens=False)):
            found[k] = np.array(one.ids, "<u4").tobytes()
        return found


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process, which keeps its words from one task to the next."""
    return WordEncoder(path)
