"""Token ids of texts, encoding each distinct word once.

A tokeniser never joins characters across the start of white space, so texts are
cut at spaces and the ids of the parts are remembered.  Where no token joins letters with
the punctuation after them, a word is remembered once, whatever mark follows it.
New parts are encoded in long runs, and told apart again by the tokens that only begin,
or only end, a word.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# White space as tokenisers see it.
_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# A word with punctuation after it.  Only letters that stay single letters when text is composed
# and lower-cased, which not all do; the others are remembered with their punctuation.
_MARKED = (r"^(?P<word>[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{12f}\x{131}-\x{2af}\x{400}-\x{481}\x{48a}-\x{52f}]+)"
           r"(?P<mark>[!-/:-@\[-`{-~]+)$")
# Such a letter joined with punctuation in a token, which shows each byte as a character.
_JOINED = re.compile(r"([A-Za-z]|[Ã-ÊÐ-Ô].)[!-/:-@\[-`{-~]")
_RUN = 2000
_KEPT_PARTS = 1_500_000


def _strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _gather(ids: np.ndarray, starts: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Stretches of ``ids``, one after the other."""
    return ids[np.repeat(starts - np.cumsum(many) + many, many) + np.arange(int(many.sum()))]


class WordIds:
    """Encodes texts to arrays of ids, ``width`` bytes each.

    ``path`` names a tokeniser file whose white space either begins the word
    after it or is dropped.  Strings that look like control tokens are ordinary
    text.
    """

    def __init__(self, path: str, width: int = 4) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.type = Tokenizer.from_file(path), np.dtype(f"<u{width}")
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.drops_space = any(token.endswith("</w>") for token in vocabulary)
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            self.edge[number] = token.endswith("</w>") if self.drops_space else token[0] == "Ġ"
        self.apart = not any(_JOINED.search(token.removesuffix("</w>")) for token in vocabulary
                             if not token.startswith("<|"))  # control tokens, which no text gives
        self._forget()

    def _forget(self) -> None:
        self.parts, self.ends, self.ids = pa.array([], pa.large_string()), np.zeros(1, np.int64), np.zeros(0, self.type)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.type) for x in found]

    def _learn(self, parts: pa.Array) -> np.ndarray:
        """Remember parts as they are after a space; returns their places."""
        # Parts that hold one beginning or end of a word can share a run.
        whole = r"^\pL+$" if self.drops_space else f"^[^{_SPACE}](.*[^{_SPACE}])?$"
        fits = pc.match_substring_regex(parts, f"(?s){whole}").to_numpy(zero_copy_only=False)
        many, single = np.flatnonzero(fits), [np.flatnonzero(~fits)]
        found, sizes, order = [], [], []
        for at in range(0, len(many), _RUN):
            run = many[at:at + _RUN]
            ids = self._encode([" " + " ".join(_strings(parts.take(pa.array(run))))])[0]
            cuts = np.flatnonzero(self.edge[ids])
            if len(cuts) != len(run):  # letters that the tokeniser doesn't know as such
                single.append(run)
                continue
            sizes.append(np.diff(cuts, prepend=-1) if self.drops_space else np.diff(cuts, append=len(ids)))
            found.append(ids)
            order.append(run)
        order.append(np.concatenate(single))
        alone = self._encode([f" {p}" for p in _strings(parts.take(pa.array(order[-1])))])
        found += alone
        sizes.append(np.array([len(x) for x in alone], np.int64))
        learned, places = np.concatenate(order), np.zeros(len(parts), np.int64)
        places[learned] = len(self.parts) + np.arange(len(parts))
        self.parts = pa.concat_arrays([self.parts, parts.take(pa.array(learned))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])
        self.ids = np.concatenate([self.ids, *found])
        return places

    def _spaced(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words as they are after a space, one word after the other, and their ends."""
        cut = pc.extract_regex(words, _MARKED if self.apart else "(?P<word>^$)(?P<mark>^$)")
        plain = pc.coalesce(pc.struct_field(cut, "word"), words).dictionary_encode()
        marks = pc.fill_null(pc.struct_field(cut, "mark"), "").dictionary_encode()
        known = pc.index_in(plain.dictionary, self.parts)
        places, new = known.fill_null(0).to_numpy().astype(np.int64), pc.is_null(known)
        places[new.to_numpy(zero_copy_only=False)] = self._learn(plain.dictionary.filter(new))
        places = places[plain.indices.to_numpy()]
        after = self._encode(_strings(marks.dictionary))
        after_ends = len(self.ids) + np.cumsum([0, *map(len, after)])
        mark = marks.indices.to_numpy()
        # Each word has two stretches of ids: its own, and those of the punctuation after it.
        starts = np.stack([self.ends[places], after_ends[mark]], axis=1).ravel()
        many = np.stack([np.diff(self.ends)[places], np.diff(after_ends)[mark]], axis=1).ravel()
        return _gather(np.concatenate([self.ids, *after]), starts, many), np.cumsum(many)[1::2]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null is empty."""
        if len(self.parts) > _KEPT_PARTS:
            self._forget()
        texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
        if self.drops_space:
            texts = pc.ascii_lower(texts)  # case is ignored; marks are composed before other letters are lowered
        cut = pc.split_pattern(texts, " ")
        rows, coded = cut.offsets.to_numpy(), cut.flatten().dictionary_encode()
        index, words = coded.indices.to_numpy(), coded.dictionary
        spaced, ends = self._spaced(words)
        sizes = np.diff(ends, prepend=0)
        first, many = rows[:-1], sizes[index]
        many[first] = 0  # no space comes before the first part of a text
        ids = _gather(spaced, (ends - sizes)[index], many)
        stops = np.concatenate([[0], np.cumsum(many)])[rows].tolist()
        heads = self._encode(words.take(pa.array(index[first])).to_pylist())
        found = [np.concatenate([head, ids[a:b]]) for head, a, b in zip(heads, stops[:-1], stops[1:], strict=True)]
        if not self.drops_space:
            # A space beside other white space is not where a tokeniser cuts.
            opens, closes = (pc.match_substring_regex(words, p).to_numpy(zero_copy_only=False)[index]
                             for p in (f"^([{_SPACE}]|$)", f"(^|[{_SPACE}])$"))
            opens[first], closes[rows[1:] - 1] = False, False
            odd = np.unique(np.searchsorted(rows, np.flatnonzero(opens | closes), "right") - 1).tolist()
            for row, own in zip(odd, self._encode([texts[row].as_py() for row in odd]), strict=True):
                found[row] = own
        pa.default_memory_pool().release_unused()  # Arrow would keep it from other processes
        return found


_ENCODERS: dict[tuple[str, int], WordIds] = {}


def encoder(path: str, width: int = 4) -> WordIds:
    """The encoder of a tokeniser file, kept for later tasks of the same process."""
    return _ENCODERS.get((path, width)) or _ENCODERS.setdefault((path, width), WordIds(path, width))
