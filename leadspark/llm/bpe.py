"""Byte-pair encoding as a finite-state transducer, run over whole batches.

The tokenizer file's merge list is compiled into a deterministic transducer.
It rests on two facts about byte-pair encoding: a prefix of a word has one
last token, and a token sequence is the encoding of its own text exactly when
every two neighbours are (``_Merges.stable``). A state therefore only keeps the
places where a token that is still being read may have begun, each with the
token before it. Every transition carries the change in the number of tokens,
and every state the last token, so counts are sums along the path and the ids
follow by stepping back from a word's end.

States are compiled when a text first needs them and are kept by the Python
worker; at ``MAX_STATES`` the table starts afresh, which changes no result.
Texts are first cut into words by a second, very small transducer over
character classes (``SPLITS``). It runs over fixed-length chunks of the text
from every possible start state at once; the chunks' state maps are then
composed by a parallel prefix scan, so one very long text is no special case.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

MAX_STATES = 150_000
MAX_PAIRS = 100_000
#: Bytes of text to encode at a time: a step takes about 25 times as much memory.
STEP_BYTES = 500_000
CHUNK = 256
SETTLE = 16

# Character classes seen by the word splitter. The last four depend on what
# follows: an apostrophe that starts 's 't 'm 'd, or 're 've 'll, and a white
# space character (blank or other) just before a visible one.
LETTER, DIGIT, OTHER, SPACE, SHORT, LONG, LAST_BLANK, LAST_SPACE = range(8)


@dataclass(frozen=True)
class Split:
    """Transitions (state, class) -> state and whether a word begins there."""

    target: np.ndarray
    begins: np.ndarray


def _split(blank_joins: bool, single_digits: bool) -> Split:
    """Word splitter. ``blank_joins``: one blank belongs to the word after it
    and white space forms words too; otherwise white space is dropped."""
    start, letters, digits, others, spaces, blank, left2, left1 = range(8)
    run = {LETTER: letters, DIGIT: digits, OTHER: others, SHORT: others, LONG: others}
    target = np.zeros((8, 8), np.uint8)
    begins = np.zeros((8, 8), bool)
    for state in range(8):
        for kind in range(8):
            if state == left2:
                to, new = left1, False
            elif state == left1:
                to, new = start, False
            elif kind in (SPACE, LAST_SPACE, LAST_BLANK):
                # The last of several white space characters stands apart.
                to = spaces if kind == SPACE else blank if kind == LAST_BLANK and blank_joins else start
                new = state != spaces or kind != SPACE
            elif state == blank:
                to, new = run[kind], False
            elif run[kind] == state and not (kind == DIGIT and single_digits):
                to, new = state, False
            elif kind in (SHORT, LONG):
                to, new = (left1 if kind == SHORT else left2), True
            else:
                to, new = run[kind], True
            target[state, kind], begins[state, kind] = to, new
    return Split(target, begins)


SPLITS = {True: _split(True, False), False: _split(False, True)}


def _advance(split: Split, state: np.ndarray, kinds: np.ndarray, resets: np.ndarray,
             begins: np.ndarray | None = None) -> np.ndarray:
    """Run all lanes (last axis of ``state``) over the rows of ``kinds``."""
    target, begin = split.target.ravel(), split.begins.ravel()
    for at in range(len(kinds)):
        if resets[at].any():
            state[..., resets[at]] = 0
        move = state * np.uint8(8) + kinds[at]
        if begins is not None:
            begin.take(move, out=begins[at], mode="clip")
        state = target.take(move)
    return state


def run_chunks(split: Split, kinds: np.ndarray, resets: np.ndarray) -> np.ndarray:
    """For each character: does a word begin there? ``resets`` marks the first
    character of each text, where the splitter is in its start state."""
    n = len(kinds)
    lanes = -(-n // CHUNK)
    padded = np.zeros(lanes * CHUNK, np.uint8)
    padded[:n] = kinds
    reset = np.zeros(lanes * CHUNK, bool)
    reset[:n] = resets
    padded, reset = padded.reshape(lanes, CHUNK).T.copy(), reset.reshape(lanes, CHUNK).T.copy()
    # State map of every chunk, from all start states together. After a few
    # characters most maps are constant; those chunks go on as a single state.
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], lanes, axis=1)
    maps = _advance(split, maps, padded[:SETTLE], reset[:SETTLE])
    constant = (maps == maps[0]).all(axis=0)
    for lane, rows in ((np.flatnonzero(constant), 1), (np.flatnonzero(~constant), 8)):
        maps[:, lane] = _advance(split, maps[:rows, lane], padded[SETTLE:, lane], reset[SETTLE:, lane])
    # Inclusive prefix scan of the maps by doubling.
    step, scanned = 1, maps
    while step < lanes:
        later = np.take_along_axis(scanned[:, step:], scanned[:, :-step].astype(np.int64), axis=0)
        scanned = np.concatenate([scanned[:, :step], later], axis=1)
        step *= 2
    begins = np.empty((CHUNK, lanes), bool)
    _advance(split, np.concatenate([[0], scanned[0, :-1]]).astype(np.uint8), padded, reset, begins)
    return begins.T.ravel()[:n]


class _Merges:
    """The merge list: which tokens exist and which may stand side by side."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        # Bytes without a visible character of their own stand as 256, 257, ...
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        vocab = model["vocab"]
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            whole = vocab[left + right]
            self.rank[vocab[left], vocab[right]] = rank
            self.parts[whole] = (vocab[left], vocab[right], rank)
        self.children: list[dict[int, int]] = [{}]
        self.token_at = [-1]
        self.length = np.zeros(max(vocab.values()) + 1, np.int64)
        single = {t for t in vocab if len(t.removesuffix(self.suffix) if self.suffix else t) == 1}
        for text, token in vocab.items():
            if token not in self.parts and text not in single:
                continue  # special tokens are no words
            ends = bool(self.suffix) and text.endswith(self.suffix)
            symbols = [byte_of[c] for c in (text[: -len(self.suffix)] if ends else text)]
            if ends:
                symbols[-1] += 256
            node = 0
            for s in symbols:
                if s not in self.children[node]:
                    self.children[node][s] = len(self.children)
                    self.children.append({})
                    self.token_at.append(-1)
                node = self.children[node][s]
            self.token_at[node] = token
            self.length[token] = len(symbols)
        self._edge: dict[tuple[int, bool], list[tuple[int, float]]] = {}
        self._stable: dict[int, bool] = {}

    def _spine(self, token: int, right: bool) -> list[tuple[int, float]]:
        """Tokens that stand at one edge of ``token`` while it is being merged,
        each with the rank of the merge that ends it."""
        key = (token, right)
        if key not in self._edge:
            out, until, t = [], float("inf"), token
            while True:
                out.append((t, until))
                if t not in self.parts:
                    break
                until = self.parts[t][2]
                t = self.parts[t][1 if right else 0]
            self._edge[key] = out
        return self._edge[key]

    def stable(self, first: int, second: int) -> bool:
        """True if no merge joins the two tokens' texts across their border.

        Equal merges run from the left, hence the two different comparisons.
        """
        key = first << 32 | second
        if key not in self._stable:
            if len(self._stable) > MAX_PAIRS:
                self._stable.clear()
            rank = self.rank
            self._stable[key] = not any(
                (r := rank.get((a, b))) is not None and r < a_until and r <= b_until
                for a, a_until in self._spine(first, True) for b, b_until in self._spine(second, False))
        return self._stable[key]


class BpeTransducer:
    """Counts or ids of whole texts, equal to those of the tokenizer library."""

    def __init__(self, spec_text: str):
        spec = json.loads(spec_text)
        self.spec_text = spec_text
        # Cutting texts into words needs no vocabulary, which takes 40 MB there.
        words_only = spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        self.cut = Tokenizer.from_str(json.dumps(words_only)).pre_tokenizer
        self.merges = _Merges(spec)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.lower = spec["normalizer"] is not None
        self.split = SPLITS[not self.merges.suffix]
        self.kind_of = np.full(0x110000, -1, np.int8)
        self._reset()

    @cached_property
    def library(self) -> Tokenizer:
        """The tokenizer itself, for the rare texts that spell out a special token."""
        return Tokenizer.from_str(self.spec_text)

    # -- the transducer -------------------------------------------------

    def _reset(self) -> None:
        self.column = np.full(512, -1, np.int64)
        self.symbols: list[int] = []
        self.width = 64
        self.states: dict[bytes, int] = {}  # packed hypotheses: node, token before it, tokens since
        self.open: list[bytes] = []
        self.target = np.full((4096, self.width), -1, np.int32)
        self.emits = np.zeros((4096, self.width), np.int8)
        self.last = np.zeros(4096, np.int32)
        self._state([0, -1, 0], -1)

    def _state(self, numbers: list[int], last: int) -> int:
        hypotheses = struct.pack(f"{len(numbers)}i", *numbers)
        at = self.states.get(hypotheses)
        if at is None:
            at = self.states[hypotheses] = len(self.open)
            self.open.append(hypotheses)
            if at == len(self.target):
                more = at // 4
                self.target = np.concatenate([self.target, np.full_like(self.target[:more], -1)])
                self.emits = np.concatenate([self.emits, np.zeros_like(self.emits[:more])])
                self.last = np.concatenate([self.last, np.zeros_like(self.last[:more])])
            self.last[at] = last
        return at

    def _compile(self, state: int, column: int) -> None:
        """Fill in one transition: the one token that can end here, and where
        longer ones may still be open."""
        symbol, m = self.symbols[column], self.merges
        still_open, found = [], None
        for node, before, gap in struct.iter_unpack("3i", self.open[state]):
            child = m.children[node].get(symbol)
            if child is None:
                continue
            token = m.token_at[child]
            if found is None and token >= 0 and (before < 0 or m.stable(before, token)):
                found = (token, 1 - gap)
            if m.children[child]:
                still_open.append((child, before, gap))
        token, change = found
        to = self._state([n for c, b, g in still_open for n in (c, b, g + change)] + [0, token, 0], token)
        self.target[state, column], self.emits[state, column] = to, change

    def _columns(self, symbols: np.ndarray) -> np.ndarray:
        seen = np.flatnonzero(np.bincount(symbols, minlength=512))
        for s in seen[self.column[seen] < 0]:
            if len(self.symbols) == self.width:
                self.target = np.concatenate([self.target, np.full_like(self.target, -1)], axis=1)
                self.emits = np.concatenate([self.emits, np.zeros_like(self.emits)], axis=1)
                self.width *= 2
            self.column[s] = len(self.symbols)
            self.symbols.append(int(s))
        return self.column.astype(np.uint16)[symbols]

    def _walk(self, symbols: np.ndarray, start: np.ndarray, size: np.ndarray, keep_last: bool):
        """Drive all words at once, one symbol a step. Returns the number of
        tokens of each word and, if asked, the last token after each symbol."""
        if len(self.open) > MAX_STATES:
            self._reset()
        columns = self._columns(symbols)
        order = np.argsort(-np.minimum(size, 32000).astype(np.int16), kind="stable")
        if size.max(initial=0) >= 32000:
            order = np.argsort(-size, kind="stable")
        begin, ordered = start[order], size[order]
        active_at = len(size) - np.searchsorted(ordered[::-1], np.arange(size.max(initial=0)), side="right")
        state = np.zeros(len(size), np.int32)
        total = np.zeros(len(size), np.int32)
        last = np.empty(len(symbols), np.int32) if keep_last else None
        for k, active in enumerate(active_at):
            column = columns[begin[:active] + k]
            move = state[:active].astype(np.int64) * self.width + column
            to = self.target.ravel()[move]
            missing = to < 0
            if missing.any():
                for m in np.unique(move[missing]):
                    self._compile(*divmod(int(m), self.width))
                to = self.target.ravel()[move]
            total[:active] += self.emits.ravel()[move]
            state[:active] = to
            if keep_last:
                last[begin[:active] + k] = self.last[to]
        out = np.empty_like(total)
        out[order] = total
        return out, last

    # -- texts to words -------------------------------------------------

    def _kinds(self, points: np.ndarray) -> np.ndarray:
        """Class of each character. The library itself says which characters
        are letters, digits and white space, the first time each is seen."""
        new = np.unique(points[self.kind_of[points] < 0])
        for p in new:
            c = chr(p)
            if c.isspace() or c in "\x1c\x1d\x1e\x1f\x85":
                # White space joins a following white space character.
                probe = self._pieces("!" + c + "!")
                self.kind_of[p] = OTHER if len(probe) == 1 else SPACE
            elif len(self._pieces("a" + c)) == 1:
                self.kind_of[p] = LETTER
            elif len(self._pieces("!" + c)) == 1:
                self.kind_of[p] = OTHER
            else:
                self.kind_of[p] = DIGIT
        return self.kind_of[points]

    def _pieces(self, text: str) -> list:
        return self.cut.pre_tokenize_str(text)

    def _words(self, texts: list[str]):
        """Symbols of all texts, and start, size and text number of each word."""
        whole = "".join(texts)
        points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes)
        resets = np.zeros(len(points) + 1, bool)
        resets[ends - sizes] = True
        resets[-1] = True
        kinds = self._kinds(points)
        white = kinds == SPACE
        last_white = white & ~np.append(white[1:], True) & ~resets[1:]
        apostrophes = np.flatnonzero(points == ord("'"))
        kinds = np.where(last_white, np.where(points == 32, LAST_BLANK, LAST_SPACE), kinds).astype(np.int8)
        if len(apostrophes):
            ahead = np.append(points, [0, 0])
            one, two = ahead[apostrophes + 1], ahead[apostrophes + 2]
            inside = ~resets[apostrophes + 1]
            inside2 = inside & ~np.append(resets, True)[apostrophes + 2]
            kinds[apostrophes[inside & np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
            pairs = np.zeros(len(apostrophes), bool)
            for a, b in ("re", "ve", "ll"):
                pairs |= (one == ord(a)) & (two == ord(b))
            kinds[apostrophes[inside2 & pairs]] = LONG
        begins = run_chunks(self.split, kinds, resets[:-1])
        first = np.flatnonzero(begins)
        symbols = np.frombuffer(whole.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint16)
        width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        offset = np.concatenate([[0], np.cumsum(width)])
        start = offset[first]
        size = np.diff(np.append(start, offset[-1]))
        text = np.searchsorted(ends, first, side="right")
        if self.merges.suffix:
            keep = ~white[first]
            start, size, text = start[keep], size[keep], text[keep]
            symbols[start + size - 1] += 256
        return symbols, start, size, text

    def _normal(self, text: str) -> str:
        if not self.lower:
            return text
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    # -- results ---------------------------------------------------------

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        own = [not any(s in t for s in self.special) for t in texts]
        symbols, start, size, text = self._words([self._normal(t) if o else "" for t, o in zip(texts, own)])
        per_word, _ = self._walk(symbols, start, size, False)
        out = np.bincount(text, per_word, minlength=len(texts)).astype(np.int64)
        for i, o in enumerate(own):
            if not o:  # a special token written out in the text: the library cuts there
                out[i] = len(self.library.encode(texts[i], add_special_tokens=False).ids)
        return out

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as unsigned 32-bit arrays."""
        own = [not any(s in t for s in self.special) for t in texts]
        symbols, start, size, text = self._words([self._normal(t) if o else "" for t, o in zip(texts, own)])
        per_word, last = self._walk(symbols, start, size, True)
        stop = np.cumsum(per_word, dtype=np.int64)
        flat = np.empty(stop[-1] if len(stop) else 0, np.uint32)
        at, slot, begin = start + size - 1, stop - 1, start
        while len(at):
            token = last[at]
            flat[slot] = token
            at = at - self.merges.length[token]
            go = at >= begin
            at, slot, begin = at[go], slot[go] - 1, begin[go]
        ends = np.cumsum(np.bincount(text, per_word, minlength=len(texts)).astype(np.int64))
        out = np.split(flat, ends[:-1]) if len(texts) else []
        for i, o in enumerate(own):
            if not o:
                out[i] = np.asarray(self.library.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        return out


_LOADED: dict[int, BpeTransducer] = {}


def forget_transducers() -> None:
    """Free the tokenizer tables that a reused worker keeps from earlier tasks."""
    _LOADED.clear()
    pa.default_memory_pool().release_unused()


def transducer(spec_text: str) -> BpeTransducer:
    """The worker's own compiled transducer of this tokenizer file."""
    pa.default_memory_pool().release_unused()  # a reused worker may hold what earlier stages freed
    key = hash(spec_text)
    if key not in _LOADED:
        _LOADED[key] = BpeTransducer(spec_text)
    return _LOADED[key]
