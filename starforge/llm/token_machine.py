"""A byte-level BPE tokenizer compiled to finite-state transducers.

Two transducers run in a cascade, both over whole numpy arrays:

* The *segmenter* reads character classes and marks where the tokenizer's
  pre-tokens begin.  A text is cut into chunks; every chunk is read from all
  states at once, which gives its state map; the maps are composed by a
  parallel prefix scan, so each chunk learns its true first state without
  reading the text before it.  A second reading then emits the marks.
* The *token* transducer reads one pre-token.  The state after some characters
  is their rolling hash, so moving on is arithmetic and needs no stored table;
  only the last transition of a pre-token is stored, annotated with the tokens
  it emits.  These annotations are compiled with the tokenizer itself the
  first time a pre-token is met.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import regex

from starforge.llm.hashing import SpanHasher

# Character classes.
END, SPACE, WHITE, NUMBER, OTHER, QUOTE, LETTER, SHORT, R_OR_V, E, L = range(11)
# States: what the characters read so far leave open.
FRESH, IN_LETTERS, IN_NUMBER, IN_OTHER, QUOTED, QUOTED_RV, QUOTED_L, CLOSED, SPACE_1, SPACE_N, WHITE_1, WHITE_N = range(12)
STATES = 12
#: Emissions: a pre-token begins at this character; one began at the character before.
HERE, BEFORE = 1, 2
CHUNK = 256


def _step(state: int, kind: int) -> tuple[int, int]:
    """Next state and emission of the segmenter for one character class."""
    late = BEFORE if state in (SPACE_N, WHITE_N, QUOTED_RV, QUOTED_L) else 0
    if state == QUOTED_RV and kind == E or state == QUOTED_L and kind == L:
        return CLOSED, 0
    if kind == END:
        # White space that ends a text is one pre-token, so nothing is left to emit for it.
        return FRESH, HERE | (0 if state in (SPACE_N, WHITE_N) else late)
    if kind in (SPACE, WHITE):
        run = state in (SPACE_1, SPACE_N, WHITE_1, WHITE_N)
        after = {(SPACE, False): SPACE_1, (SPACE, True): SPACE_N, (WHITE, False): WHITE_1, (WHITE, True): WHITE_N}
        return after[kind, run], 0 if run else HERE | late
    attached = state in (SPACE_1, SPACE_N)
    if kind == NUMBER:
        return IN_NUMBER, late | (0 if attached or state == IN_NUMBER else HERE)
    if kind in (OTHER, QUOTE):
        if attached or state in (IN_OTHER, QUOTED):
            return IN_OTHER, late
        return (QUOTED if kind == QUOTE else IN_OTHER), late | HERE
    if state == QUOTED:
        if kind == SHORT:
            return CLOSED, 0
        if kind in (R_OR_V, L):
            return (QUOTED_RV if kind == R_OR_V else QUOTED_L), 0
        return IN_LETTERS, HERE
    if attached or state in (IN_LETTERS, QUOTED_RV, QUOTED_L):
        return IN_LETTERS, late
    return IN_LETTERS, late | HERE


def _tables() -> tuple[bytes, bytes]:
    """``state * 16 + class`` to the next state (times 16) and to the emission."""
    moves, emits = bytearray(256), bytearray(256)
    for state in range(STATES):
        for kind in range(11):
            after, out = _step(state, kind)
            moves[state * 16 + kind], emits[state * 16 + kind] = after * 16, out
    return bytes(moves), bytes(emits)


MOVES, EMITS = _tables()


def mark_pretokens(kinds: np.ndarray) -> np.ndarray:
    """Positions at which a pre-token (or the end mark of a text) begins, for an array of classes."""
    n = len(kinds)
    chunks = -(-n // CHUNK)
    grid = np.full(chunks * CHUNK, END, np.uint8)
    grid[:n] = kinds
    columns = np.ascontiguousarray(grid.reshape(chunks, CHUNK).T)
    # The state map of every chunk: where each first state leads.
    lanes = np.repeat(np.arange(STATES, dtype=np.uint8) * 16, chunks).reshape(STATES, chunks)
    for column in columns:
        lanes = np.frombuffer((lanes + column).tobytes().translate(MOVES), np.uint8).reshape(STATES, chunks)
    maps = (lanes >> 4).T.astype(np.intp)
    # Prefix scan: after it, maps[i] leads from the start of the array past chunk i.
    width = 1
    while width < chunks:
        maps[width:] = np.take_along_axis(maps[width:], maps[:-width].copy(), axis=1)
        width *= 2
    state = np.full(chunks, FRESH * 16, np.uint8)
    state[1:] = maps[:-1, FRESH] * 16
    marks = np.empty((CHUNK, chunks), np.uint8)
    for i, column in enumerate(columns):
        key = (state + column).tobytes()
        marks[i] = np.frombuffer(key.translate(EMITS), np.uint8)
        state = np.frombuffer(key.translate(MOVES), np.uint8)
    flat = np.ascontiguousarray(marks.T).reshape(-1)[:n]
    begins = (flat & HERE).astype(bool)
    begins[:-1] |= (flat[1:] & BEFORE).astype(bool)
    return np.flatnonzero(begins)


class TokenMachine:
    """The transducers of one tokenizer, with the annotations compiled so far.

    ``content`` is the text of a tokenizer file with byte-level pre-tokens and
    no normaliser.  Special tokens written inside a text count as the library
    counts them by default.  At most ``limit`` pre-tokens stay compiled; beyond
    that the machine starts afresh, which changes its memory and not its output.
    """

    def __init__(self, content: str, limit: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        told = json.loads(content)
        before = told.get("pre_tokenizer") or {}
        if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or told.get("normalizer"):
            raise ValueError("only byte-level tokenizers without a normaliser or an added space can be compiled")
        self.tokenizer = Tokenizer.from_str(content)
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.kinds = self._classes()
        self.limit = limit
        self.hashes = SpanHasher()
        self._forget()

    def _forget(self) -> None:
        self.keys, self.slots = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.lengths, self.starts = np.empty(0, np.int32), np.empty(0, np.int32)
        self.tokens = np.empty(0, np.uint32)

    def _classes(self) -> np.ndarray:
        """The class of every code point, as the tokenizer's own splitter sees it."""
        kinds = np.full(0x110000, OTHER, np.uint8)
        points = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
        for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
            found = regex.findall(pattern, points)
            # The splitter may know fewer letters: one that it does not know joins the mark before it.
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str("".join("!" + c for c in found))
            known = {start for _, (start, _) in pieces}
            kinds[[ord(c) for i, c in enumerate(found) if 2 * i + 1 in known]] = kind
        kinds[[ord(c) for c in regex.findall(r"\s", points)]] = WHITE
        for letters, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", SHORT), ("rv", R_OR_V), ("e", E), ("l", L)):
            kinds[[ord(c) for c in letters]] = kind
        return kinds

    def _segment(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Rolling-hash state, first character and length of each pre-token, in text order; the joined text."""
        joined = "\n".join(texts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[points]
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        kinds[ends] = END
        special = []
        for word, token in self.special.items():
            at = joined.find(word)
            while at >= 0:
                kinds[at:at + len(word)] = END
                special.append((at, token))
                at = joined.find(word, at + len(word))
        begins = mark_pretokens(kinds)
        sizes = np.diff(begins, append=len(points))
        real = kinds[begins] != END
        begins, sizes = begins[real], sizes[real]
        return self.hashes(points, begins, sizes), begins, sizes, ends, joined, special

    def _compile(self, keys: np.ndarray, words: list[str]) -> None:
        """Annotate the last transitions of new pre-tokens with the tokens they emit."""
        ids = []
        for i in range(0, len(words), 10_000):
            ids += [e.ids for e in self.tokenizer.encode_batch_fast(words[i:i + 10_000], add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int32, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum()))
        slots = np.arange(len(words), dtype=np.int32) + np.int32(len(self.lengths))
        self.starts = np.concatenate([self.starts, np.cumsum(lengths, dtype=np.int32) - lengths + np.int32(len(self.tokens))])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.tokens = np.concatenate([self.tokens, flat])
        merged = np.concatenate([self.keys, keys])
        order = np.argsort(merged, kind="stable")
        self.keys, self.slots = merged[order], np.concatenate([self.slots, slots])[order]

    def _annotations(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        state, begins, sizes, ends, joined, special = self._segment(texts)
        if len(self.keys) > self.limit:
            self._forget()
        distinct, first, inverse = np.unique(state, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        if not known.all():
            new = first[~known]
            self._compile(distinct[~known], [joined[b:b + n] for b, n in zip(begins[new].tolist(), sizes[new].tolist(), strict=True)])
            at = np.searchsorted(self.keys, distinct)
        return self.slots[at][inverse] if len(distinct) else np.empty(0, np.int64), begins, ends, special

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        slots, begins, ends, special = self._annotations(texts)
        total = np.concatenate([[0], np.cumsum(self.lengths[slots])])
        upto = total[np.searchsorted(begins, ends)]
        counts = np.diff(upto, prepend=0)
        for at, _ in special:
            counts[np.searchsorted(ends, at)] += 1
        return counts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        slots, begins, ends, special = self._annotations(texts)
        lengths, starts = self.lengths[slots].astype(np.int64), self.starts[slots]
        before = np.cumsum(lengths) - lengths
        ids = self.tokens[np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)]
        total = np.concatenate([before, [len(ids)]])
        cuts = total[np.searchsorted(begins, ends)]
        if special:
            special.sort()
            at = total[np.searchsorted(begins, [p for p, _ in special])]
            ids = np.insert(ids, at, [t for _, t in special])
            cuts = cuts + np.searchsorted([p for p, _ in special], ends)
        return np.split(ids, cuts[:-1])


_MACHINES: dict[str, TokenMachine] = {}


def machine(content: str) -> TokenMachine:
    """The machine of a tokenizer file, kept for as long as the worker process lives."""
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _MACHINES:
        _MACHINES[key] = TokenMachine(content)
    return _MACHINES[key]
