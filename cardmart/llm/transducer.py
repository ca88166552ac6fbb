"""A byte-pair vocabulary compiled into a finite-state token counter.

For every prefix of a text there is exactly one token that ends it, and a
sequence of tokens is the right one whenever each two neighbours are what
merging makes of the two together.  So reading one more character needs only
the recent past: the longest ending of the text that some longer piece could
continue, and for each place inside it the token that ended there.  These are
the states.  A transition carries the change in the number of tokens, which may
be negative when a character completes a longer piece.  States are built when a
text first reaches them and there are finitely many.

A space after anything but a space can't merge to its left.  It brings the
machine to the same state from wherever it was, so the map of a chunk that is
cut there has one value, and maps are composed by adding their counts.
"""

from __future__ import annotations

import functools

from cardmart.llm.pieces import REMEMBERED, encoder

#: States and neighbouring tokens remembered before a worker starts afresh.
COMPILED = 400_000


class TokenCounter:
    def __init__(self, model: bytes):
        own = encoder(model)
        self._segments = own.segments
        self._score = own.scores
        self._alphabet = {c for p in own.scores for c in p}
        self._open = {p[:k] for p in own.scores for k in range(1, len(p))}
        self._whole: dict[str, bool] = {}
        self._reset()
        self._counts: dict[str, int] = {}

    def _reset(self) -> None:
        #: A state is (ending, tokens at each place in it, token counts there
        #: relative to the last place); the first has read nothing.
        self._states = [("", (None,), (0,))]
        self._number = {self._states[0]: 0}
        self._next: list[dict[str, tuple[int, int]]] = [{}]
        self._fits: dict[tuple[str, str], bool] = {}

    def _merge(self, text: str) -> list[str]:
        """Plain byte-pair merging of a short text: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1),
                       key=lambda i: (self._score.get(parts[i] + parts[i + 1], -1e30), -i))
            if parts[best] + parts[best + 1] not in self._score:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _is_token(self, text: str) -> bool:
        if text not in self._score:
            return False
        if text not in self._whole:
            self._whole[text] = self._merge(text) == [text]
        return self._whole[text]

    def _neighbours(self, left: str | None, right: str) -> bool:
        if left is None:
            return True
        if (left, right) not in self._fits:
            self._fits[left, right] = self._merge(left + right) == [left, right]
        return self._fits[left, right]

    def _step(self, state: int, char: str) -> tuple[int, int]:
        """Compile the transition: (next state, change in the number of tokens)."""
        ending, tokens, counts = self._states[state]
        if char not in self._alphabet:
            self._next[state][char] = 0, len(char.encode())
            return self._next[state][char]
        read = ending + char
        k = next(k for k in range(len(read)) if self._is_token(read[k:])
                 and self._neighbours(tokens[k], read[k:]))
        change = counts[k] + 1
        tokens += (read[k:],)
        counts = tuple(c - change for c in counts) + (0,)
        cut = next((k for k in range(len(read)) if read[k:] in self._open), len(read))
        new = read[cut:], tokens[cut:], counts[cut:]
        if new not in self._number:
            self._number[new] = len(self._states)
            self._states.append(new)
            self._next.append({})
        self._next[state][char] = self._number[new], change
        return self._next[state][char]

    def _run(self, segment: str) -> int:
        """Tokens of a segment, read from the first state."""
        if len(self._states) > COMPILED or len(self._fits) > 2 * COMPILED:
            self._reset()
        state, total, step = 0, 0, self._next
        for char in segment:
            state, change = step[state].get(char) or self._step(state, char)
            total += change
        return total

    def count(self, text: str, led: bool = False) -> int:
        """Tokens of a text without begin or end tokens; ``led`` if it already
        starts with a space, as the later chunks of a text do.  Whole segments, which
        lead from the first state to a place where it can be taken up again,
        are remembered as single transitions."""
        counts = self._counts
        if len(counts) > REMEMBERED:
            counts.clear()
        total = 0
        for segment in self._segments(text, led):
            n = counts.get(segment)
            if n is None:
                n = counts[segment] = self._run(segment)
            total += n
        return total


@functools.lru_cache(maxsize=2)
def counter(model: bytes) -> TokenCounter:
    """The compiled counter of a model, kept for the later tasks of a worker."""
    return TokenCounter(model)
