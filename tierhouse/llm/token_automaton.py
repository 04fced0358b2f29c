"""Compile templates with optional regions and placeholders into word-level automata.

Markup:

- `[ ... ]` marks an optional region, and may be nested.
- `{name:8}` is a placeholder that matches any one to eight words and captures them as `name`.
- `license|licence` matches one word with alternative spellings.

All other words are required and must match in exact sequence. Punctuation, whitespace and ASCII case are ignored.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_TO_WORDS = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_WORD_PATTERN = r"[0-9A-Za-z\x80-\U0010FFFF]+"
_MARKUP = re.compile(
    rf"\{{(?P<name>\w+):(?P<most>[1-9]\d*)\}}|(?P<spellings>{_WORD_PATTERN}(?:\|{_WORD_PATTERN})*)|[\[\]{{}}|]"
)


def split_words(text: bytes) -> list[bytes]:
    """Split `text` into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_TO_WORDS).split()


@dataclass(frozen=True)
class Match:
    """A matched span of words from `start` (inclusive) to `end` (exclusive), with its placeholder captures."""

    start: int
    end: int
    replaced: dict[str, str]


class TokenAutomaton:
    """An NFA where state i advances to i + 1 by consuming a word, or to a later state by an epsilon transition."""

    def __init__(self, markup: str):
        # Each state consumes either one of a set of spellings, or any word as part of a named placeholder.
        self._takes: list[frozenset[bytes] | str] = []
        epsilon_edges, bracket_stack = [], []
        for token in _MARKUP.finditer(markup):
            current_state = len(self._takes)
            if token["spellings"]:
                self._takes.append(frozenset(split_words(token["spellings"].encode())))
            elif token["name"]:
                self._takes += [token["name"]] * int(token["most"])
                epsilon_edges += [
                    (state, len(self._takes))
                    for state in range(current_state + 1, len(self._takes))
                ]
            elif token[0] == "[":
                bracket_stack.append(current_state)
            elif token[0] == "]" and bracket_stack:
                epsilon_edges.append((bracket_stack.pop(), current_state))
            else:
                raise ValueError(
                    f"misplaced {token[0]!r} at position {token.start()} of the template"
                )
        if bracket_stack:
            raise ValueError("an optional region of the template is not closed")

        self._final = len(self._takes)
        self._reach = [{state} for state in range(self._final + 1)]
        for state, target in sorted(epsilon_edges, reverse=True):
            self._reach[state] |= self._reach[target]
        skippable = {
            state for start, end in epsilon_edges for state in range(start, end)
        }
        literals = {
            state: expected
            for state, expected in enumerate(self._takes)
            if not isinstance(expected, str)
        }
        self._mandatory = list(
            dict.fromkeys(
                expected
                for state, expected in literals.items()
                if state not in skippable
            )
        )
        if not self._mandatory or not self._reach[0] <= literals.keys():
            raise ValueError(
                "a template needs mandatory wording and must not begin with a replaceable region"
            )
        self._openers = frozenset().union(
            *(literals[state] for state in self._reach[0])
        )

    def find(self, words: Sequence[bytes], vocabulary: set[bytes]) -> Iterator[Match]:
        """Yield non-overlapping leftmost-longest matches. `vocabulary` is the set of `words`."""
        if any(map(vocabulary.isdisjoint, self._mandatory)):
            return
        last_match_end = 0
        for start, word in enumerate(words):
            if (
                word in self._openers
                and start >= last_match_end
                and (match := self._longest(words, start))
            ):
                last_match_end = match.end
                yield match

    def _longest(self, words: Sequence[bytes], start: int) -> Match | None:
        # Map each active state to the words captured on its path. When paths merge, keep the one with fewest captures.
        active_states = dict.fromkeys(sorted(self._reach[0]), ())
        longest_match = None
        for position in range(start, len(words)):
            next_states = {}
            for state, captures in active_states.items():
                expected = self._takes[state]
                if isinstance(expected, str):
                    captures = (*captures, (expected, words[position]))
                elif words[position] not in expected:
                    continue
                for target in sorted(self._reach[state + 1]):
                    next_states[target] = min(
                        next_states.get(target, captures), captures, key=len
                    )
            if self._final in next_states:
                longest_match = position + 1, next_states.pop(self._final)
            if not (active_states := next_states):
                break
        if longest_match is None:
            return None
        capture_groups = {}
        for name, word in longest_match[1]:
            capture_groups.setdefault(name, []).append(word.decode(errors="replace"))
        return Match(
            start,
            longest_match[0],
            {name: " ".join(parts) for name, parts in capture_groups.items()},
        )
