"""Minimal acyclic transducer from words to sequences of token ids.

States that accept the same endings are one state, so suffixes are shared. Each
transition holds how many words come before it; the sum along a path is the
number of the word, which finds its ids in a flat table."""

from __future__ import annotations

import numpy as np


def compile_lexicon(words: dict[bytes, list[int]]) -> dict[str, np.ndarray]:
    """Arrays of the transducer for the given words (without the empty word)."""
    ordered = sorted(word for word in words if word)
    known: dict[tuple, int] = {}
    sizes: list[int] = []
    states: list[tuple] = []

    def settle(node: list) -> int:
        """Number of the one state that accepts what ``node`` accepts."""
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            sizes.append(node[0] + sum(sizes[target] for _, target in node[1]))
        return known[key]

    path, last = [[False, []]], b""
    for word in [*ordered, b""]:
        shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        while len(path) > shared + 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(node)))
        path.extend([False, []] for _ in word[shared:])
        if word:
            path[-1][0] = True
        last = word
    root = settle(path[0])

    moves = []
    for state, (final, targets) in enumerate(states):
        before = int(final)
        for label, target in targets:
            moves.append((state * 256 + label, target, before))
            before += sizes[target]
    table = np.array(moves, np.int64).reshape(-1, 3)
    ids = [np.array(words[word], np.uint32) for word in ordered]
    return {
        "moves": table[:, 0],
        "targets": table[:, 1].astype(np.int32),
        "skips": table[:, 2].astype(np.int32),
        "final": np.array([final for final, _ in states], bool),
        "root": np.array([root], np.int64),
        "ids": np.concatenate([*ids, np.zeros(0, np.uint32)]),
        "starts": np.cumsum([0, *map(len, ids)]),
    }


def look_up(lexicon: dict[str, np.ndarray], words: list[bytes]) -> list[bytes | None]:
    """The ids of each word as little-endian 32-bit integers, or None. All words
    take their steps through the automaton together."""
    if not words or not len(lexicon["moves"]):
        return [None] * len(words)
    data = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    state = np.full(len(words), lexicon["root"][0])
    number = np.zeros(len(words), np.int64)
    active = np.flatnonzero(lengths)
    for step in range(int(lengths.max())):
        active = active[lengths[active] > step]
        move = state[active] * 256 + data[starts[active] + step]
        at = np.minimum(np.searchsorted(lexicon["moves"], move), len(lexicon["moves"]) - 1)
        found = lexicon["moves"][at] == move
        state[active[~found]] = -1
        active, at = active[found], at[found]
        state[active] = lexicon["targets"][at]
        number[active] += lexicon["skips"][at]
        if not len(active):
            break
    ends = (state >= 0) & (lengths > 0) & lexicon["final"][state]
    ids, bounds = lexicon["ids"], lexicon["starts"]
    return [ids[bounds[n] : bounds[n + 1]].tobytes() if end else None for n, end in zip(number, ends, strict=True)]
