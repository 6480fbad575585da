"""Probabilistic automata learned from examples of a text format.

The examples form a prefix tree with counts. States are merged where the
frequencies of what follows agree within Hoeffding's bound, which turns the tree
into a small automaton that also accepts unseen strings of the format.
"""

from __future__ import annotations

import math
import string

# Characters that credentials use alike; every other character stands for itself.
_GROUPS = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ"]
_SYMBOL = {c: (g[0], -math.log2(len(g))) for g in _GROUPS for c in g}
_SYMBOL |= {c: (c, 0.0) for c in string.punctuation}


class Automaton:
    """States with the number of strings that end in each, and counted transitions."""

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.ends = [0]
        self.moves: list[dict[str, list[int]]] = [{}]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        for text in examples:
            state = 0
            for c in text:
                symbol = _SYMBOL.get(c, (c, 0.0))[0]
                if symbol not in self.moves[state]:
                    self.moves[state][symbol] = [len(self.ends), 0]
                    self.ends.append(0)
                    self.moves.append({})
                move = self.moves[state][symbol]
                move[1] += 1
                state = move[0]
            self.ends[state] += 1
        self._merge()

    def _total(self, state: int) -> int:
        return self.ends[state] + sum(n for _, n in self.moves[state].values())

    def _alike(self, a: int, b: int) -> bool:
        """Whether what follows ``a`` and ``b``, all the way down, may come from the same distribution."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._total(a), self._total(b)
            most = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            # Seldom seen states cannot differ: frequencies are never more than 1 apart.
            if most >= 1:
                continue
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for symbol in self.moves[a].keys() | self.moves[b].keys():
                x, y = self.moves[a].get(symbol), self.moves[b].get(symbol)
                if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > most:
                    return False
                if x and y:
                    pairs.append((x[0], y[0]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the subtree below ``b`` to ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            for symbol, (state, n) in self.moves[b].items():
                if symbol in self.moves[a]:
                    self.moves[a][symbol][1] += n
                    pairs.append((self.moves[a][symbol][0], state))
                else:
                    self.moves[a][symbol] = [state, n]

    def _merge(self) -> None:
        kept = [0]
        settled = {0}
        while True:
            move = next((m for s in kept for m in self.moves[s].values() if m[0] not in settled), None)
            if move is None:
                break
            state = move[0]
            like = next((s for s in kept if self._alike(s, state)), None)
            if like is None:
                kept.append(state)
                settled.add(state)
            else:
                move[0] = like
                self._fold(like, state)
        place = {s: i for i, s in enumerate(kept)}
        self.ends = [self.ends[s] for s in kept]
        self.moves = [{c: [place[t], n] for c, (t, n) in self.moves[s].items()} for s in kept]
        self.totals = [self._total(s) for s in range(len(kept))]

    def likelihood(self, text: str) -> float:
        """Mean log2 probability of a character, or minus infinity outside the format."""
        state, total = 0, 0.0
        for c in text:
            symbol, share = _SYMBOL.get(c, (c, 0.0))
            move = self.moves[state].get(symbol)
            if move is None:
                return -math.inf
            total += math.log2(move[1] / self.totals[state]) + share
            state = move[0]
        return total / len(text) if text else -math.inf
