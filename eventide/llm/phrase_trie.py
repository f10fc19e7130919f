"""Double-array tries over word hashes, walked from all places of a text at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class PhraseTrie:
    """A node is a slot; its child for a digit is the slot `base` + digit, if that one's `check` is the node.

    Each word takes two steps, one for either half of its number's bits, so
    that a node has few children even where a word has many successors.
    """

    words: np.ndarray  # the words' hashes, sorted
    base: np.ndarray
    check: np.ndarray
    ends: np.ndarray  # each phrase's last slot

    @classmethod
    def build(cls, phrases: np.ndarray) -> PhraseTrie:
        """From distinct rows of up to as many word hashes as there are columns; 0 fills short ones."""
        words = np.unique(phrases[phrases > 0])
        if len(words) >= 1 << 24:
            raise ValueError("a trie holds up to 2^24 different words")
        numbers, bits = np.searchsorted(words, phrases), _digit_bits(words)
        at, parents, steps, count = np.zeros(len(phrases), np.int64), [], [], 1
        for column in range(phrases.shape[1]):
            rows = np.flatnonzero(phrases[:, column])
            for shift in (bits, 0):
                digit = numbers[rows, column] >> shift & (1 << bits) - 1
                found, child = np.unique((at[rows] << bits) + digit, return_inverse=True)
                parents.append(found >> bits)
                steps.append(found & (1 << bits) - 1)
                at[rows] = count + child
                count += len(found)
        parent, step = np.concatenate(parents), np.concatenate(steps)
        bases, size = _places(parent, step, count, 1 << bits)
        slots = np.concatenate([[0], bases[parent] + step])
        base, check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        base[slots], check[slots[1:]] = bases, slots[parent]
        return cls(words, base, check, slots[at])

    def visits(self, text: np.ndarray, pieces: np.ndarray, longest: int) -> list[np.ndarray]:
        """The slots reached after 1, 2, ... `longest` words from every place of a text, within pieces only."""
        numbers, bits = np.searchsorted(self.words, text), _digit_bits(self.words)
        known = self.words[np.minimum(numbers, len(self.words) - 1)] == text if len(self.words) else np.zeros(len(text), bool)
        place, out = np.flatnonzero(known), []
        state = np.zeros(len(place), np.int32)
        for ahead in range(longest):
            inside = place + ahead < len(text)
            place, state = place[inside], state[inside]
            fits = known[place + ahead] & (pieces[place + ahead] == pieces[place])
            place, state = place[fits], state[fits]
            for shift in (bits, 0):
                following = self.base[state] + (numbers[place + ahead] >> shift & (1 << bits) - 1).astype(np.int32)
                fits = self.check[following] == state
                place, state = place[fits], following[fits]
            out.append(state)
        return out


def _digit_bits(words: np.ndarray) -> int:
    return max(1, -(-len(words).bit_length() // 2))


def _places(parent: np.ndarray, step: np.ndarray, count: int, digits: int) -> tuple[np.ndarray, int]:
    """A base for each node such that no two children share a slot, and the number of slots.  `parent` is sorted.

    Nodes with children for many digits get slots of their own, side by side.
    The others try random places, all at once and the larger ones first, until
    each has found one whose slots are free.
    """
    children = np.bincount(parent, minlength=count)
    first, most = np.cumsum(children) - children, max(1, digits // 16)
    bases, crowded = np.zeros(count, np.int64), np.flatnonzero(children > most)
    bases[crowded] = digits * np.arange(1, len(crowded) + 1)
    taken = np.zeros(max(digits * (len(crowded) + 2), 3 * len(parent) // 2 + 2 * digits), bool)
    taken[0] = True
    edges = children[parent] > most
    taken[bases[parent[edges]] + step[edges]] = True
    random = np.random.default_rng(1)
    while most:
        waiting = np.flatnonzero((children > most // 2) & (children <= most))
        while len(waiting):
            sizes = children[waiting]
            owner = np.repeat(np.arange(len(waiting)), sizes)
            edge = np.arange(len(owner)) + np.repeat(first[waiting] - np.cumsum(sizes) + sizes, sizes)
            trial = random.integers(0, len(taken) - digits, len(waiting))
            slots = trial[owner] + step[edge]
            claimed = np.zeros(len(slots), bool)
            claimed[np.unique(slots, return_index=True)[1]] = True
            fits = np.bincount(owner, ~claimed | taken[slots], len(waiting)) == 0
            bases[waiting[fits]] = trial[fits]
            taken[slots[fits[owner]]] = True
            waiting = waiting[~fits]
            if fits.mean() < 0.02:
                taken = np.concatenate([taken, np.zeros(len(taken) // 4, bool)])
        most //= 2
    return bases, len(taken) + digits
