"""A trie-backed lexicon with fuzzy matching based on Levenshtein automata."""

from collections.abc import Mapping, Sequence

import numpy as np

MAX_EDITS = 2
MAX_TERM_LETTERS = 28
STEM_WILDCARD = "*"

# Words are truncated to this length, which exceeds the longest term plus the maximum edit distance.
_MAX_WORD_LETTERS = 32
_NO_MATCH = MAX_EDITS + 1
_MASKED_LETTER = ord("*")
# Maps look-alike symbols and digits to the letters they substitute for.
_HOMOGLYPH_TABLE = np.arange(128, dtype=np.uint32)
_HOMOGLYPH_TABLE[list(b"013457@$!")] = list(b"oieastasi")


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. It is lower for short terms to avoid false matches."""
    if term.endswith(STEM_WILDCARD):
        return int(len(term) > 7)
    return 0 if len(term) < 5 else 1 if len(term) < 9 else MAX_EDITS


class Lexicon:
    """Weighted lowercase terms. A term ending in ``*`` is a stem and matches any suffix.

    Trie nodes are numbered in breadth-first order, so each node's children form a contiguous range.
    """

    def __init__(self, terms: Mapping[str, float]):
        spellings = {term: term.removesuffix(STEM_WILDCARD) for term in terms}
        if not all(
            0 < len(letters) <= MAX_TERM_LETTERS for letters in spellings.values()
        ):
            raise ValueError(f"A term must have 1 to {MAX_TERM_LETTERS} letters")
        prefixes = {
            word[:n] for word in spellings.values() for n in range(1, len(word) + 1)
        }
        paths = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        path_to_node = {path: node for node, path in enumerate(paths)}
        parents = [path_to_node[path[:-1]] for path in paths[1:]]

        self.terms = dict(terms)
        self._letter = np.array([0, *(ord(path[-1]) for path in paths[1:])], np.uint32)
        self._first_child = 1 + np.searchsorted(parents, np.arange(len(paths) + 1))
        # Row 0 is for the whole-word term that ends at each node, and row 1 for the stem.
        self._weight = np.zeros((2, len(paths)))
        self._edits = np.full((2, len(paths)), -1)
        self._edits_below = np.zeros(len(paths), np.int64)
        for term, letters in spellings.items():
            terminal_index = int(term != letters), path_to_node[letters]
            self._weight[terminal_index], self._edits[terminal_index] = terms[
                term
            ], allowed_edits(term)
            path_nodes = [path_to_node[letters[:n]] for n in range(len(letters) + 1)]
            self._edits_below[path_nodes] = np.maximum(
                self._edits_below[path_nodes], allowed_edits(term)
            )

    def match(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and edit distance of each word's closest term (weight 0 if none).

        An edit is an insertion, deletion, substitution or adjacent transposition. Homoglyphs such
        as ``1`` for ``i`` and letters masked by ``*`` do not count as edits, and the first letter
        must match. Ties resolve to the term with the highest weight.

        Each word has a bit-parallel automaton with one bitmask per edit count: bit ``i`` is set if
        the current trie path matches the word's first ``i`` letters. All automata traverse the trie
        breadth-first together, and each prunes a branch as soon as it has no active states.
        """
        letters = (
            np.array(words, f"U{_MAX_WORD_LETTERS}")
            .view(np.uint32)
            .reshape(-1, _MAX_WORD_LETTERS)
        )
        accept_bit = np.int64(1) << np.count_nonzero(letters, axis=1)
        letters = np.where(letters < 128, _HOMOGLYPH_TABLE[letters & 127], letters)
        weights = np.zeros((_NO_MATCH + 1, len(words)))

        word_idx, child_idx = np.nonzero(
            letters[:, :1] == self._letter[1 : self._first_child[1]]
        )
        nodes = child_idx + 1
        states = np.repeat(
            (2 << np.arange(_NO_MATCH))[:, None] - 1, len(word_idx), axis=1
        )
        transpositions = np.zeros_like(states)
        while len(word_idx):
            word_letters = letters[word_idx]
            letter_matches = (word_letters == self._letter[nodes, None]) | (
                word_letters == _MASKED_LETTER
            )
            match_masks = np.packbits(letter_matches, axis=1, bitorder="little").view(
                "<u4"
            )[:, 0]
            states, transpositions = _advance_automata(
                states, transpositions, match_masks.astype(np.int64) << 1
            )
            states &= 2 * accept_bit[word_idx] - 1

            for term_type, accepted in enumerate(
                (states & accept_bit[word_idx], states)
            ):
                edits = np.count_nonzero(accepted == 0, axis=0)
                is_match = edits <= self._edits[term_type, nodes]
                np.maximum.at(
                    weights,
                    (edits[is_match], word_idx[is_match]),
                    self._weight[term_type, nodes[is_match]],
                )

            is_active = states[self._edits_below[nodes], np.arange(len(nodes))] != 0
            child_counts = np.where(
                is_active, self._first_child[nodes + 1] - self._first_child[nodes], 0
            )
            parent_idx = np.repeat(np.arange(len(nodes)), child_counts)
            child_offsets = (
                np.arange(len(parent_idx))
                - (np.cumsum(child_counts) - child_counts)[parent_idx]
            )
            word_idx = word_idx[parent_idx]
            nodes = self._first_child[nodes[parent_idx]] + child_offsets
            states = states[:, parent_idx]
            transpositions = transpositions[:, parent_idx]

        edits = (weights > 0).argmax(axis=0)
        return weights[edits, np.arange(len(words))], edits


def _advance_automata(
    states: np.ndarray, transpositions: np.ndarray, match_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Consume one letter and return the next states and pending transpositions.

    ``match_masks`` marks the positions at which each word contains that letter.
    """
    next_states = ((states << 1) & match_masks) | (transpositions & (match_masks << 1))
    for edits in range(1, _NO_MATCH):
        next_states[edits] |= (
            states[edits - 1] | (states[edits - 1] | next_states[edits - 1]) << 1
        )
    next_transpositions = np.zeros_like(states)
    next_transpositions[1:] = (states[:-1] << 2) & match_masks
    return next_states, next_transpositions
