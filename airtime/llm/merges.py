"""Backtracking byte-pair encoding (BPE), which avoids applying the merge rules to the whole word.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of that pair's
text. The unique valid sequence can therefore be found from left to right: try the longest matching token first, and
backtrack when no token is compatible with the previous one.
"""

import ahocorasick

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 500_000


class BacktrackingEncoder:
    """BPE encoder built from ``pieces``, which maps each mergeable piece to its id and score.

    The highest-scoring merge is applied first, with ties broken from left to right.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        token_ids = {
            piece: token
            for piece, (token, _) in pieces.items()
            if self.merge(piece) == [piece]
        }
        self._texts = {token: piece for piece, token in token_ids.items()}
        self._shorter = {
            token: _longest_proper_prefix(piece, token_ids)
            for piece, token in token_ids.items()
        }
        self._fits: dict[int, bool] = {}
        # Match against the reversed word so the automaton reports tokens by their start position.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, token in token_ids.items():
            self._automaton.add_word(piece[::-1], token)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a non-empty word. Each of its characters must be a piece in the vocabulary.

        The tokens before a position are always the unique encoding of that prefix, so a position that failed once
        would fail again. Failed positions are recorded in a bitset, which keeps the search linear in time.
        """
        token_texts = self._texts
        prefix_tokens = self._shorter
        word_length = len(word)
        longest_matches = dict(reversed(list(self._automaton.iter(word[::-1]))))
        failed_positions = bytearray(word_length // 8 + 1)
        tokens: list[int] = []
        position = 0
        token = longest_matches[word_length - 1]
        while True:
            end = position + len(token_texts[token])
            if not failed_positions[end >> 3] >> (end & 7) & 1 and (
                not tokens or self._compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == word_length:
                    return tokens
                position = end
                token = longest_matches[word_length - 1 - end]
                continue
            token = prefix_tokens[token]
            while token == _NO_TOKEN:
                failed_positions[position >> 3] |= 1 << (position & 7)
                position -= len(token_texts[tokens[-1]])
                token = prefix_tokens[tokens.pop()]

    def merge(self, text: str) -> list[str]:
        """Apply the BPE merge rules directly. Intended for short texts of one or two tokens."""
        parts = list(text)
        get_score = self._scores.get
        no_merge_score = float("-inf")
        scores = [
            get_score(left + right, no_merge_score)
            for left, right in zip(parts, parts[1:])
        ]
        while scores and (best_score := max(scores)) > no_merge_score:
            index = scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del scores[index]
            if index:
                scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], no_merge_score
                )
            if index < len(scores):
                scores[index] = get_score(
                    parts[index] + parts[index + 1], no_merge_score
                )
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        is_compatible = self._fits.get(left << 32 | right)
        if is_compatible is None:
            if len(self._fits) >= _PAIR_CACHE_SIZE:
                self._fits.clear()
            pair = [self._texts[left], self._texts[right]]
            is_compatible = self._fits[left << 32 | right] = (
                self.merge("".join(pair)) == pair
            )
        return is_compatible


def _longest_proper_prefix(piece: str, token_ids: dict[str, int]) -> int:
    return next(
        (
            token_ids[piece[:end]]
            for end in range(len(piece) - 1, 0, -1)
            if piece[:end] in token_ids
        ),
        _NO_TOKEN,
    )
