"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to token ids.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). A nondeterministic transducer can therefore guess where the current token
starts and validate it against the previous token. The determinized transducer buffers the bytes on which candidate
tokenizations still disagree. This buffer is the state, and its size is bounded by the vocabulary, not by the input.
"""

import math
from collections.abc import Mapping
from os.path import commonprefix

TokenIds = tuple[int, ...]

_MAX_ARCS = 250_000
_BYTES = [bytes([byte]) for byte in range(256)]


def compile_merges(ranks: Mapping[bytes, int]) -> dict[tuple[int, int], int]:
    """Build the merge table, mapping each pair of token ids to its merged id. Some tokens may be unreachable."""
    merges = {}
    for token, rank in ranks.items():
        parts = [_BYTES[byte] for byte in token]
        while len(parts) > 2:
            min_rank, i = min(
                (ranks.get(parts[i] + parts[i + 1], math.inf), i)
                for i in range(len(parts) - 1)
            )
            if min_rank == math.inf:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            if any(len(part) > 1 and ranks[part] > rank for part in parts):
                raise ValueError(
                    f"The ranks are not an order of merges: {token!r} comes before one of its parts."
                )
            merges[ranks[parts[0]], ranks[parts[1]]] = rank
    return merges


class Transducer:
    """BPE transducer that builds arcs lazily and clears its cache when it reaches ``max_arcs``."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        merges: Mapping[tuple[int, int], int],
        max_arcs: int = _MAX_ARCS,
    ) -> None:
        self._ranks = ranks
        self._merges = merges
        self._max_arcs = max_arcs
        self._parts = {token: pair for pair, token in merges.items()}
        self._made = {
            token: rank
            for token, rank in ranks.items()
            if len(token) == 1 or rank in self._parts
        }
        self._sizes = {rank: len(token) for token, rank in self._made.items()}
        self._beginnings = {
            token[:size] for token in self._made for size in range(1, len(token) + 1)
        }
        self._forget()

    def _forget(self) -> None:
        self._arcs: dict[bytes, tuple[TokenIds, bytes]] = {}
        self._endings: dict[bytes, TokenIds] = {b"": ()}

    def encode(self, piece: bytes) -> list[int]:
        """Encode one pre-tokenized piece. A piece that is in the vocabulary maps directly to its token id."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, state = self.feed(b"", piece)
        ids += self.finish(state)
        return ids

    def feed(self, state: bytes, data: bytes) -> tuple[list[int], bytes]:
        """Consume ``data`` and return the emitted token ids and the next state. The initial state is empty."""
        ids: list[int] = []
        for byte in data:
            pending = state + _BYTES[byte]
            emitted_ids, state = self._arcs.get(pending) or self._add_arc(pending)
            ids += emitted_ids
        return ids, state

    def finish(self, state: bytes) -> TokenIds:
        """Return the remaining token ids to emit if the input ends in ``state``."""
        if (cached := self._endings.get(state)) is not None:
            return cached
        for start in range(len(state)):
            if (last_id := self._made.get(state[start:])) is not None:
                prefix_ids = self.finish(state[:start])
                if not prefix_ids or self._stay_apart(prefix_ids[-1], last_id):
                    break
        final_ids = self._endings[state] = (*prefix_ids, last_id)
        return final_ids

    def _add_arc(self, pending: bytes) -> tuple[TokenIds, bytes]:
        if len(self._arcs) >= self._max_arcs:
            self._forget()
        candidates = [
            self.finish(pending[:start])
            for start in range(len(pending))
            if pending[start:] in self._beginnings
        ]
        emitted_ids = commonprefix(candidates)
        arc = self._arcs[pending] = (
            emitted_ids,
            pending[sum(map(self._sizes.get, emitted_ids)) :],
        )
        return arc

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether no merge crosses the boundary between two tokens, by undoing their merges in reverse order."""
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if left in self._parts and (left > right or right not in self._parts):
                rank_limit, left = left, self._parts[left][1]
            elif right in self._parts:
                # Equal-rank merges apply left to right, so the merge across the boundary takes precedence.
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False
