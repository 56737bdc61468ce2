"""State machines for byte-level BPE: encoding bytes to tokens and decoding bytes to text."""

from os.path import commonprefix

# Bounds the size of a transducer's caches. Each entry takes about 200 bytes.
MAX_ENTRIES = 600_000

_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
_NO_MERGE = float("inf")


class MergeTransducer:
    """Byte-pair encoding as a finite-state transducer that reads each byte once, left to right.

    A token sequence is the encoding of its bytes if and only if no merge applies across adjacent
    tokens (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). This
    defines a nondeterministic transducer that traverses the vocabulary trie and may end a token
    wherever that token can follow the previous one.

    The transducer is determinized lazily: each arc is built on first use. A state represents all
    active paths and their pending tokens, and is identified by the bytes read but not yet emitted.
    An arc emits the common prefix of those paths, so the lookahead depends on the vocabulary rather
    than on the input length.
    """

    def __init__(self, ranks: dict[bytes, int], max_entries: int = MAX_ENTRIES):
        self._ranks = ranks
        self._max_entries = max_entries
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._inner_nodes = {
            token[:size] for token in ranks for size in range(len(token))
        }
        self._forget()

    def encode(self, pretoken: bytes) -> list[int]:
        """Encode a pre-token as token ids. An exact vocabulary match yields a single id."""
        if pretoken in self._ranks:
            return [self._ranks[pretoken]]
        state, ids = b"", []
        for byte in pretoken:
            state, emitted = self.step(state, byte)
            ids += emitted
        ids += self.finish(state)
        return ids

    def step(self, state: bytes, byte: int) -> tuple[bytes, tuple[int, ...]]:
        """Consume one byte and return the next state and the ids that later input cannot change."""
        pending = state + _SINGLE_BYTES[byte]
        return self._arcs.get(pending) or self._add_arc(pending)

    def finish(self, state: bytes) -> tuple[int, ...]:
        """Return the ids to emit at end of input: the only path that ends on a token boundary."""
        if state not in self._finals:
            self._finals[state] = next(
                (*path, last_id)
                for start in range(len(state))
                if (last_id := self._ranks.get(state[start:])) is not None
                and self._may_follow((path := self.finish(state[:start]))[-1:], last_id)
            )
        return self._finals[state]

    def _add_arc(self, pending: bytes) -> tuple[bytes, tuple[int, ...]]:
        if (
            len(self._arcs) + len(self._finals) + len(self._neighbors)
            > self._max_entries
        ):
            self._forget()
        active_paths = [
            self.finish(pending[:start])
            for start in range(len(pending) + 1)
            if pending[start:] in self._inner_nodes
        ]
        common_ids = commonprefix(active_paths)
        n_bytes = sum(len(self._tokens[rank]) for rank in common_ids)
        self._arcs[pending] = pending[n_bytes:], common_ids
        return self._arcs[pending]

    def _may_follow(self, previous: tuple[int, ...], rank: int) -> bool:
        """Check that BPE produces exactly this token when it follows the previous one, if any."""
        pair = (*previous, rank)
        if pair not in self._neighbors:
            tokens = [self._tokens[token_id] for token_id in pair]
            self._neighbors[pair] = self._merge(b"".join(tokens)) == tokens
        return self._neighbors[pair]

    def _merge(self, data: bytes) -> list[bytes]:
        """Apply BPE merges until none remain, lowest rank first and leftmost on ties."""
        get_rank = self._ranks.get
        parts = [_SINGLE_BYTES[byte] for byte in data]
        pair_ranks = [
            get_rank(data[i : i + 2], _NO_MERGE) for i in range(len(data) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) < _NO_MERGE:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return parts

    def _forget(self) -> None:
        self._arcs: dict[bytes, tuple[bytes, tuple[int, ...]]] = {}
        self._finals: dict[bytes, tuple[int, ...]] = {b"": ()}
        self._neighbors: dict[tuple[int, ...], bool] = {}


class IncrementalUtf8Decoder:
    """Streaming UTF-8 decoder that handles tokens ending in the middle of a character.

    The state is the incomplete character and the number of bytes it still needs. Invalid UTF-8 is
    replaced with U+FFFD, and the output does not depend on how the input is chunked.
    """

    def __init__(self):
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Decode `data` and return the complete characters, buffering any incomplete one."""
        data = self._unfinished + data
        n_pending = n_missing = 0
        # A lead byte resets the state, so the last three bytes determine the final state.
        for byte in data[-3:]:
            if byte >= 0xC0:
                n_pending = 1
                n_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif byte >= 0x80 and n_missing > 1:
                n_pending = n_pending + 1
                n_missing = n_missing - 1
            else:
                n_pending = n_missing = 0
        n_complete = len(data) - n_pending
        self._unfinished = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the decoder, treating an incomplete trailing character as invalid."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")
