"""Incremental UTF-8 decoding for byte streams in which characters may span chunk boundaries."""

# Decoder states. All but the first expect a continuation byte: (min byte, max byte, next state).
(
    _BETWEEN,
    _ONE_MORE,
    _TWO_MORE,
    _THREE_MORE,
    _AFTER_E0,
    _AFTER_ED,
    _AFTER_F0,
    _AFTER_F4,
) = range(8)
_CONTINUATIONS = {
    _ONE_MORE: (0x80, 0xBF, _BETWEEN),
    _TWO_MORE: (0x80, 0xBF, _ONE_MORE),
    _THREE_MORE: (0x80, 0xBF, _TWO_MORE),
    _AFTER_E0: (0xA0, 0xBF, _ONE_MORE),
    _AFTER_ED: (0x80, 0x9F, _ONE_MORE),
    _AFTER_F0: (0x90, 0xBF, _TWO_MORE),
    _AFTER_F4: (0x80, 0x8F, _TWO_MORE),
}
_LEADS = {
    **dict.fromkeys(range(0xC2, 0xE0), _ONE_MORE),
    **dict.fromkeys(range(0xE0, 0xF0), _TWO_MORE),
    **dict.fromkeys(range(0xF0, 0xF5), _THREE_MORE),
    0xE0: _AFTER_E0,
    0xED: _AFTER_ED,
    0xF0: _AFTER_F0,
    0xF4: _AFTER_F4,
}


def _next_state(state: int, byte: int) -> int:
    if state != _BETWEEN:
        min_byte, max_byte, next_state = _CONTINUATIONS[state]
        if min_byte <= byte <= max_byte:
            return next_state
    return _LEADS.get(byte, _BETWEEN)


_TRANSITIONS = [
    bytes(_next_state(state, byte) for byte in range(256)) for state in range(8)
]


class Utf8Stream:
    """Incremental decoder that emits each character as soon as it is complete. Invalid bytes become U+FFFD."""

    def __init__(self) -> None:
        self._state, self._held = _BETWEEN, b""

    def feed(self, data: bytes) -> str:
        # An incomplete character has at most three bytes, so only the last three determine the state.
        state, n_pending = (
            (self._state, len(self._held)) if len(data) < 3 else (_BETWEEN, 0)
        )
        for byte in data[-3:]:
            state = _TRANSITIONS[state][byte]
            n_pending = (
                0 if state == _BETWEEN else 1 if byte in _LEADS else n_pending + 1
            )
        data = self._held + data
        n_complete = len(data) - n_pending
        self._state, self._held = state, data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for reuse."""
        pending, self._state, self._held = self._held, _BETWEEN, b""
        return pending.decode(errors="replace")
