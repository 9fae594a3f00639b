"""Incremental UTF-8 decoding for token streams, where a token may end mid-character."""

# A state lists the valid range of each remaining byte in the current multibyte sequence.
State = tuple[range, ...]
INITIAL_STATE: State = ()

# Well-formed UTF-8 per the Unicode Standard: lead bytes and their required continuation bytes.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_MULTIBYTE_SEQUENCES = {
    range(0xC2, 0xE0): (_CONTINUATION_BYTES,),
    range(0xE0, 0xE1): (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    range(0xE1, 0xED): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xED, 0xEE): (range(0x80, 0xA0), _CONTINUATION_BYTES),
    range(0xEE, 0xF0): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF0, 0xF1): (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF1, 0xF4): (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF4, 0xF5): (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}
_STATE_BY_LEAD_BYTE = {
    byte: state for leads, state in _MULTIBYTE_SEQUENCES.items() for byte in leads
}
_MAX_PENDING_BYTES = 3


def next_state(state: State, byte: int) -> State:
    """Advance the current sequence if `byte` continues it; otherwise treat it as a lead byte."""
    if state and byte in state[0]:
        return state[1:]
    return _STATE_BY_LEAD_BYTE.get(byte, INITIAL_STATE)


class Utf8StreamDecoder:
    """Emits each character as soon as it is complete, and U+FFFD for each malformed sequence.

    The concatenated output matches decoding all bytes at once, regardless of chunk boundaries.
    """

    def __init__(self) -> None:
        self._state, self._waiting = INITIAL_STATE, b""

    def feed(self, chunk: bytes) -> str:
        """Decode `chunk`, buffering any incomplete trailing sequence for the next call."""
        data = self._waiting + chunk
        # UTF-8 is self-synchronizing: the state depends on at most the last three bytes.
        if len(chunk) > _MAX_PENDING_BYTES:
            self._state, chunk = INITIAL_STATE, chunk[-_MAX_PENDING_BYTES:]
        for byte in chunk:
            self._state = next_state(self._state, byte)
            prefix = b"" if byte in _STATE_BY_LEAD_BYTE else self._waiting
            self._waiting = prefix + byte.to_bytes() if self._state else b""
        return data[: len(data) - len(self._waiting)].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder, returning U+FFFD if the last sequence is incomplete."""
        replacement = "\N{REPLACEMENT CHARACTER}" if self._state else ""
        self._state, self._waiting = INITIAL_STATE, b""
        return replacement
