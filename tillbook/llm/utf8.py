"""An incremental UTF-8 decoder for streams whose chunks may split multi-byte characters."""

# Decoder state: (continuation bytes still needed, minimum next byte, maximum next byte).
type State = tuple[int, int, int]

_INITIAL_STATE: State = (0, 0, 0)

# Well-formed sequences per the Unicode standard: each lead byte range and its resulting state.
_LEAD_BYTE_RANGES = (
    (0xC2, 0xDF, (1, 0x80, 0xBF)),
    (0xE0, 0xE0, (2, 0xA0, 0xBF)),
    (0xE1, 0xEC, (2, 0x80, 0xBF)),
    (0xED, 0xED, (2, 0x80, 0x9F)),
    (0xEE, 0xEF, (2, 0x80, 0xBF)),
    (0xF0, 0xF0, (3, 0x90, 0xBF)),
    (0xF1, 0xF3, (3, 0x80, 0xBF)),
    (0xF4, 0xF4, (3, 0x80, 0x8F)),
)
_STATE_BY_LEAD_BYTE = {
    byte: state
    for low, high, state in _LEAD_BYTE_RANGES
    for byte in range(low, high + 1)
}


class Utf8Stream:
    """Decodes byte chunks to text, buffering any incomplete trailing character.

    Invalid bytes are replaced with U+FFFD. The output does not depend on chunk boundaries.
    """

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Decode a chunk and return the characters it completes."""
        data = self._held + chunk
        # UTF-8 resynchronises at every lead byte, so the last three bytes determine the state.
        (needed, low, high), consumed = _INITIAL_STATE, 0
        for byte in data[-3:]:
            if needed and low <= byte <= high:
                (needed, low, high), consumed = (needed - 1, 0x80, 0xBF), consumed + 1
            else:
                (needed, low, high), consumed = (
                    _STATE_BY_LEAD_BYTE.get(byte, _INITIAL_STATE),
                    1,
                )
        end = len(data) - (consumed if needed else 0)
        self._held = data[end:]
        return data[:end].decode("utf-8", "replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD for a truncated character, else an empty string."""
        buffered, self._held = self._held, b""
        return "�" if buffered else ""
