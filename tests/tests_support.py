"""Plain-Python versions of the tokeniser and token-hash embedder, for brute-force checks."""

import hashlib
import re


def words_python(text: str) -> list[str]:
    return re.findall(r"[a-z][a-z0-9_'-]+", text.lower())


def token_hash_python(text: str) -> list[float]:
    vec = [0.0] * 64
    for w in words_python(text):
        h = int(hashlib.md5(w.encode("utf-8")).hexdigest()[:8], 16)
        vec[h % 64] += 1.0 if (h // 64) % 2 == 0 else -1.0
    return vec


def assert_chunk_rules(text: str, chunks: list, size: int, overlap: int, tail: str) -> None:
    """Check one normalised text's chunks against the chunking rules."""
    chunks = sorted(chunks, key=lambda c: c.chunk_id)
    assert [c.chunk_id for c in chunks] == list(range(len(chunks))) and bool(chunks) == bool(text)
    starts = [c.start for c in chunks]
    steps = [max(c.length - overlap, 1) for c in chunks]
    assert starts == [sum(steps[:i]) for i in range(len(chunks))]
    for c in chunks:
        window = text[c.start:c.start + size]
        assert c.text == window[:c.length]
        # A chunk ends with the window's last period if that lies late enough, else with the window.
        late = "." in window[int(size * 0.6):]
        assert c.text.endswith(".") and "." not in window[c.length:] if late else c.length == len(window)
    ends = [c.start + c.length for c in chunks]
    if chunks and tail == "stop":
        assert ends[-1] == len(text) and all(e < len(text) for e in ends[:-1])
    elif chunks:
        assert starts[-1] < len(text) <= starts[-1] + steps[-1]
