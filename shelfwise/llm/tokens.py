"""Token ids of texts, from a public byte-level BPE vocabulary file."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

#: How this family of vocabularies splits a text before merging bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space so long that ``tiktoken`` may run out of stack; it fails at about ten times this length.
_LONG_SPACE = 100_000


def _bytes_of_letters() -> dict[str, int]:
    """Vocabulary files spell each byte as a letter: visible ones as themselves, the rest from U+0100 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def text_encoder(tokenizer_file: str) -> Callable[[str | None], array]:
    """A function from a text to its token ids, those of the file's own tokenizer.

    The vocabulary is read from the file; ``tiktoken`` merges the bytes, which
    takes a quarter of the time. Texts in which a special token is written out,
    which has an id of its own, or with very long white space go to the
    tokenizer itself. A NULL text has no ids.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    byte_of = _bytes_of_letters()
    ranks = {
        bytes(byte_of[c] for c in token): rank
        for token, rank in tokenizer.get_vocab().items()
        if token not in special
    }
    fast = tiktoken.Encoding("file", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    long_space = re.compile(rf"(?<!\s)\s{{{_LONG_SPACE}}}")

    def encode(text: str | None) -> array:
        text = text or ""
        if any(token in text for token in special) or (len(text) >= _LONG_SPACE and long_space.search(text)):
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids)
        return array("I", fast(text))

    return encode
