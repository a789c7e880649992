"""Token ids of texts, as the ``tokenizers`` library gives them, at several times its speed."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

#: How the word vocabularies split a text; white space separates and is dropped.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same split for the characters that ``_PLAIN`` admits.
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Characters whose class and lower case are the same in every Unicode version and library:
#: ASCII, Latin letters with marks, dashes, quotes, the ellipsis and the euro sign.
_NOT_PLAIN = re.compile("[^\t-\r -~\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-\u012f\u0131-\u024f\u2010-\u2027\u20ac]")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def text_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """A function from a text to its ids, without special tokens, for a tokenizer's JSON.

    A lower-casing word vocabulary whose pieces mark word ends is run through ``tiktoken``: a
    space after each word plays the word-end mark, and ids serve as merge ranks because the
    vocabulary lists its merges in order. Texts with rare characters or with the text of a special
    token, and all other vocabularies, go through ``tokenizers`` itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)

    def by_library(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    spec = json.loads(tokenizer_json)
    steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
    splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    if (spec["model"].get("end_of_word_suffix") != "</w>" or steps != ["NFC", "Replace", "Lowercase"]
            or splits[0].get("pattern") != {"Regex": WORD_SPLIT}):
        return by_library
    special = [t["content"] for t in spec["added_tokens"]]
    letters = _byte_letters()
    ranks = {}
    for piece, rank in spec["model"]["vocab"].items():
        if piece not in special:
            body = piece.removesuffix("</w>")
            ranks[bytes(letters[c] for c in body) + b" " * (body != piece)] = rank
    words = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if _NOT_PLAIN.search(text) or any(s in text for s in special):
            return by_library(text)
        return words.encode_ordinary(" ".join(_WORDS.findall(text.lower())) + " ")

    return encode
