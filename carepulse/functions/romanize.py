"""Offline Hangul romanization, a stand-in translator for names and addresses.

Each Hangul syllable (U+AC00..U+D7A3) is decomposed arithmetically into its
initial, medial and final jamo and spelled with the Revised Romanization of
Korean letter values; other characters pass through.  Sound changes across
syllables are not applied.  Words are capitalized.
"""

from __future__ import annotations

# Revised Romanization letter values, in Unicode jamo order.
INITIALS = ["g", "kk", "n", "d", "tt", "r", "m", "b", "pp", "s", "ss", "", "j", "jj", "ch", "k", "t", "p", "h"]
MEDIALS = ["a", "ae", "ya", "yae", "eo", "e", "yeo", "ye", "o", "wa", "wae", "oe", "yo", "u", "wo", "we", "wi",
           "yu", "eu", "ui", "i"]
FINALS = ["", "k", "k", "k", "n", "n", "n", "t", "l", "k", "m", "l", "l", "l", "p", "l", "m", "p", "p", "t", "t",
          "ng", "t", "t", "k", "t", "p", "t"]

_BASE = 0xAC00
_LAST = 0xD7A3


def romanize(text: str | None) -> str | None:
    if text is None:
        return None
    out = []
    for ch in text:
        code = ord(ch)
        if _BASE <= code <= _LAST:
            idx = code - _BASE
            out.append(INITIALS[idx // 588] + MEDIALS[(idx % 588) // 28] + FINALS[idx % 28])
        else:
            out.append(ch)
    words = "".join(out).split(" ")
    return " ".join(w[:1].upper() + w[1:] for w in words)


def romanizing_translator(texts: list[str]) -> list[str]:
    """A batch translator with the shape of a hosted translation client."""
    return [romanize(t) for t in texts]
