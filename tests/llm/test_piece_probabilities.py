"""Vocabularies with probabilities: pieces equal those of the vocabulary's own encoder."""

from __future__ import annotations

import random
import struct

from sentencepiece import SentencePieceProcessor

from repopulse.llm.pieces import SPACE, Pieces

NORMAL, UNKNOWN, BYTE, UNIGRAM = 1, 2, 6, 1


def field(number: int, value: bytes | int | float) -> bytes:
    """One field of a model file, which is a protocol buffer."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    tag = number << 3 | (2 if isinstance(value, bytes) else 0)
    length = len(value) if isinstance(value, bytes) else value
    number_of = lambda n: bytes([n]) if n < 128 else bytes([n & 127 | 128]) + number_of(n >> 7)
    return number_of(tag) + number_of(length) + (value if isinstance(value, bytes) else b"")


def made_up_vocabulary(rng: random.Random) -> bytes:
    """A made-up vocabulary over a few letters, each piece with its own probability."""
    letters = ["a", "b", "c", SPACE]
    names = {*letters, *("".join(rng.choice("abc") for _ in range(rng.randint(2, 5))) for _ in range(60))}
    names |= {SPACE + name for name in list(names)[:25] if SPACE not in name}
    entries = [("<unk>", 0.0, UNKNOWN), *((f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256))]
    entries += [(name, -rng.uniform(1, 9) * (1 + len(name) / 3), NORMAL) for name in sorted(names)]
    pieces = b"".join(field(1, field(1, name.encode()) + field(2, score) + field(3, kind)) for name, score, kind in entries)
    trainer = field(3, UNIGRAM) + field(35, 1)
    plain_text = field(1, b"identity") + field(3, 0) + field(4, 0) + field(5, 1)
    return pieces + field(2, trainer) + field(3, plain_text)


def test_pieces_equal_those_of_the_own_encoder():
    rng = random.Random(12)
    for _ in range(3):
        model = made_up_vocabulary(rng)
        own, ours = SentencePieceProcessor(model_proto=model), Pieces(model)
        for length in [0, 1, 5, 40, 300] * 8:
            text = "".join(rng.choice("aaabbbccc  é") for _ in range(length))
            # "a" + "aa" and "aa" + "a" are equally likely, so the order of such pieces is free
            found = list(ours.search(text.replace(" ", SPACE)))
            assert sorted(found) == sorted(own.encode(text)), text
            assert b"".join(ours.spelled[i] for i in found).decode() == text
