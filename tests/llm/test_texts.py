import random
import re

from tenderlens.llm import texts
from tests.llm.corpus import generate_text


def test_blocks_preserve_text_and_word_boundaries(monkeypatch):
    monkeypatch.setattr(texts, "BLOCK_BYTES", 7)
    text = (generate_text(random.Random(0), 50) + " " + "x" * 30).encode()
    blocks = list(texts.blocks(text))
    assert len(blocks) > 10 and b"".join(blocks) == text
    assert [word for block in blocks for word in block.split()] == text.split()
    assert not list(texts.blocks(b""))


def test_tokens_and_hashes_map_one_to_one(monkeypatch):
    monkeypatch.setattr(texts, "BLOCK_BYTES", 100)
    text = f"{generate_text(random.Random(1), 3000)} Año, año!!\tab ba | |\n\x0b{'y' * 70}.".encode()
    tokens = re.findall(rb"[A-Za-z0-9\x80-\xff]+|[^\sA-Za-z0-9\x80-\xff]+", text)
    pairs = set(zip(tokens, texts.token_hashes(text).tolist(), strict=True))
    assert (
        len(pairs) == len(set(tokens)) == len({token_hash for _, token_hash in pairs})
    )
    assert len(texts.token_hashes(b" \n")) == len(texts.token_hashes(b"")) == 0
