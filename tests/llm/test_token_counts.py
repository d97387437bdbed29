"""Token counts against the tokenizer's own, on made-up texts."""

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from pitchwire.llm import token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "  ", "\n\n a", "a \n", "don't  stop", "\u00A0x\u2003\u3000y ", "\x1c\x1d a\x1fb", "\u180E z", "x<|endoftext|> <|endoftext|>", " <|endoftext|>\n", "é🎉 भारत\u200D", "12 3456.78", "\x85a", "a" * 5000]


def counts(texts):
    # The library itself, with its defaults for strings inside texts.
    tokenizer = Tokenizer.from_file(FILE)
    return [len(e) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_match_the_tokenizer(spark, monkeypatch):
    rng = random.Random(1)
    parts = [*ODD, "the", " of", "Stone", "\t", "'s", "!?", "  ", "word "]
    texts = [None, *ODD] + ["".join(rng.choice(parts[1:-9] if rng.random() < 0.1 else parts[-9:]) for _ in range(rng.randrange(1, 60))) for _ in range(500)]
    rows = [(i if i % 50 else None, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = token_counts.count_tokens(df, FILE, table_size=20)
    want = [(r[0], len((r[1] or "").encode()), n) for r, n in zip(rows, counts(texts), strict=True)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(df.where("false"), FILE).count() == 0


def test_every_white_space_character_ends_a_piece():
    tokenizer = Tokenizer.from_file(FILE)
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000 and chr(c) != "a"]
    # Between letters, white space is cut off and nothing else starts a piece
    # that the pattern would miss.
    for lo in range(0, len(every), 50_000):
        part = every[lo : lo + 50_000]
        whole = sum(map(len, tokenizer.encode_batch([f"a{c}{c}a {c}a{c}" for c in part], add_special_tokens=False)))
        pieces = [p for c in part for p in token_counts._PIECES(f"a{c}{c}a {c}a{c}")]
        assert whole == sum(map(len, tokenizer.encode_batch(pieces, add_special_tokens=False)))


def test_long_texts_are_cut_at_word_ends(monkeypatch):
    monkeypatch.setattr(token_counts, "WINDOW", 7)
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choice("ab  \n\u2003.") for _ in range(rng.randrange(60)))
        cut = [p for w in token_counts._windows(text) for p in token_counts._PIECES(w)]
        assert cut == token_counts._PIECES(text)


def test_other_tokenizers_are_refused(spark, tmp_path):
    with open(FILE, encoding="utf-8") as f:
        definition = json.load(f)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    changed = tmp_path / "prefix.json"
    changed.write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(spark.createDataFrame([(1, "a")], "doc_id long, text string"), str(changed))
