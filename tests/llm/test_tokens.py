import random

import tiktoken

from aerowx.llm import byte_bpe

# The published pattern, in its own order.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_equal_another_library_and_decode_to_the_text():
    tokens = byte_bpe.read_ranks()
    ours = byte_bpe.Encoder(byte_bpe.sentencepiece_model(tokens))
    theirs = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    draws = random.Random(1)
    parts = ["a", "the", " Hello", " ", "  ", "\n", "\t", "é", "日本", "🙂", " ", "1", "½", "'s", "'ll", "'", "%%", "\x00", "\x1c", "<unk>"]
    for text in ["", "a" * 50_000, *("".join(draws.choices(parts, k=draws.randint(1, 15))) for _ in range(3000))]:
        ids = ours.encode(text).tolist()
        assert ids == theirs.encode_ordinary(text)
        assert b"".join(tokens[i] for i in ids).decode() == text


def test_round_trip_in_spark(odd_docs, empty):
    tokens = byte_bpe.read_ranks()
    encoded = byte_bpe.with_token_ids(odd_docs, tokens)
    rows = encoded.withColumn("back", byte_bpe.decoder(tokens)("token_ids")).collect()
    assert len(rows) == 8 and all(bytes(r.back).decode() == (r.text or "") for r in rows)
    assert byte_bpe.with_token_ids(empty, tokens).count() == 0
