import base64
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, unhex
from tokenizers import Tokenizer

from lapledger.llm.byte_bpe import BYTE_TO_CHARACTER, ByteBpe
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def make_edge_case_texts() -> list[str | None]:
    """Return edge-case texts, including random strings that stress pre-tokenization boundaries."""
    fragments = [" ", " ", "  ", "\n", "\t", "\r", "\u00a0", "\u2003", "\u3000"]
    fragments += ["'", "'s", "a", "the", "é", "7", "!", "…", "🎉"]
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)
    ]
    return [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *random_texts, prose(1, 400_000)]


def test_byte_to_character_mapping_is_one_to_one():
    assert sorted(BYTE_TO_CHARACTER) == list(range(256))
    assert len(set(BYTE_TO_CHARACTER.values())) == 256
    assert (BYTE_TO_CHARACTER[ord("a")], BYTE_TO_CHARACTER[ord(" ")]) == ("a", "Ġ")


@pytest.mark.parametrize(
    "file_name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, tokenizer_dir, file_name):
    lines = Path(tokenizer_dir, file_name).read_text().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    bpe = ByteBpe(spark, f"{tokenizer_dir}/{file_name}")
    docs = with_clashing_columns(documents(spark, enumerate(make_edge_case_texts())))
    for text, ids, decoded in (
        docs.withColumn("ids", bpe.encode())
        .select("text", "ids", bpe.decode())
        .collect()
    ):
        assert (ids, decoded) == (reference.encode_ordinary(text or ""), text or "")


def test_offsets_match_reference_encoding_of_full_text(spark, tokenizer_dir):
    reference = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    reference.encode_special_tokens, reference.post_processor = True, None
    bpe = ByteBpe(spark, f"{tokenizer_dir}/byte_bpe_50k.json")
    docs = documents(spark, enumerate(make_edge_case_texts()[:-1]))
    for text, tokens in docs.select("text", bpe.encode_with_offsets()).collect():
        expected = reference.encode(text or "", add_special_tokens=False)
        assert (tokens.ids, list(zip(tokens.starts, tokens.ends))) == (
            expected.ids,
            expected.offsets,
        )


def test_split_multibyte_character_is_replaced_in_text_but_preserved_in_bytes(
    spark, tokenizer_dir
):
    bpe = ByteBpe(spark, f"{tokenizer_dir}/byte_bpe_50k.json")
    encoded = documents(spark, [(1, "a🎉b")]).select(bpe.encode().alias("ids"))
    head = F.slice("ids", 1, 2)
    tail = F.slice("ids", 3, 9)
    null_ids = lit(None).cast("array<int>")
    concatenated_bytes = concat(bpe.decode_bytes(head), bpe.decode_bytes(tail))
    decoded = encoded.select(bpe.decode(head), concatenated_bytes, bpe.decode(null_ids))
    assert tuple(decoded.first()) == ("a\ufffd", "a🎉b".encode(), "")


def test_handles_invalid_utf8_and_empty_input(spark, tokenizer_dir):
    bpe = ByteBpe(spark, f"{tokenizer_dir}/byte_bpe_50k.json")
    # Synthetic text containing deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert invalid_df.select(bpe.decode(bpe.encode())).first()[0] == "a\ufffdb"
    assert documents(spark, []).select(bpe.encode_with_offsets()).collect() == []


def test_rejects_lossy_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(spark, f"{tokenizer_dir}/word_bpe_49k.json")
