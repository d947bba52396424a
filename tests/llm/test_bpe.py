import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fallowkeep.llm.bpe import (
    BpeTokenizer,
    SpanCache,
    decode,
    encode,
    round_trip,
    resolve_tokenizer_path,
)
from tests.llm.support import create_df

VOCABULARY_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\u2028",
        "\x85",
        "\x1c",
        "\x00",
    ),
    *(
        "the",
        "It's",
        "'LL",
        "aaaaaaa",
        "12³",
        "ΟΔΟΣ",
        "İ",
        "e\u0301",
        "\u0301",
        "漢字",
        "🐉",
        "…",
    ),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<",
        "</w>",
        "!!!",
        "ab" * 60,
    ),
]


@pytest.fixture(scope="module", params=VOCABULARY_FILES)
def codec_and_library(request):
    path = resolve_tokenizer_path(request.param)
    return BpeTokenizer(path), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text()).map("".join), min_size=1
    )
)
def test_encode_and_decode_match_reference_tokenizer(codec_and_library, texts):
    tokenizer, reference = codec_and_library
    (ids,) = tokenizer.encode([pa.array(["skipped", *texts])[1:]])
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(expected, False)


def test_encodes_very_long_texts_and_words(codec_and_library):
    tokenizer, reference = codec_and_library
    word = "".join(random.Random(1).choices("etaoinshr", k=100_000))
    texts = [
        word,
        "=" * 50_001,
        "so many incomprehensibilities " * 110_000,
        "",
        "and one more",
    ]
    actual = [
        ids
        for chunk in tokenizer.encode([pa.array(texts)])
        for ids in chunk.to_pylist()
    ]
    assert actual == [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("remembered", [0, 200, 1 << 20])
def test_token_ids_are_independent_of_cache_state(
    codec_and_library, monkeypatch, remembered
):
    monkeypatch.setattr("fallowkeep.llm.bpe.REMEMBERED_BYTES", remembered)
    tokenizer, reference = codec_and_library
    texts = [
        " ".join(random.Random(n % 8).choices(TEXT_FRAGMENTS, k=n % 12))
        for n in range(40)
    ]
    batches = [pa.array(texts)[n : n + 4] for n in (0, 0, 40, *range(4, 40, 4))]
    actual = [ids for chunk in tokenizer.encode(batches) for ids in chunk.to_pylist()]
    expected = reference.encode_batch(texts[:4] + texts, add_special_tokens=False)
    assert actual == [encoding.ids for encoding in expected]


def test_only_uncached_spans_are_reencoded(monkeypatch):
    monkeypatch.setattr("fallowkeep.llm.bpe.REMEMBERED_BYTES", 3)
    cache_misses = []

    def encode_as_bytes(spans):
        cache_misses.extend(spans.to_pylist())
        return pa.array(map(list, spans.to_pylist()), pa.list_(pa.int32()))

    cache = SpanCache(encode_as_bytes)
    for spans in ([b"a", b"bc", b"a", b"d"], [b"d", b"bc", b"d", b"a"]):
        assert cache.ids_of(pa.array(spans, pa.large_binary())).to_pylist() == [
            *map(list, spans)
        ]
    assert cache_misses == [b"a", b"bc", b"d", b"d"]


def test_byte_level_round_trip_is_lossless(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    docs_df = create_df(
        spark,
        zip([None, "", "".join(TEXT_FRAGMENTS), *TEXT_FRAGMENTS, "the"]),
        "text string",
    )
    for decoded_df in (
        round_trip(docs_df, path),
        decode(encode(docs_df, path, match_special=False), path),
    ):
        assert all(row.decoded == (row.text or "") for row in decoded_df.collect())


def test_decode_skips_null_and_unknown_ids(spark):
    df = create_df(spark, zip([None, [], [None, 0, -1, 10**6, 1]]), "ids array<int>")
    decoded = decode(df, resolve_tokenizer_path("word_bpe_49k.json")).collect()
    assert [row.decoded for row in decoded] == ["", "", '! "']


@pytest.mark.parametrize(
    ("part", "change"),
    [("model", {"dropout": 0.1}), ("pre_tokenizer", {"use_regex": False})],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, part, change):
    config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config[part] |= change
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        BpeTokenizer(str(tmp_path / "changed.json"))
