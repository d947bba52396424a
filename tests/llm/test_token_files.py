import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from fallowkeep.llm.token_files import count_tokens, write_token_files
from tests.llm.support import create_df
from tests.support import to_multiset

SEPARATOR_TOKEN_ID = 0x0102


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 7), (">u4", 1), ("<i4", 10_000)]
)
def test_counts_documents_across_block_boundaries(
    spread, tmp_path, dtype, block_tokens
):
    rng = random.Random(1)
    token_dir = tmp_path / "100% flat"
    token_dir.mkdir()
    doc_sizes_by_file = {
        "closed": [0, 0, 6, 7, 60, *rng.choices(range(20), k=30)],
        "open": [3, 40],
        "one": [9],
    }
    expected = []
    for name, sizes in doc_sizes_by_file.items():
        # A read misaligned by one byte would mistake these ids for the separator.
        ids = [id_ for size in sizes for id_ in [*[0x0201] * size, SEPARATOR_TOKEN_ID]]
        content = np.array(ids, dtype).tobytes()
        (token_dir / name).write_bytes(content if name == "closed" else content[:-1])
        offsets = accumulate((size + 1 for size in sizes), initial=0)
        for doc_index, (offset, size) in enumerate(zip(offsets, sizes)):
            terminated = name == "closed" or doc_index < len(sizes) - 1
            expected.append((name, doc_index, offset, size, terminated))
    (token_dir / "empty").touch()

    counts = count_tokens(
        spread, str(token_dir), SEPARATOR_TOKEN_ID, dtype, block_tokens
    ).collect()

    assert Counter((file.split("/")[-1], *rest) for file, *rest in counts) == Counter(
        expected
    )


def test_writes_flat_binary_files_and_round_trips_token_counts(spark, tmp_path):
    id_lists = [[10, 0xFFFF, 0x0A0D], [], None, [1, None, 2], list(range(300, 60_000))]
    df = create_df(spark, zip(id_lists), "ids array<int>")
    token_dir = tmp_path / "tokens"
    write_token_files(df.coalesce(1), str(token_dir), SEPARATOR_TOKEN_ID)

    (file,) = token_dir.glob("part-*")
    expected_prefix = [
        10,
        0xFFFF,
        0x0A0D,
        *[SEPARATOR_TOKEN_ID] * 3,
        1,
        2,
        SEPARATOR_TOKEN_ID,
    ]
    assert np.fromfile(file, "<u2").tolist() == [
        *expected_prefix,
        *id_lists[-1],
        SEPARATOR_TOKEN_ID,
    ]
    counts_df = count_tokens(spark, str(token_dir), SEPARATOR_TOKEN_ID)
    assert to_multiset(counts_df, "n_tokens") == Counter([3, 0, 0, 2, 59_700])


@pytest.mark.parametrize("id_", [SEPARATOR_TOKEN_ID, 70_000])
def test_write_rejects_separator_and_out_of_range_ids(spark, tmp_path, id_):
    df = create_df(spark, [([id_],)], "ids array<int>")
    with pytest.raises(Exception, match="ids must fit"):
        write_token_files(df, str(tmp_path / "tokens"), SEPARATOR_TOKEN_ID)
