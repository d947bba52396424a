import random
import re
from collections import Counter

from fallowkeep.llm.quality import (
    QUALITY_METRICS,
    QualityThresholds,
    apply_quality_rules,
)
from tests.llm.support import DOCUMENT_SCHEMA, create_df, generate_random_words, split
from tests.support import to_multiset


def compute_expected_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "a",
        "b",
        "1",
        "#",
        "🐉",
        "\x01",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    repeated_words = generate_random_words(rng, 15)
    texts += [None, "", " \n \n", "a a a a", "again " * 200_000]
    texts.append(" ".join(repeated_words * 2 + generate_random_words(rng, 30)))
    docs_df = create_df(
        spark, [(n, text, None) for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    actual = to_multiset(
        apply_quality_rules(docs_df), "doc_id", *QUALITY_METRICS, "base_failed"
    )
    assert actual == Counter(
        (n, *compute_expected_metrics(text)) for n, text in enumerate(texts)
    )


def test_removes_per_host_boilerplate_and_flags_depleted_documents(spread):
    rng = random.Random(2)
    bodies, notice = [
        " ".join(generate_random_words(rng, 60)) for _ in range(9)
    ], "the same notice " + "é" * 500
    bodies = [
        re.sub(r"\d", lambda match: "abcdefghij"[int(match[0])], body)
        for body in bodies
    ]
    rows = [
        (0, f"Page 1 of 9\n{bodies[0]}\n\n{notice}", None),
        (1, f"{bodies[1]}\nPAGE 2 of 9!\n{notice}\n12", None),
        (2, f"{notice}\n{' '.join(map(chr, range(200, 249)))}\npage of", None),
        (3, f"Page 1 of 9\n{bodies[3]}", "elsewhere"),
        (4, "\n".join([bodies[4], *["in one document"] * 5]), None),
        *((id_, bodies[5], None) for id_ in (5, 5, 6, None)),
    ]
    result_df = apply_quality_rules(
        create_df(spread, rows, DOCUMENT_SCHEMA), QualityThresholds(2)
    )

    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert [rows_by_id[id_].text for id_ in (0, 1)] == [
        f"{bodies[0]}\n",
        f"{bodies[1]}\n12",
    ]
    assert all(rows_by_id[id_].text == text for id_, text, _ in rows[3:])
    assert (rows_by_id[2].depleted, rows_by_id[2].base_failed) == (True, False)
    assert to_multiset(result_df.filter("kept"), "doc_id") == Counter(
        [0, 1, 3, 4, 5, 5, 6, None]
    )


def test_keeps_lines_within_host_frequency_threshold(spark):
    rows = [
        (n, f"{'x' * (n + 1)}\n{'common' if n > 2 else 'rare'}", "host")
        for n in range(10)
    ]
    result_df = apply_quality_rules(
        create_df(spark, rows, DOCUMENT_SCHEMA), QualityThresholds(2, 0.3)
    )
    assert to_multiset(result_df, "n_removed_lines") == {0: 3, 1: 7}
