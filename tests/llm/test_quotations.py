from fallowkeep.llm.quotations import build_chat_transcripts, link_quotations
from tests.llm.support import create_df

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_builds_reply_tree_from_quotes_and_strips_them(spread):
    # These messages are synthetic test data.
    rows = [
        (1, 0, "ann", "How do I sort a list? It is very long."),
        (1, 1, "bob", "Unrelated: the build is red"),
        (
            1,
            2,
            "cy",
            "On Monday, Ann wrote:\n\n> how do I sort\n> a list?\n\nUse sorted.",
        ),
        (
            1,
            3,
            "ann",
            "> Ann wrote:\r\n> > How do I sort a list?\r\n> Use sorted.\r\nThanks!",
        ),
        (1, 4, "dee", "Or a heap, as 2 > 1.\n>It is very long."),
        (1, 4, "dee", "Or a heap, as 2 > 1.\n>It is very long."),
        (
            1,
            5,
            "eve",
            "> A message that is lost.\n>> Unrelated: the build is red\nFixed.",
        ),
        (1, 6, None, None),
        (1, None, "cy", "> Thanks!\nAny time."),
        (2, 0, "fay", "> Use sorted.\n> Written later.\nFrom another thread."),
        (2, 1, "gus", "Written later."),
        (None, 0, "hal", ""),
        (None, 1, "hal", "word. " * 50_000 + "\n" + ">" * 50_000),
    ]
    linked_df = link_quotations(create_df(spread, rows, MESSAGE_SCHEMA))

    messages = linked_df.collect()
    turn_by_id = {row.message_id: row.turn for row in messages}
    parent_turns = {
        row.turn: turn_by_id[row.parent_id] for row in messages if row.parent_id
    }
    assert len(messages) == len(rows) and parent_turns == {
        2: 0,
        3: 2,
        4: 0,
        5: 1,
        None: 3,
    }
    transcripts = (
        build_chat_transcripts(linked_df, template="%s: %s|")
        .filter("conv_id = 1")
        .collect()
    )
    assert sorted(row.transcript for row in transcripts) == [
        "ann: How do I sort a list? It is very long.|cy: Use sorted.|ann: Thanks!|cy: Any time.|",
        "bob: Unrelated: the build is red|eve: Fixed.|",
        "dee: Or a heap, as 2 > 1.|",
        "unknown: |",
    ]


def test_paginates_long_conversation_in_order(spark):
    # These messages are synthetic test data.
    rows = [(1, n, "user", f"> Note {n - 1}.\nNote {n}.") for n in reversed(range(25))]
    pages_df = build_chat_transcripts(
        link_quotations(create_df(spark, rows, MESSAGE_SCHEMA)), page_size=10
    )
    first, second, third = pages_df.orderBy("page").collect()
    texts = [
        message.text for page in (first, second, third) for message in page.messages
    ]
    assert texts == [f"Note {n}." for n in range(25)]
    assert (first.replies_to, third.replies_to) == (
        None,
        second.messages[-1].message_id,
    )
